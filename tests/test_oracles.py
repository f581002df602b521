"""Every deterministic query equals its reference SQL (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from panelcast.plans import bars, features, news, training
from tests.compare import assert_same

BAR_KEY = ["symbol", "timestamp"]

CASES = [
    (bars, "ingest_bars", BAR_KEY), (bars, "bar_quarantine", BAR_KEY),
    (bars, "bar_restatements", BAR_KEY), (bars, "watch_list_members", ["watch_list", "symbol"]),
    (bars, "missing_symbols", ["symbol"]), (bars, "panel_bars", BAR_KEY),
    (bars, "tail_bars", BAR_KEY), (bars, "benchmark_returns", ["timestamp"]),
    (bars, "panel_with_benchmark", BAR_KEY), (bars, "period_returns", BAR_KEY),
    (bars, "price_changes", BAR_KEY), (bars, "rolling_means", BAR_KEY),
    (bars, "rolling_std", BAR_KEY), (bars, "rolling_range", BAR_KEY),
    (bars, "rolling_skew", BAR_KEY), (bars, "rolling_corr_market", BAR_KEY),
    (bars, "rolling_beta", BAR_KEY), (bars, "ewm_mean", BAR_KEY),
    (bars, "bar_gaps", ["symbol", "first_day"]), (bars, "correlated_peers", ["symbol", "peer"]),
    (features, "feat_lags", BAR_KEY), (features, "feat_returns", BAR_KEY),
    (features, "feat_rolling", BAR_KEY), (features, "feat_ratios", BAR_KEY),
    (features, "feat_macd", BAR_KEY), (features, "feat_rsi", BAR_KEY),
    (features, "feat_market", BAR_KEY), (features, "feat_bands", BAR_KEY),
    (features, "feat_skew", BAR_KEY), (features, "feat_stoch", BAR_KEY),
    (features, "feat_accel", BAR_KEY), (features, "target_return", BAR_KEY),
    (features, "target_direction", BAR_KEY), (features, "features_regression", BAR_KEY),
    (features, "features_classification", BAR_KEY), (features, "features_single", BAR_KEY),
    (training, "time_split", BAR_KEY), (training, "scaler_stats", ["symbol", "feature"]),
    (training, "scaled_features", ["symbol", "timestamp", "feature"]),
    (training, "class_weights", ["symbol", "class"]), (training, "last_return", ["symbol"]),
    (training, "last_direction", ["symbol"]),
    (news, "ingest_news", ["news_id"]), (news, "news_quarantine", ["news_id"]),
    (news, "news_fetch_outcomes", ["symbol", "request_date"]),
    (news, "trading_calendar", ["calendar_date"]), (news, "headline_matches", ["news_id"]),
    (news, "capped_headlines", ["symbol", "seq"]),
    (news, "collection_summary", ["symbol", "news_date"]),
    (news, "news_daily_counts", ["symbol", "news_date"]),
    (news, "distinct_headlines", ["symbol", "headline"]),
    (news, "headline_mentions", ["news_id", "symbol"]), (news, "news_reaction", ["news_id"]),
]

# Queries whose input cleaning is exercised by the repeated, null and mis-keyed rows.
ODD_CASES = {"ingest_bars", "bar_quarantine", "bar_restatements", "bar_gaps", "missing_symbols", "correlated_peers",
             "tail_bars", "panel_with_benchmark", "features_regression",
             "features_classification", "ingest_news", "news_quarantine",
             "news_fetch_outcomes", "headline_matches", "capped_headlines",
             "news_daily_counts", "headline_mentions", "news_reaction"}


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf_small, module, name, key):
    df = getattr(module, name)(spark, sf_small)
    assert_same(df, sf_small, getattr(module, name.upper() + "_SQL"), key)


@pytest.mark.parametrize("module,name,key", [c for c in CASES if c[1] in ODD_CASES],
                         ids=[c[1] for c in CASES if c[1] in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, module, name, key):
    df = getattr(module, name)(spark, odd)
    assert_same(df, odd, getattr(module, name.upper() + "_SQL"), key)
