"""Whole jobs: what they return and report must agree with the tables they read."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast import __main__ as cli
from panelcast.plans import bars, models, news

AS_OF = dt.date(2023, 12, 20)


def _next_closes(spark, folder):
    """(symbol, timestamp) -> close, close of the next clean bar."""
    clean = bars.ingest_bars(spark, folder).select("symbol", "timestamp", "close").toPandas()
    clean = clean.sort_values(["symbol", "timestamp"])
    clean["next"] = clean.groupby("symbol")["close"].shift(-1)
    return {(r.symbol, r.timestamp): (r.close, r.next) for r in clean.itertuples()}


@pytest.fixture(scope="module")
def closes(spark, sf_small):
    return _next_closes(spark, sf_small)


def _members(spark, folder, watch_list):
    rows = bars.watch_list_members(spark, folder).where(f"watch_list = '{watch_list}'").collect()
    return {r.symbol for r in rows if not r.is_index}


def test_return_job_predicts_or_reports_every_member(spark, sf_small, tmp_path, closes):
    out = str(tmp_path / "run")
    got = models.return_regression(spark, sf_small, as_of=AS_OF, reports=out).toPandas()
    assert len(got)
    for row in got.itertuples():
        assert row.timestamp.date() <= AS_OF
        close, after = closes[row.symbol, row.timestamp]
        assert row.actual == pytest.approx(after / close - 1, rel=1e-9)

    skipped = spark.read.parquet(f"{out}/skipped_symbols").toPandas()
    members = _members(spark, sf_small, "regression")
    assert set(got.symbol) | set(skipped.symbol) == members
    assert len(got) + len(skipped) == len(members)
    assert set(skipped.reason) <= {"no_bars", "too_short", "null_test_feature"}
    assert (skipped[skipped.reason == "too_short"]["rows"] <= 250).all()

    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors.n == len(got)
    assert errors.mae == pytest.approx((got.actual - got.predicted).abs().mean())
    hits = spark.read.parquet(f"{out}/directional_accuracy").first()
    assert 0 <= hits.hits <= hits.n == len(got)
    importances = spark.read.parquet(f"{out}/importances").toPandas()
    assert len(importances) == 37 and importances.importance.sum() == pytest.approx(1)
    features = spark.read.parquet(f"{out}/features")
    assert features.where("split = 'test'").count() >= len(got)


def test_direction_job_counts_missing_predictions_as_wrong(spark, sf_small, tmp_path, closes):
    out = str(tmp_path / "run")
    got = models.direction_classification(spark, sf_small, as_of=AS_OF, reports=out).toPandas()
    assert len(got)
    for row in got.itertuples():
        close, after = closes[row.symbol, row.timestamp]
        assert row.actual == int(after > close)
        assert row.predicted == int(row.probability >= 0.45)
    table = spark.read.parquet(f"{out}/correctness").toPandas()
    right = int((got.predicted == got.actual).sum())
    accuracy = spark.read.parquet(f"{out}/accuracy").first()
    assert (accuracy.correct, accuracy.total) == (right, len(table))
    assert set(got.symbol) <= set(table.symbol)
    cells = spark.read.parquet(f"{out}/confusion_matrix").toPandas()
    assert cells.symbols.sum() == len(got)


def test_news_job_covers_the_collection_and_reports_failures(spark, sf_small, tmp_path):
    out = str(tmp_path / "run")
    got = models.news_sentiment(spark, sf_small, as_of=AS_OF, days=5, limit=10, reports=out)
    got = got.toPandas().set_index("symbol")
    capped = news.capped_headlines(spark, sf_small, as_of=AS_OF, days=5, limit=10).toPandas()
    assert len(capped) and capped.news_date.max() <= AS_OF and capped.seq.max() <= 10
    want = capped.groupby("symbol").size()
    assert got.total.to_dict() == {s: int(want.get(s, 0)) for s in got.index}
    assert (got.pos + got.neg + got.neu == got.total).all()
    assert (got[got.total == 0].verdict == "Neutral").all()
    failed = spark.read.parquet(f"{out}/failed_fetch_days")
    outcomes = news.news_fetch_outcomes(spark, sf_small)
    assert failed.count() == outcomes.where("not succeeded").count() > 0
    assert spark.read.parquet(f"{out}/distribution").agg({"headlines": "sum"}).first()[0] == len(capped)


def test_command_line_hands_run_options_to_the_job(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["bars.panel_bars", "--tables", sf_small, "--out", out, "--as-of", "2023-06-30",
              "--days", "20"])
    got = spark.read.parquet(out).toPandas()
    assert got.timestamp.max().date() == dt.date(2023, 6, 30)
    assert got.groupby("symbol").size().max() <= 41
    with pytest.raises(SystemExit, match="does not take limit"):
        cli.main(["bars.panel_bars", "--tables", sf_small, "--out", out, "--limit", "3"])
