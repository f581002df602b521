"""Feature-table queries: feature families, targets and the model input tables.

The feature panel is every stock's last 271 clean bars joined with the index return
(``panel_with_benchmark``); the model tables restrict it to a watch list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as feat
from panelcast.operators import panel as pan
from panelcast.operators import universe as uni
from panelcast.plans.bars import BENCH_CTES, PANEL_CTES, TAIL_CTES
from panelcast.plans.common import CLEAN_BARS_CTES, UNIVERSE_CTES, bars, table, with_ctes

TAIL = 271
SINGLE_TAIL = 321


def feature_panel(spark: SparkSession, folder: str, watch_list: str | None = None,
                  n: int | None = TAIL) -> DataFrame:
    """Stock tails with the index return; a watch list restricts it to its members."""
    universe = table(spark, folder, "universe")
    if watch_list is None:
        return pan.panel_with_benchmark(bars(spark, folder), universe, n)
    symbols = uni.list_symbols(universe, watch_list).join(
        uni.stock_symbols(universe), "symbol", "left_semi")
    # Only the members and the index are cleaned: the panel reads no other symbol.
    loaded = bars(spark, folder, symbols.unionByName(uni.index_symbols(universe)))
    return pan.panel_with_benchmark(loaded, universe, n, symbols)


def feat_lags(spark, folder):
    """Previous 1-3 bars' close, open and volume."""
    return feat.family_table(feature_panel(spark, folder), "lags")


def feat_returns(spark, folder):
    """Lagged 1/5/10-bar returns and the overnight gap."""
    return feat.family_table(feature_panel(spark, folder), "returns")


def feat_rolling(spark, folder):
    """Moving averages/deviations of close and average volume over preceding bars."""
    return feat.family_table(feature_panel(spark, folder), "rolling")


def feat_ratios(spark, folder):
    """Price and volume ratios against recent averages, previous bar's range."""
    return feat.family_table(feature_panel(spark, folder), "ratios")


def feat_macd(spark, folder):
    """Lagged 26-bar exponential average, MACD line and MACD signal."""
    return feat.family_table(feature_panel(spark, folder), "macd")


def feat_rsi(spark, folder):
    """14-bar relative strength index known before the bar."""
    return feat.family_table(feature_panel(spark, folder), "rsi")


def feat_market(spark, folder):
    """Return relative to the index and trailing correlation with it."""
    return feat.family_table(feature_panel(spark, folder), "market")


def feat_bands(spark, folder):
    """Previous close against the Bollinger bands."""
    return feat.family_table(feature_panel(spark, folder), "bands")


def feat_skew(spark, folder):
    """Skewness of the five one-day returns known before the bar."""
    return feat.family_table(feature_panel(spark, folder), "skew")


def feat_stoch(spark, folder):
    """Stochastic oscillator of the previous close in the 14-bar range."""
    return feat.family_table(feature_panel(spark, folder), "stoch")


def feat_accel(spark, folder):
    """Second difference of the three previous closes."""
    return feat.family_table(feature_panel(spark, folder), "accel")


def target_return(spark, folder):
    """Next bar's return for every panel row (regression label)."""
    return feat.target_return(feature_panel(spark, folder))


def target_direction(spark, folder):
    """Whether the next bar closes higher, for every panel row (classification label)."""
    return feat.target_direction(feature_panel(spark, folder))


def features_regression(spark, folder):
    """37 features with next-bar return for the regression watch list."""
    return feat.features_regression(feature_panel(spark, folder, "regression"))


def features_classification(spark, folder):
    """37 features with next-bar direction for the classification watch list."""
    return feat.features_classification(feature_panel(spark, folder, "classification"))


def features_single(spark, folder):
    """34 features (no market inputs) over each stock's own last 321 bars."""
    universe = table(spark, folder, "universe")
    stocks = pan.restrict_symbols(bars(spark, folder), uni.stock_symbols(universe))
    tail = pan.tail_bars(stocks, SINGLE_TAIL).select(*pan.PANEL_COLUMNS)
    return feat.features_single(tail)


# ---------------------------------------------------------------------------------------
# Reference SQL: the same features over DuckDB, exponential averages by recursion.


def _frame(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def _guard(fn: str, col: str, n: int) -> str:
    return f"CASE WHEN count({col}) OVER {_frame(n)} = {n} THEN {fn}({col}) OVER {_frame(n)} END"


def feature_sql_ctes(source: str) -> list[str]:
    """CTEs computing every feature column over rows of ``source`` (a CTE name)."""
    return [
        f"""src AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS i
          FROM {source})""",
        """ew AS (
  SELECT symbol, i, close AS e12, close AS e26, CAST(0 AS DOUBLE) AS s FROM src WHERE i = 1
  UNION ALL
  SELECT o.symbol, o.i, (11.0 / 13.0) * r.e12 + (2.0 / 13.0) * o.close,
         (25.0 / 27.0) * r.e26 + (2.0 / 27.0) * o.close,
         CASE WHEN o.i = 2 THEN CAST(0 AS DOUBLE) ELSE 0.8 * r.s END
           + CASE WHEN o.i = 2 THEN CAST(1 AS DOUBLE) ELSE CAST(0.2 AS DOUBLE) END * (r.e12 - r.e26)
  FROM ew r JOIN src o ON o.symbol = r.symbol AND o.i = r.i + 1)""",
        # s on row i is the span-9 average of (e12 - e26) up to row i - 1.
        """b1 AS (
  SELECT s.*, e.e26, e.e12 - e.e26 AS macd_raw, e.s AS sig_prev,
         lag(close, 1) OVER w AS c1, lag(close, 2) OVER w AS c2, lag(close, 3) OVER w AS c3,
         lag(close, 6) OVER w AS c6, lag(close, 11) OVER w AS c11,
         close - lag(close, 1) OVER w AS diff
  FROM src s JOIN ew e USING (symbol, i)
  WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
        """b2 AS (
  SELECT *, c1 / nullif(c2, 0) - 1 AS return_1d,
         CASE WHEN diff > 0 THEN diff WHEN diff <= 0 THEN 0.0 END AS gain,
         CASE WHEN diff < 0 THEN -diff WHEN diff >= 0 THEN 0.0 END AS loss
  FROM b1)""",
        f"""b3 AS (
  SELECT *,
    lag(close, 1) OVER w AS close_lag1, lag(close, 2) OVER w AS close_lag2,
    lag(close, 3) OVER w AS close_lag3, lag(open, 1) OVER w AS open_lag1,
    lag(open, 2) OVER w AS open_lag2, lag(open, 3) OVER w AS open_lag3,
    lag(volume, 1) OVER w AS volume_lag1, lag(volume, 2) OVER w AS volume_lag2,
    lag(volume, 3) OVER w AS volume_lag3,
    c1 / nullif(c6, 0) - 1 AS return_5d, c1 / nullif(c11, 0) - 1 AS return_10d,
    open - c1 AS gap, (open - c1) / nullif(c1, 0) AS gap_pct,
    {_guard('avg', 'close', 5)} AS sma_5, {_guard('avg', 'close', 10)} AS sma_10,
    {_guard('stddev_samp', 'close', 5)} AS std_5, {_guard('stddev_samp', 'close', 10)} AS std_10,
    lag(e26, 1) OVER w AS ema_26, lag(macd_raw, 1) OVER w AS "MACD",
    CASE WHEN i > 1 THEN sig_prev END AS "MACD_signal",
    lag(vwap, 1) OVER w AS vwap1, lag(high, 1) OVER w - lag(low, 1) OVER w AS range_lag1,
    {_guard('avg', 'volume', 10)} AS volume_avg_10,
    {_guard('avg', 'gain', 14)} AS g14, {_guard('avg', 'loss', 14)} AS l14,
    {_guard('avg', 'close', 20)} AS mu20, {_guard('stddev_samp', 'close', 20)} AS sd20,
    {_guard('min', 'low', 14)} AS lo14, {_guard('max', 'high', 14)} AS hi14,
    CASE WHEN count(return_1d) OVER {_frame(5)} = 5
              AND max(return_1d) OVER {_frame(5)} > min(return_1d) OVER {_frame(5)}
         THEN skewness(return_1d) OVER {_frame(5)} END AS return_skew_5d,
    lead(close, 1) OVER w AS next_close,
    lead(timestamp, 1) OVER w IS NULL AS is_last
  FROM b2 WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
        """feat_all AS (
  SELECT *,
    c1 / nullif(sma_5, 0) AS price_vs_sma5, c1 / nullif(sma_10, 0) AS price_vs_sma10,
    c1 / nullif(vwap1, 0) AS price_vs_vwap, volume_lag1 / nullif(volume_avg_10, 0) AS volume_spike,
    volume_lag1 / nullif(volume_lag2, 0) - 1 AS volume_change_pct,
    CASE WHEN l14 = 0 AND g14 > 0 THEN 100.0
         WHEN l14 > 0 THEN 100.0 - 100.0 / (1.0 + g14 / l14) END AS "RSI_14",
    c1 / nullif(mu20 + 2.0 * sd20, 0) AS price_vs_upper_band,
    c1 / nullif(mu20 - 2.0 * sd20, 0) AS price_vs_lower_band,
    (c1 - lo14) / nullif(hi14 - lo14 + 0.000001, 0) AS stoch_k,
    c1 - 2.0 * c2 + c3 AS price_accel,
    next_close / nullif(close, 0) - 1 AS target_return,
    CAST(CASE WHEN next_close > close THEN 1 ELSE 0 END AS INTEGER) AS target_direction
  FROM b3)""",
    ]


MARKET_SQL_CTES = [
    f"""feat_mkt AS (
  SELECT *, return_1d - target_sp500 AS relative_return_1d,
         return_1d / nullif(target_sp500 + 0.000001, 0) AS return_vs_sp500,
         CASE WHEN count(pr) OVER {_frame(10)} = 10
                   AND stddev_pop(pr) OVER {_frame(10)} * stddev_pop(pm) OVER {_frame(10)} > 0
              THEN greatest(-1.0, least(1.0, covar_pop(pr, pm) OVER {_frame(10)}
                   / (stddev_pop(pr) OVER {_frame(10)} * stddev_pop(pm) OVER {_frame(10)})))
         END AS rolling_corr_10
  FROM (SELECT *, CASE WHEN return_1d IS NOT NULL AND target_sp500 IS NOT NULL
                       THEN return_1d END AS pr,
               CASE WHEN return_1d IS NOT NULL AND target_sp500 IS NOT NULL
                       THEN target_sp500 END AS pm
        FROM feat_all))""",
]


def _quoted(cols) -> str:
    return ", ".join(f'"{c}"' for c in cols)


def _family_sql(family: str) -> str:
    return with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES, *PANEL_CTES,
                     *feature_sql_ctes("panel"), *MARKET_SQL_CTES,
                     f"SELECT symbol, timestamp, {_quoted(feat.FAMILIES[family])} FROM feat_mkt",
                     recursive=True)


FEAT_LAGS_SQL = _family_sql("lags")
FEAT_RETURNS_SQL = _family_sql("returns")
FEAT_ROLLING_SQL = _family_sql("rolling")
FEAT_RATIOS_SQL = _family_sql("ratios")
FEAT_MACD_SQL = _family_sql("macd")
FEAT_RSI_SQL = _family_sql("rsi")
FEAT_MARKET_SQL = _family_sql("market")
FEAT_BANDS_SQL = _family_sql("bands")
FEAT_SKEW_SQL = _family_sql("skew")
FEAT_STOCH_SQL = _family_sql("stoch")
FEAT_ACCEL_SQL = _family_sql("accel")

TARGET_RETURN_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES,
                              *PANEL_CTES, """
SELECT symbol, timestamp,
       lead(close) OVER (PARTITION BY symbol ORDER BY timestamp) / nullif(close, 0) - 1 AS target
FROM panel""")

TARGET_DIRECTION_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES,
                                 *PANEL_CTES, """
SELECT symbol, timestamp,
       CAST(CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY timestamp) > close
                 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM panel""")


def list_panel_cte(watch_list: str) -> str:
    return f"""list_panel AS (
  SELECT * FROM panel
  WHERE symbol IN (SELECT symbol FROM members WHERE watch_list = '{watch_list}'))"""


def _all_set_sql(cols) -> str:
    return " AND ".join(f'"{c}" IS NOT NULL' for c in cols)


REGRESSION_FEATURES_CTES = [
    *CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES, *PANEL_CTES,
    list_panel_cte("regression"), *feature_sql_ctes("list_panel"), *MARKET_SQL_CTES,
    f"""features_regression AS (
  SELECT symbol, timestamp, {_quoted(feat.FEATURES)}, target_return AS target
  FROM feat_mkt WHERE ({_all_set_sql(feat.FEATURES)} AND target_return IS NOT NULL) OR is_last)""",
]

FEATURES_REGRESSION_SQL = with_ctes(*REGRESSION_FEATURES_CTES,
                                    "SELECT * FROM features_regression", recursive=True)

CLASSIFICATION_FEATURES_CTES = [
    *CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES, *PANEL_CTES,
    list_panel_cte("classification"), *feature_sql_ctes("list_panel"), *MARKET_SQL_CTES,
    f"""features_classification AS (
  SELECT symbol, timestamp, {_quoted(feat.FEATURES)},
         CASE WHEN lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) IS NOT NULL
              THEN target_direction END AS target
  FROM feat_mkt WHERE {_all_set_sql(feat.FEATURES)})""",
]

FEATURES_CLASSIFICATION_SQL = with_ctes(*CLASSIFICATION_FEATURES_CTES,
                                        "SELECT * FROM features_classification", recursive=True)

SINGLE_FEATURES_CTES = [
    *CLEAN_BARS_CTES, *UNIVERSE_CTES,
    """tail321 AS (
  SELECT symbol, timestamp, open, high, low, close, volume, vwap FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn
    FROM clean_bars WHERE symbol IN (SELECT symbol FROM stock_symbol)) WHERE rn <= 321)""",
    *feature_sql_ctes("tail321"),
    f"""features_single AS (
  SELECT symbol, timestamp, {_quoted(feat.FEATURES_NO_MARKET)}, target_return AS target
  FROM feat_all WHERE ({_all_set_sql(feat.FEATURES_NO_MARKET)} AND target_return IS NOT NULL)
                   OR is_last)""",
]

FEATURES_SINGLE_SQL = with_ctes(*SINGLE_FEATURES_CTES, "SELECT * FROM features_single",
                                recursive=True)
