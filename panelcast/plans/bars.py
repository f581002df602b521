"""Queries over the bar deliveries: cleaning, audits, panels and generic window operators.

Each function takes a session and the folder holding the landed tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the
landed tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import gaps, ingest, panel, peers, universe as uni, windows
from panelcast.operators.quantiles import return_quantiles
from panelcast.plans.common import CLEAN_BARS_CTES, UNIVERSE_CTES, WS, bars, table, with_ctes


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bar table: one valid latest delivery per (symbol, timestamp)."""
    return bars(spark, folder)


INGEST_BARS_SQL = with_ctes(*CLEAN_BARS_CTES, "SELECT * FROM clean_bars")


def bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected bars with the first failing reason and the number of distinct deliveries."""
    return ingest.bar_quarantine(table(spark, folder, "daily_bars"))


BAR_QUARANTINE_SQL = with_ctes(*CLEAN_BARS_CTES, """
SELECT DISTINCT symbol, timestamp, received_at, reason, deliveries
FROM bar_judged WHERE reason IS NOT NULL""")


def bar_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Bars delivered with different values: versions, first and final close."""
    return ingest.bar_restatements(table(spark, folder, "daily_bars"))


BAR_RESTATEMENTS_SQL = with_ctes(CLEAN_BARS_CTES[0], """
agg AS (
  SELECT symbol, timestamp, count(*) AS versions, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at
  FROM bar_rows GROUP BY symbol, timestamp HAVING count(*) >= 2)""", """
ends AS (
  SELECT a.symbol, a.timestamp,
         count(*) FILTER (WHERE r.received_at = a.first_received_at) AS n_first,
         count(*) FILTER (WHERE r.received_at = a.last_received_at) AS n_last,
         max(r.close) FILTER (WHERE r.received_at = a.first_received_at) AS fc,
         max(r.close) FILTER (WHERE r.received_at = a.last_received_at) AS lc
  FROM agg a JOIN bar_rows r USING (symbol, timestamp) GROUP BY a.symbol, a.timestamp)""", """
SELECT a.symbol, a.timestamp, a.versions, a.first_received_at, a.last_received_at,
       CASE WHEN n_first = 1 THEN fc END AS first_close,
       CASE WHEN n_last = 1 THEN lc END AS last_close,
       (CASE WHEN n_last = 1 THEN lc END) - (CASE WHEN n_first = 1 THEN fc END) AS close_change
FROM agg a JOIN ends e USING (symbol, timestamp)""")


def watch_list_members(spark: SparkSession, folder: str) -> DataFrame:
    """Watch list → member symbols with sector, index flag and news keywords."""
    return uni.watch_list_members(table(spark, folder, "universe"))


WATCH_LIST_MEMBERS_SQL = with_ctes(*UNIVERSE_CTES, "SELECT * FROM members")


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Universe symbols without a clean bar in the default date range, with the reason."""
    return uni.missing_symbols(table(spark, folder, "universe"), bars(spark, folder))


MISSING_SYMBOLS_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, """
SELECT u.symbol,
       CASE WHEN NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = u.symbol)
            THEN 'never_traded' ELSE 'no_bars_in_range' END AS reason
FROM (SELECT DISTINCT symbol FROM uni) u
WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.symbol = u.symbol
                  AND CAST(b.timestamp AS DATE) BETWEEN DATE '2021-01-04' AND DATE '2023-12-29')""")


def panel_bars(spark: SparkSession, folder: str, watch_list: str = "regression", days: int = 250,
               as_of: dt.date = dt.date(2023, 12, 29)) -> DataFrame:
    """Recent bars of a watch list and the index, cut to ``days + 21`` per symbol."""
    return panel.panel_bars(bars(spark, folder), table(spark, folder, "universe"), watch_list,
                            days, as_of)


PANEL_BARS_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, """
picked AS (
  SELECT b.* FROM clean_bars b
  WHERE (b.symbol IN (SELECT symbol FROM members WHERE watch_list = 'regression')
         OR b.symbol IN (SELECT symbol FROM index_symbol))
    AND CAST(b.timestamp AS DATE) BETWEEN DATE '2023-12-29' - INTERVAL 500 DAY
                                      AND DATE '2023-12-29')""", """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS cnt FROM picked)""", """
SELECT symbol, timestamp, CAST(least(cnt, 271) - rn AS INTEGER) AS row_idx, open, high, low,
       close, volume, trade_count, vwap
FROM ranked WHERE rn <= 271""")


def tail_bars(spark: SparkSession, folder: str, n: int = 271) -> DataFrame:
    """Last ``n`` clean bars of every symbol, numbered in time order."""
    return panel.tail_bars(bars(spark, folder), n).select(
        "symbol", "timestamp", "row_idx", "open", "high", "low", "close", "volume", "vwap")


TAIL_CTES = [
    """tail271 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn,
           count(*) OVER (PARTITION BY symbol) AS cnt FROM clean_bars) WHERE rn <= 271)""",
]

TAIL_BARS_SQL = with_ctes(*CLEAN_BARS_CTES, *TAIL_CTES, """
SELECT symbol, timestamp, CAST(least(cnt, 271) - rn AS INTEGER) AS row_idx, open, high, low,
       close, volume, vwap FROM tail271""")


def benchmark_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Index return series (previous bar's return) over the index's last 271 bars."""
    return panel.benchmark_returns(bars(spark, folder), table(spark, folder, "universe"), 271)


BENCH_CTES = [
    """bench AS (
  SELECT timestamp,
         lag(close, 1) OVER w / nullif(lag(close, 2) OVER w, 0) - 1 AS target_sp500
  FROM tail271 WHERE symbol IN (SELECT symbol FROM index_symbol)
  WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
]

BENCHMARK_RETURNS_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES,
                                  "SELECT * FROM bench")


def panel_with_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock's last 271 bars joined with the index return on the same timestamp."""
    return panel.panel_with_benchmark(bars(spark, folder), table(spark, folder, "universe"), 271)


PANEL_CTES = [
    """panel AS (
  SELECT t.symbol, t.timestamp, t.open, t.high, t.low, t.close, t.volume, t.vwap,
         b.target_sp500
  FROM tail271 t JOIN bench b USING (timestamp)
  WHERE t.symbol IN (SELECT symbol FROM stock_symbol))""",
]

PANEL_WITH_BENCHMARK_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *TAIL_CTES, *BENCH_CTES,
                                     *PANEL_CTES, "SELECT * FROM panel")


def period_returns(spark: SparkSession, folder: str) -> DataFrame:
    """1, 5 and 10-bar close returns over each symbol's whole clean history."""
    return windows.period_returns(bars(spark, folder))


PERIOD_RETURNS_SQL = with_ctes(*CLEAN_BARS_CTES, """
SELECT symbol, timestamp,
       close / nullif(lag(close, 1) OVER w, 0) - 1 AS ret_1,
       close / nullif(lag(close, 5) OVER w, 0) - 1 AS ret_5,
       close / nullif(lag(close, 10) OVER w, 0) - 1 AS ret_10
FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)""")


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-to-bar close change with its gain and loss parts."""
    return windows.price_changes(bars(spark, folder))


PRICE_CHANGES_SQL = with_ctes(*CLEAN_BARS_CTES, """
d AS (SELECT symbol, timestamp,
             close - lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS diff
      FROM clean_bars)""", """
SELECT symbol, timestamp, diff,
       CASE WHEN diff > 0 THEN diff WHEN diff <= 0 THEN 0.0 END AS gain,
       CASE WHEN diff < 0 THEN -diff WHEN diff >= 0 THEN 0.0 END AS loss
FROM d""")


def _trailing_sql(fn: str, col: str, n: int, alias: str) -> str:
    frame = f"(PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count({col}) OVER {frame} = {n} THEN {fn}({col}) OVER {frame} END "
            f"AS {alias}")


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 5/10/14/20-bar close averages and 10-bar volume average."""
    return windows.rolling_means(bars(spark, folder))


ROLLING_MEANS_SQL = with_ctes(*CLEAN_BARS_CTES, "SELECT symbol, timestamp, " + ", ".join(
    [_trailing_sql("avg", "close", n, f"close_mean_{n}") for n in (5, 10, 14, 20)]
    + [_trailing_sql("avg", "volume", 10, "volume_mean_10")]) + " FROM clean_bars")


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 5/10/20-bar sample standard deviation of close."""
    return windows.rolling_std(bars(spark, folder))


ROLLING_STD_SQL = with_ctes(*CLEAN_BARS_CTES, "SELECT symbol, timestamp, " + ", ".join(
    [_trailing_sql("stddev_samp", "close", n, f"close_std_{n}") for n in (5, 10, 20)])
    + " FROM clean_bars")


def rolling_range(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 14-bar lowest low and highest high."""
    return windows.rolling_range(bars(spark, folder))


ROLLING_RANGE_SQL = with_ctes(*CLEAN_BARS_CTES, "SELECT symbol, timestamp, "
                              + _trailing_sql("min", "low", 14, "low_min_14") + ", "
                              + _trailing_sql("max", "high", 14, "high_max_14")
                              + " FROM clean_bars")


def rolling_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 5-bar adjusted skewness of one-day returns."""
    return windows.rolling_skew(bars(spark, folder))


ROLLING_SKEW_SQL = with_ctes(*CLEAN_BARS_CTES, """
r AS (SELECT symbol, timestamp,
             close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY timestamp), 0) - 1 AS r
      FROM clean_bars)""", """
SELECT symbol, timestamp,
       CASE WHEN count(r) OVER w = 5 AND max(r) OVER w > min(r) OVER w
            THEN skewness(r) OVER w END AS skew_5
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY timestamp
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""")


def rolling_corr_market(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 10-bar correlation of stock and index returns over all bars."""
    return windows.rolling_corr_market(
        panel.panel_with_benchmark(bars(spark, folder), table(spark, folder, "universe"), None))


FULL_PANEL_CTES = [
    """bench_all AS (
  SELECT timestamp,
         lag(close, 1) OVER w / nullif(lag(close, 2) OVER w, 0) - 1 AS target_sp500
  FROM clean_bars WHERE symbol IN (SELECT symbol FROM index_symbol)
  WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
    """rm AS (
  SELECT t.symbol, t.timestamp,
         t.close / nullif(lag(t.close) OVER (PARTITION BY t.symbol ORDER BY t.timestamp), 0) - 1
           AS r,
         b.target_sp500 AS m
  FROM clean_bars t JOIN bench_all b USING (timestamp)
  WHERE t.symbol IN (SELECT symbol FROM stock_symbol))""",
    """rm_pairs AS (
  SELECT symbol, timestamp, CASE WHEN r IS NOT NULL AND m IS NOT NULL THEN r END AS pr,
         CASE WHEN r IS NOT NULL AND m IS NOT NULL THEN m END AS pm FROM rm)""",
]

ROLLING_CORR_MARKET_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *FULL_PANEL_CTES, """
s AS (SELECT symbol, timestamp, count(pr) OVER w AS n, covar_pop(pr, pm) OVER w AS cv,
             stddev_pop(pr) OVER w AS sr, stddev_pop(pm) OVER w AS sm
      FROM rm_pairs WINDOW w AS (PARTITION BY symbol ORDER BY timestamp
                                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))""", """
SELECT symbol, timestamp,
       CASE WHEN n = 10 AND sr * sm > 0 THEN greatest(-1.0, least(1.0, cv / (sr * sm))) END
         AS corr_10
FROM s""")


def rolling_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 20-bar covariance with the index, index variance and beta."""
    return windows.rolling_beta(
        panel.panel_with_benchmark(bars(spark, folder), table(spark, folder, "universe"), None))


ROLLING_BETA_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, *FULL_PANEL_CTES, """
s AS (SELECT symbol, timestamp, count(pr) OVER w AS n, covar_samp(pr, pm) OVER w AS cv,
             var_samp(pm) OVER w AS vm
      FROM rm_pairs WINDOW w AS (PARTITION BY symbol ORDER BY timestamp
                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))""", """
SELECT symbol, timestamp, CASE WHEN n = 20 THEN cv END AS cov_20,
       CASE WHEN n = 20 THEN vm END AS var_20,
       CASE WHEN n = 20 AND vm <> 0 THEN cv / vm END AS beta_20
FROM s""")


def ewm_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Span 9/12/26 exponential close averages over each symbol's whole history."""
    return windows.ewm_mean(bars(spark, folder))


EWM_MEAN_SQL = with_ctes(*CLEAN_BARS_CTES, """
ordered AS (SELECT symbol, timestamp, close,
                   row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS i
            FROM clean_bars)""", """
rec AS (
  SELECT symbol, i, timestamp, close AS e9, close AS e12, close AS e26 FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.symbol, o.i, o.timestamp, 0.8 * r.e9 + 0.2 * o.close,
         (11.0 / 13.0) * r.e12 + (2.0 / 13.0) * o.close,
         (25.0 / 27.0) * r.e26 + (2.0 / 27.0) * o.close
  FROM rec r JOIN ordered o ON o.symbol = r.symbol AND o.i = r.i + 1)""", """
SELECT symbol, timestamp, e9 AS ewm_9, e12 AS ewm_12, e26 AS ewm_26 FROM rec""",
                         recursive=True)


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th/50th/95th percentile of one-day returns per symbol."""
    return return_quantiles(windows.period_returns(bars(spark, folder), (1,)))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of trading days without a clean bar of a listed stock, to be requested again."""
    return gaps.bar_gaps(table(spark, folder, "daily_bars"), table(spark, folder, "universe"))


BAR_GAPS_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, """
trading AS (
  SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM clean_bars
  WHERE symbol IN (SELECT symbol FROM index_symbol))""", f"""
expected AS (
  SELECT symbol, day, row_number() OVER (PARTITION BY symbol ORDER BY day) AS day_no
  FROM (SELECT DISTINCT upper(trim(u.symbol, {WS})) AS symbol, t.day
        FROM universe u JOIN trading t
          ON t.day >= u.listed_on AND (u.delisted_on IS NULL OR t.day < u.delisted_on)
        WHERE NOT coalesce(u.is_index, false)))""", """
missing AS (
  SELECT symbol, day, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run,
         (symbol, day) IN (SELECT (symbol, CAST(timestamp AS DATE)) FROM bar_rows) AS rejected
  FROM expected
  WHERE (symbol, day) NOT IN (SELECT (symbol, CAST(timestamp AS DATE)) FROM clean_bars))""", """
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       count(*) FILTER (WHERE rejected) AS rejected_days
FROM missing GROUP BY symbol, run""")


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stocks whose daily returns move most closely with each stock's."""
    return peers.correlated_peers(bars(spark, folder), table(spark, folder, "universe"))


CORRELATED_PEERS_SQL = with_ctes(*CLEAN_BARS_CTES, *UNIVERSE_CTES, """
days AS (SELECT DISTINCT timestamp FROM clean_bars SEMI JOIN index_symbol USING (symbol)
         WHERE timestamp < TIMESTAMP '2023-12-30' ORDER BY timestamp DESC LIMIT 250)""", """
returns AS (SELECT symbol, timestamp, close / nullif(lag(close) OVER w, 0) - 1 AS r
            FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""", """
stock_returns AS (SELECT * FROM returns SEMI JOIN days USING (timestamp) SEMI JOIN stock_symbol USING (symbol)
                  WHERE r IS NOT NULL AND symbol NOT IN (SELECT symbol FROM index_symbol))""", """
pairs AS (SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 12) AS correlation
          FROM stock_returns a JOIN stock_returns b ON a.timestamp = b.timestamp AND a.symbol <> b.symbol
          GROUP BY ALL HAVING count(*) >= 200 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))""", """
SELECT symbol, peer, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INT) AS rank,
       correlation
FROM pairs QUALIFY rank <= 10""")
