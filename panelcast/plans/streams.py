"""Streaming queries: each consumes a landed table as a stream into fresh state tables
under the session's shared checkpoint folder and returns the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.common import CLEAN_BARS_CTES, CLEAN_NEWS_CTES, UNIVERSE_CTES, WS, table, with_ctes
from panelcast.session import scratch_path
from panelcast.streaming import bars as sb
from panelcast.streaming import bursts as sbu
from panelcast.streaming import ewm_state as se
from panelcast.streaming import features as sf
from panelcast.streaming import missing_bars as sm
from panelcast.streaming import news as sn


def landed_files(folder: str, name: str) -> str:
    """Stream source pattern for the landed files of table ``name`` in ``folder``.

    A file stream needs a directory or a pattern; the pattern matches the single landed
    file ``<name>.parquet``.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bar table maintained from the streamed bar deliveries."""
    base = scratch_path(spark, "stream-bars")
    return sb.run_bar_stream(spark, landed_files(folder, "daily_bars"), f"{base}/bars",
                             f"{base}/_checkpoint")


def stream_news(spark: SparkSession, folder: str) -> DataFrame:
    """Clean news table maintained from the streamed news fetches."""
    base = scratch_path(spark, "stream-news")
    return sn.run_news_stream(spark, landed_files(folder, "news_items"), f"{base}/news",
                              f"{base}/_checkpoint")


def stream_news_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily news counts kept current from the streamed news fetches."""
    base = scratch_path(spark, "stream-news-counts")
    sn.run_news_stream(spark, landed_files(folder, "news_items"), f"{base}/news",
                       f"{base}/_checkpoint", counts_path=f"{base}/counts")
    return sn.read_counts(spark, f"{base}/counts")


def stream_ewm_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol span-12/26 close averages kept current from the streamed bars."""
    base = scratch_path(spark, "stream-ewm")
    return se.run_ewm_stream(spark, landed_files(folder, "daily_bars"), f"{base}/bars",
                             f"{base}/ewm", f"{base}/_checkpoint")


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """Regression feature table kept current from the streamed bar deliveries."""
    base = scratch_path(spark, "stream-features")
    return sf.run_feature_stream(spark, landed_files(folder, "daily_bars"), table(spark, folder, "universe"),
                                 f"{base}/bars", f"{base}/features", f"{base}/_checkpoint")


def stream_missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stocks without a valid bar by 06:00 after a trading day, each reported once."""
    base = scratch_path(spark, "stream-missing-bars")
    return sm.run_missing_bar_stream(spark, landed_files(folder, "daily_bars"), table(spark, folder, "universe"),
                                     f"{base}/bars", f"{base}/_checkpoint")


STREAM_MISSING_BARS_SQL = with_ctes(
    f"""due AS (SELECT *, CAST(timestamp AS DATE) AS bar_date,
              CAST(timestamp AS DATE) + INTERVAL 30 HOUR AS deadline, upper(trim(symbol, {WS})) AS sym
              FROM daily_bars)""",
    CLEAN_BARS_CTES[0].replace("FROM daily_bars", "FROM due WHERE received_at <= deadline"),
    *CLEAN_BARS_CTES[1:], *UNIVERSE_CTES, f"""
listed AS (SELECT DISTINCT upper(trim(symbol, {WS})) AS symbol, listed_on, delisted_on FROM universe
           WHERE NOT coalesce(is_index, false))""", """
traded AS (SELECT DISTINCT bar_date, deadline FROM due JOIN index_symbol i ON i.symbol = due.sym)""", """
SELECT DISTINCT l.symbol, t.bar_date, t.deadline,
       EXISTS (SELECT 1 FROM due d WHERE d.sym = l.symbol AND d.bar_date = t.bar_date
                                     AND d.received_at <= t.deadline) AS rejected
FROM listed l JOIN traded t ON t.bar_date >= l.listed_on AND (l.delisted_on IS NULL OR t.bar_date < l.delisted_on)
WHERE l.symbol NOT IN (SELECT symbol FROM index_symbol)
  AND NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.symbol = l.symbol AND CAST(c.timestamp AS DATE) = t.bar_date)""")


def stream_news_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more items about a stock, each within an hour of the one before."""
    base = scratch_path(spark, "stream-news-bursts")
    return sbu.run_burst_stream(spark, landed_files(folder, "news_items"), f"{base}/news", f"{base}/runs",
                                f"{base}/_checkpoint")


STREAM_NEWS_BURSTS_SQL = with_ctes(*CLEAN_NEWS_CTES, """
spaced AS (SELECT *, coalesce(published_at - lag(published_at) OVER w >= INTERVAL 60 MINUTE, true) AS begins
           FROM clean_news WINDOW w AS (PARTITION BY symbol ORDER BY published_at))""", """
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY symbol ORDER BY published_at
                                                            ROWS UNBOUNDED PRECEDING) AS run FROM spaced)""", """
SELECT symbol, min(published_at) AS first_published, max(published_at) AS last_published, count(*) AS items,
       count(DISTINCT headline) AS distinct_headlines, count(DISTINCT source) AS sources
FROM numbered GROUP BY symbol, run HAVING count(*) >= 3""")
