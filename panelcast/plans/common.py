"""Shared loading for the query functions: landed tables and the clean bar/news tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import norm_symbol
from panelcast.operators.ingest import clean_bars, clean_news
from panelcast.sources import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def bars(spark: SparkSession, folder: str, symbols: DataFrame | None = None) -> DataFrame:
    """Clean bars (one valid bar per symbol and day) from the landed deliveries.

    With ``symbols`` (a small ``symbol`` table) the deliveries are restricted before
    cleaning: a bar's cleaning only sees its own symbol's deliveries, so the result is
    the same rows, but only those symbols cross the de-duplication shuffle.
    """
    raw = read_table(spark, folder, "daily_bars")
    if symbols is not None:
        raw = raw.withColumn("symbol", norm_symbol("symbol")).join(
            symbols.select("symbol").distinct(), "symbol", "left_semi")
    return clean_bars(raw)


def bars_from(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Clean bars of the symbol of each (symbol, timestamp) row, from that time on.

    The rows are at most one per symbol, so they go to every task and no bar before its start
    crosses the network.
    """
    raw = read_table(spark, folder, "daily_bars").withColumn("symbol", norm_symbol("symbol"))
    starts = rows.select("symbol", F.col("timestamp").alias("_from"))
    return clean_bars(raw.join(F.broadcast(starts), "symbol").where("timestamp >= _from"))


def news(spark: SparkSession, folder: str, first: dt.date | None = None,
         last: dt.date | None = None) -> DataFrame:
    """Clean news (current version of each item with a usable headline).

    Between two days, versions published on other days still count, because a later fetch may
    have moved an item to another day. Only their id and fetch time are kept for that, so their
    texts do not cross the network.
    """
    raw = read_table(spark, folder, "news_items")
    if last is None:
        return clean_news(raw)
    days = F.lit(first), F.lit(last)
    inside = F.to_date("published_at").between(*days)
    dated = raw.select(*[F.col(c) if c in ("news_id", "fetched_at") else F.when(inside, F.col(c)).alias(c)
                         for c in raw.columns])
    return clean_news(dated).where(F.col("news_date").between(*days))


def with_ctes(*parts: str, recursive: bool = False) -> str:
    """Join SQL common table expressions and a final SELECT into one statement."""
    *ctes, final = parts
    head = "WITH RECURSIVE " if recursive else "WITH "
    return (head + ",\n".join(ctes) + "\n" + final) if ctes else final


# Reference SQL building blocks (DuckDB dialect) shared by several queries.
WS = "' ' || chr(9) || chr(10) || chr(13)"

CLEAN_BARS_CTES = [
    f"""bar_rows AS (
  SELECT DISTINCT upper(trim(symbol, {WS})) AS symbol, timestamp, open, high, low, close,
         volume, trade_count, vwap, feed, received_at
  FROM daily_bars)""",
    """bar_versions AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, timestamp) AS deliveries,
         max(received_at) OVER (PARTITION BY symbol, timestamp) AS last_received
  FROM bar_rows)""",
    """bar_latest AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, timestamp) AS n_latest
  FROM bar_versions WHERE received_at = last_received)""",
    """bar_judged AS (
  SELECT *, CASE
    WHEN n_latest > 1 THEN 'ambiguous_latest'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
         OR vwap IS NULL THEN 'null_field'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN high < low THEN 'high_below_low' END AS reason
  FROM bar_latest)""",
    """clean_bars AS (
  SELECT symbol, timestamp, open, high, low, close, volume, trade_count, vwap, feed,
         received_at
  FROM bar_judged WHERE reason IS NULL)""",
]

UNIVERSE_CTES = [
    f"""uni AS (
  SELECT upper(trim(symbol, {WS})) AS symbol, sector, is_index, news_keywords, watch_lists
  FROM universe)""",
    """members AS (
  SELECT DISTINCT lower(trim(w, ' ' || chr(9) || chr(10) || chr(13))) AS watch_list, symbol,
         sector, is_index, news_keywords
  FROM (SELECT *, unnest(watch_lists) AS w FROM uni) WHERE w IS NOT NULL)""",
    """index_symbol AS (SELECT DISTINCT symbol FROM uni WHERE is_index)""",
    """stock_symbol AS (SELECT DISTINCT symbol FROM uni WHERE NOT coalesce(is_index, false))""",
]

CLEAN_NEWS_CTES = [
    f"""news_current AS (
  SELECT news_id, upper(trim(symbol, {WS})) AS symbol, published_at,
         CAST(published_at AS DATE) AS news_date, fetched_at, source, category, headline,
         summary, url
  FROM (SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY fetched_at DESC) AS rn
        FROM news_items) WHERE rn = 1)""",
    f"""clean_news AS (
  SELECT * FROM news_current
  WHERE headline IS NOT NULL AND trim(headline, {WS}) <> '')""",
]
