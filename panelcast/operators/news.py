"""Headline collection: keyword matches, the capped recent set and news volumes.

The news table is the largest and is skewed (one symbol can hold a large share of the
items). The operators avoid shuffling by symbol before reducing: keyword matching is a
broadcast join with the universe, the cap is ``row_number() <= limit`` per symbol which
Spark plans as a partial ``WindowGroupLimit`` on the map side, and counts aggregate
partially before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.calendar import latest_trading_days
from panelcast.operators.universe import list_symbols, normalized_universe


def headline_matches(news: DataFrame, universe: DataFrame) -> DataFrame:
    """Clean news items whose lower-cased headline contains one of the symbol's keywords.

    Substring match (not whole words), keywords lower-cased, null/empty keywords ignored;
    ``matched_keyword`` is the first matching keyword in list order.
    """
    kw = normalized_universe(universe).select("symbol", "news_keywords").dropDuplicates(["symbol"])
    j = news.join(kw, "symbol", "inner")
    text = F.lower(F.col("headline"))
    hits = F.filter("news_keywords", lambda k: k.isNotNull() & (F.length(k) > 0)
                    & F.contains(text, F.lower(k)))
    return (j.withColumn("_hits", hits).where(F.size("_hits") > 0)
            .select("news_id", "symbol", "news_date", "published_at", "headline",
                    F.element_at("_hits", 1).alias("matched_keyword")))


def capped_headlines(news: DataFrame, universe: DataFrame, holidays: DataFrame,
                     as_of: dt.date = dt.date(2023, 12, 29), days: int = 7, limit: int = 35,
                     watch_list: str = "sentiment") -> DataFrame:
    """Each member's matching headlines over its latest ``days`` trading days, newest
    first (news_date, published_at, news_id descending), at most ``limit`` per symbol."""
    window_days = latest_trading_days(holidays, as_of, days)
    recent = news.where(F.col("news_date").isin(window_days))
    members = list_symbols(universe, watch_list)
    recent = recent.join(members, "symbol", "left_semi")
    m = headline_matches(recent, universe)
    order = Window.partitionBy("symbol").orderBy(
        F.col("news_date").desc(), F.col("published_at").desc(), F.col("news_id").desc())
    ranked = m.withColumn("seq", F.row_number().over(order)).where(F.col("seq") <= limit)
    return ranked.select("symbol", F.col("seq").cast("int"), "news_id", "news_date", "headline")


def collection_summary(capped: DataFrame, universe: DataFrame, holidays: DataFrame,
                       as_of: dt.date = dt.date(2023, 12, 29), days: int = 7,
                       watch_list: str = "sentiment") -> DataFrame:
    """Headlines collected per member and window day (days without news included) and
    the running total from the newest day back."""
    window_days = latest_trading_days(holidays, as_of, days)
    day_rows = F.array(*[F.struct(F.lit(d).alias("news_date"), F.lit(i + 1).alias("day_no"))
                         for i, d in enumerate(window_days)])
    grid = list_symbols(universe, watch_list).select("symbol", F.inline(day_rows))
    counts = capped.groupBy("symbol", "news_date").agg(F.count(F.lit(1)).alias("headlines"))
    j = grid.join(counts, ["symbol", "news_date"], "left").withColumn(
        "headlines", F.coalesce(F.col("headlines"), F.lit(0)).cast("bigint"))
    run = Window.partitionBy("symbol").orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return j.select("symbol", "news_date", F.col("day_no").cast("int"), "headlines",
                    F.sum("headlines").over(run).cast("bigint").alias("cumulative"))


def news_daily_counts(news: DataFrame) -> DataFrame:
    """Items, distinct headline texts and distinct sources per symbol and publication day.

    The distinct counts are two-level aggregations (Spark expands the rows per distinct
    column and pre-aggregates on the map side), exact and without collecting any group.
    """
    return (news.groupBy("symbol", "news_date")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("headline").alias("distinct_headlines"),
                 F.count_distinct("source").alias("sources"))
            .select("symbol", "news_date", F.col("items").cast("bigint"),
                    F.col("distinct_headlines").cast("bigint"), F.col("sources").cast("bigint")))


def distinct_headlines(capped: DataFrame) -> DataFrame:
    """Distinct texts of each symbol's collected headlines: first position and copies."""
    return (capped.groupBy("symbol", "headline")
            .agg(F.min("seq").cast("int").alias("first_seq"),
                 F.count(F.lit(1)).cast("bigint").alias("copies")))
