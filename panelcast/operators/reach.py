"""Distinct headlines over any range of days, from one small stored summary per symbol and day.

Daily counts of distinct texts cannot be added up, as a text may return on another day. A
summary therefore holds a HyperLogLog sketch of the day's texts: sketches of several days merge
into that of all their texts. A sketch takes a few kilobytes at most and is exact for few texts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.versions import on_days, read_days, write_days

#: Logarithm of a sketch's registers. The standard error is 1.04 / sqrt(2 ** 13), or 1.15 %.
SKETCH_SIZE = 13
SUMMARY = "symbol string, items bigint, headlines binary, news_date date"


def daily_summaries(news: DataFrame) -> DataFrame:
    """Number of clean items and sketch of their headline texts, per symbol and day."""
    return news.groupBy("symbol", "news_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.hll_sketch_agg("headline", F.lit(SKETCH_SIZE)).alias("headlines"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; no rows before the first are written."""
    stored = read_days(spark, path, "news_date")
    return spark.createDataFrame([], SUMMARY) if stored is None else stored


def refresh_summaries(spark: SparkSession, news: DataFrame, path: str, days: list | None = None) -> None:
    """Write the summaries of all days of ``news``, or only those of the given days.

    A given day that no longer has any item is written with counts of zero, so that its old
    summaries do not stay.
    """
    if days is not None:
        news = news.where(on_days("news_date", days))
    fresh = daily_summaries(news)
    if days is not None:
        old = read_summaries(spark, path).where(on_days("news_date", days)).select("symbol", "news_date")
        gone = old.join(fresh, ["symbol", "news_date"], "left_anti")
        fresh = fresh.unionByName(gone.withColumns({"items": F.lit(0).cast("bigint"),
                                                    "headlines": F.lit(None).cast("binary")}))
    write_days(fresh, path, "news_date")


def headline_reach(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Items and estimated number of distinct headline texts per symbol between two days."""
    within = F.col("news_date").between(F.lit(first), F.lit(last))
    merged = (summaries.where(within & (F.col("items") > 0)).groupBy("symbol")
              .agg(F.sum("items").alias("items"), F.hll_union_agg("headlines").alias("headlines")))
    return merged.select("symbol", "items", F.hll_sketch_estimate("headlines").alias("distinct_headlines"))
