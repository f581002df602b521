"""Runs of news items about a stock that were published in quick succession."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items further apart than this belong to different runs.
GAP = dt.timedelta(minutes=60)
#: Items that make a run a burst.
LEAST_ITEMS = 3
RUN_COLUMNS = ["symbol", "first_published", "last_published", "items", "distinct_headlines", "sources"]


def news_runs(news: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Longest series of clean items of a symbol, each published less than ``gap`` after the last.

    Every run is identified by its first time, carried along by a running maximum, so its
    headlines and sources are counted by a plain aggregation however long it is.
    """
    in_order = Window.partitionBy("symbol").orderBy("published_at")
    before = F.lag("published_at").over(in_order)
    begins = before.isNull() | (F.col("published_at") - before >= F.lit(gap))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = news.where("published_at IS NOT NULL").withColumn("_begin", F.when(begins, F.col("published_at")))
    return (marked.withColumn("first_published", F.max("_begin").over(so_far))
            .groupBy("symbol", "first_published")
            .agg(F.max("published_at").alias("last_published"), F.count(F.lit(1)).alias("items"),
                 F.count_distinct("headline").alias("distinct_headlines"), F.count_distinct("source").alias("sources"))
            .select(*RUN_COLUMNS))


def news_bursts(news: DataFrame, gap: dt.timedelta = GAP, least_items: int = LEAST_ITEMS) -> DataFrame:
    """Runs of at least ``least_items`` items."""
    return news_runs(news, gap).where(F.col("items") >= least_items)
