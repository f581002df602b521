"""Bursts of news about a stock, kept current while items are fetched.

All runs of items are stored, also short ones, under every day that they touch. An item that
arrives, moves or disappears can only change the runs that come within the gap of its day, so
a batch computes these anew from their items and leaves all others alone. Late items may join
runs and withdrawn ones may split them; the result is always that of the whole clean news.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import store
from panelcast.operators.bursts import GAP, LEAST_ITEMS, RUN_COLUMNS, news_runs
from panelcast.sources.versions import on_days, read_days, write_days
from panelcast.streaming.news import start_news_stream

RUNS = ("symbol string, first_published timestamp_ntz, last_published timestamp_ntz, items bigint, "
        "distinct_headlines bigint, sources bigint, news_date date")


def _days_of(first, last):
    return F.explode(F.sequence(F.to_date(first), F.to_date(last)))


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The stored runs, a row for every day that they touch; no rows before the first batch."""
    runs = read_days(spark, path, "news_date")
    return spark.createDataFrame([], RUNS) if runs is None else runs.where("symbol IS NOT NULL")


def refresh_runs(spark: SparkSession, news_path: str, path: str, days: list, gap: dt.timedelta = GAP) -> None:
    """Compute the runs near the given days anew and write the days that they touch."""
    days = [day for day in days if day is not None]
    if not days:
        return
    reach = dt.timedelta(days=gap.days + 1)
    near = sorted({day + n * dt.timedelta(days=1) for day in days for n in range(-reach.days, reach.days + 1)})
    runs, changed = read_runs(spark, path), F.array(*[F.lit(day) for day in days])
    within = F.sequence(F.to_date(F.col("first_published") - F.lit(gap)), F.to_date(F.col("last_published") + F.lit(gap)))
    # Runs near a changed day are stored under it or under a day beside it.
    open_runs = (runs.where(on_days("news_date", near)).where(F.arrays_overlap(within, changed))
                 .select("symbol", "first_published", "last_published").distinct())
    touched = {r.day for r in open_runs.select(_days_of("first_published", "last_published").alias("day")).distinct().collect()}
    written = sorted(touched.union(days))

    items = store.read_clean_news(spark, news_path).select("news_id", "symbol", "published_at", "news_date", "headline", "source")
    beside = items.where(on_days("news_date", sorted(touched.difference(days)))).alias("i").join(
        open_runs.alias("r"), (F.col("i.symbol") == F.col("r.symbol"))
        & F.col("published_at").between(F.col("first_published"), F.col("last_published")), "left_semi")
    fresh = news_runs(items.where(on_days("news_date", days)).unionByName(beside), gap)
    fresh = fresh.withColumn("news_date", _days_of("first_published", "last_published"))
    kept = runs.where(on_days("news_date", written)).join(open_runs, ["symbol", "first_published"], "left_anti")
    # A row without a symbol keeps a day in place that has no run any more.
    marks = spark.createDataFrame([(None,) * 6 + (day,) for day in written], RUNS)
    columns = [*RUN_COLUMNS, "news_date"]
    write_days(fresh.select(*columns).unionByName(kept.select(*columns)).unionByName(marks), path, "news_date")


def read_bursts(spark: SparkSession, path: str, least_items: int = LEAST_ITEMS) -> DataFrame:
    """Runs of at least ``least_items`` items, one row each."""
    once = F.col("news_date") == F.to_date("first_published")
    return read_runs(spark, path).where(once & (F.col("items") >= least_items)).select(*RUN_COLUMNS)


def run_burst_stream(spark: SparkSession, source_path: str, news_path: str, path: str, checkpoint_path: str,
                     gap: dt.timedelta = GAP, least_items: int = LEAST_ITEMS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all fetched items that are available and return the bursts among all so far."""
    query = start_news_stream(spark, source_path, news_path, checkpoint_path, max_files_per_trigger=max_files_per_trigger,
                              on_batch=lambda days: refresh_runs(spark, news_path, path, days, gap))
    query.awaitTermination()
    return read_bursts(spark, path, least_items)
