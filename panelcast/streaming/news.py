"""Continuously maintained clean news table and daily news counts.

Fetched items are read as a stream and merged into the news state (current version per
news id) with ``foreachBatch``. Daily counts are then recomputed for exactly the days
the batch touched (including the day an item left when a re-fetch moved it), and written as
a new version of those days. Replaying a batch after a stop repeats the same merges
and the same recount, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import news as nw
from panelcast.operators import store
from panelcast.sources import read_stream, stream_news_responses
from panelcast.sources.versions import on_days, read_days, write_days

COUNT_COLUMNS = ["symbol", "news_date", "items", "distinct_headlines", "sources"]


def refresh_counts(spark: SparkSession, news_path: str, counts_path: str, days: list) -> None:
    """Recount the given days from the news state and write them as a new version.

    Keys that had counts before but no item now are written with zeros, so that a day left
    without any item is written anew too; readers drop rows without items.
    """
    if not days:
        return
    clean = store.read_clean_news(spark, news_path).where(on_days("news_date", days))
    fresh = nw.news_daily_counts(clean)
    old = read_days(spark, counts_path, "news_date")
    if old is not None:
        zeros = old.where(on_days("news_date", days)).select(
            "symbol", "news_date", *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS[2:]])
        fresh = (fresh.unionByName(zeros).groupBy("symbol", "news_date")
                 .agg(*[F.max(c).alias(c) for c in COUNT_COLUMNS[2:]]))
    write_days(fresh, counts_path, "news_date")


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts per symbol and day; no rows before the first recount."""
    counts = read_days(spark, counts_path, "news_date")
    if counts is None:
        counts = nw.news_daily_counts(store.read_clean_news(spark, counts_path))
    return counts.where(F.col("items") > 0).select(*COUNT_COLUMNS)


def start_news_stream(spark: SparkSession, source_path: str, news_path: str,
                      checkpoint_path: str, counts_path: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      source_format: str = "parquet", on_batch=None):
    """Merge fetched items under ``source_path`` into ``news_path`` (and keep counts).

    ``on_batch(touched_days)`` runs after each merge, for tables derived from the news.

    ``source_format`` is ``"parquet"`` for landed ``news_items`` files or ``"json"`` for
    raw API responses (see ``sources.news_json``).
    """
    if source_format == "json":
        stream = stream_news_responses(spark, source_path, max_files_per_trigger)
    elif source_format == "parquet":
        stream = read_stream(spark, source_path, "news_items", max_files_per_trigger)
    else:
        raise ValueError(f"unsupported source format {source_format!r}")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        days = store.merge_news_items(spark, batch, news_path)
        if counts_path is not None:
            refresh_counts(spark, news_path, counts_path, days)
        if on_batch is not None:
            on_batch(days)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_news_stream(spark, source_path, news_path, checkpoint_path, counts_path=None,
                    max_files_per_trigger=None, source_format="parquet"):
    q = start_news_stream(spark, source_path, news_path, checkpoint_path, counts_path,
                          max_files_per_trigger, source_format=source_format)
    q.awaitTermination()
    return store.read_clean_news(spark, news_path)
