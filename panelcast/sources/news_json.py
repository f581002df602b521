"""Company-news API responses landed as JSON files, read into the news item layout.

A fetch lands one file holding a JSON array of items with the keys ``id``, ``related``
(the symbol asked for), ``datetime`` (publication time, epoch seconds), ``headline``,
``source``, ``category``, ``summary`` and ``url``; any key may be missing, and an empty
array is a fetch that found nothing. The fetch time is the file's modification time,
read from the file metadata column, so re-fetches of an item are ordered without any
field inside the response. The result has the ``news_items`` columns and feeds
``ingest.clean_news`` / ``news_quarantine`` like the landed Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RESPONSE_ITEM = StructType([
    StructField("id", LongType()),
    StructField("related", StringType()),
    StructField("datetime", LongType()),
    StructField("headline", StringType()),
    StructField("source", StringType()),
    StructField("category", StringType()),
    StructField("summary", StringType()),
    StructField("url", StringType()),
    StructField("_corrupt_record", StringType()),
])


def _utc(seconds: Column) -> Column:
    """Epoch seconds as UTC wall clock, whatever the session's time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _as_news_items(items: DataFrame) -> DataFrame:
    """Items keyed by their id, or by a hash of their content where they have none."""
    fetched = F.unix_micros("_metadata.file_modification_time").cast("decimal(24,0)") / 1_000_000
    content = F.xxhash64("related", "datetime", "headline", "url", "_corrupt_record")
    return items.select(
        F.coalesce("id", content).alias("news_id"), F.col("related").alias("symbol"),
        _utc(F.col("datetime")).alias("published_at"), _utc(fetched).alias("fetched_at"),
        "source", "category", "headline",
        F.coalesce("summary", "_corrupt_record").alias("summary"), "url")


def read_news_responses(spark: SparkSession, path: str) -> DataFrame:
    """Every item of the JSON responses under ``path`` as a ``news_items`` row.

    An item without an id is keyed by its content. A missing headline stays NULL so that
    news cleaning reports it, and so does a response that is no valid JSON: it gives one
    row with its text as the summary.
    """
    items = spark.read.schema(RESPONSE_ITEM).option("multiLine", "true").json(path)
    return _as_news_items(items)


def stream_news_responses(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as :func:`read_news_responses`, as files land under ``path``."""
    reader = spark.readStream.schema(RESPONSE_ITEM).option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_news_items(reader.json(path))
