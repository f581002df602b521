"""Declared schemas of the landed tables.

Reading with a declared schema keeps types fixed whatever the files carry and lets the
Parquet reader prune columns and push filters without a schema-inference pass.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

DAILY_BARS = StructType([
    StructField("symbol", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("trade_count", LongType()),
    StructField("vwap", DoubleType()),
    StructField("feed", StringType()),
    StructField("received_at", TimestampNTZType()),
])

UNIVERSE = StructType([
    StructField("symbol", StringType()),
    StructField("company_name", StringType()),
    StructField("sector", StringType()),
    StructField("exchange", StringType()),
    StructField("is_index", BooleanType()),
    StructField("news_keywords", ArrayType(StringType())),
    StructField("watch_lists", ArrayType(StringType())),
    StructField("listed_on", DateType()),
    StructField("delisted_on", DateType()),
])

NEWS_ITEMS = StructType([
    StructField("news_id", LongType()),
    StructField("symbol", StringType()),
    StructField("published_at", TimestampNTZType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("source", StringType()),
    StructField("category", StringType()),
    StructField("headline", StringType()),
    StructField("summary", StringType()),
    StructField("url", StringType()),
])

NEWS_FETCH_LOG = StructType([
    StructField("log_id", LongType()),
    StructField("symbol", StringType()),
    StructField("request_date", DateType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("item_count", IntegerType()),
    StructField("error", StringType()),
])

HOLIDAYS = StructType([
    StructField("holiday_date", DateType()),
    StructField("holiday_name", StringType()),
])

HEADLINE_LABELS = StructType([
    StructField("label_id", LongType()),
    StructField("headline", StringType()),
    StructField("label", StringType()),
    StructField("annotator", StringType()),
    StructField("labelled_at", TimestampNTZType()),
])

SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "universe": UNIVERSE,
    "news_items": NEWS_ITEMS,
    "news_fetch_log": NEWS_FETCH_LOG,
    "holidays": HOLIDAYS,
    "headline_labels": HEADLINE_LABELS,
}
