"""Reports of listed stocks without a valid bar by the morning after a trading day.

Bar deliveries are read as a stream in the order in which they were received. Every trading
day has a timer that runs out at its deadline, 06:00 on the next day by default. Up to then the
day's deliveries are kept as keyed state: one verdict per symbol and bar, merged as for the clean
bar table. Once a row received later arrives, the timer has run out: the listed stocks that still
lack a valid bar are reported, and nothing changes that day any more.

Three tables hold the progress below one folder: ``on_time`` the bar state of deliveries within
their deadline, ``traded`` a log of the days on which the market index was delivered, and
``reports`` a log of reports with one closing row (no symbol) per day. A batch that is repeated
after a stop finds the days it closed already and reports none of them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ingest, store
from panelcast.operators.gaps import expected_days
from panelcast.operators.universe import index_symbols
from panelcast.sources import read_stream
from panelcast.sources.versions import append_rows, on_days, read_log

#: Time from the beginning of a bar's day to its deadline.
DUE_AFTER = dt.timedelta(hours=30)
REPORT = "symbol string, bar_date date, deadline timestamp_ntz, rejected boolean"


def deadline(day: Column, due_after: dt.timedelta = DUE_AFTER) -> Column:
    return day.cast("timestamp_ntz") + F.lit(due_after)


def _days(df: DataFrame | None, condition: Column | str = "true") -> set[dt.date]:
    """Distinct days of a log: bounded by the calendar."""
    return set() if df is None else {r.bar_date for r in df.where(condition).select("bar_date").distinct().collect()}


def take_deliveries(spark: SparkSession, batch: DataFrame, universe: DataFrame, path: str,
                    due_after: dt.timedelta = DUE_AFTER) -> None:
    """Merge new deliveries and report the days whose deadline they show to have passed."""
    day = F.to_date("timestamp")
    store.merge_bar_deliveries(spark, batch.where(F.col("received_at") <= deadline(day, due_after)), f"{path}/on_time")
    index = ingest.normalize_bars(batch).join(index_symbols(universe), "symbol", "left_semi")
    new = _days(index.withColumn("bar_date", day)) - _days(read_log(spark, f"{path}/traded"))
    if new:
        append_rows(spark.createDataFrame([(d,) for d in sorted(new)], "bar_date date").coalesce(1), f"{path}/traded")
    latest = batch.agg(F.max("received_at")).first()[0]
    if latest is not None:
        report_missing(spark, universe, path, latest, due_after)


def report_missing(spark: SparkSession, universe: DataFrame, path: str, now: dt.datetime | None = None,
                   due_after: dt.timedelta = DUE_AFTER) -> None:
    """Close every trading day whose deadline lies before ``now``, or all days without it."""
    reports = read_log(spark, f"{path}/reports")
    closed = _days(reports, F.col("symbol").isNull())
    begins = dt.time()
    due = sorted(d for d in _days(read_log(spark, f"{path}/traded")) - closed
                 if now is None or dt.datetime.combine(d, begins) + due_after < now)
    if not due:
        return
    days = spark.createDataFrame([(d,) for d in due], "day date")
    delivered = (store.read_bar_state(spark, f"{path}/on_time").where(on_days("bar_date", due))
                 .groupBy("symbol", F.col("bar_date").alias("day")).agg(F.max(F.col("reason").isNull()).alias("valid")))
    index = index_symbols(universe)
    missing = (expected_days(universe, days).join(index, "symbol", "left_anti")
               .join(delivered, ["symbol", "day"], "left").where(~F.coalesce("valid", F.lit(False))))
    rows = missing.select("symbol", "day", F.col("valid").isNotNull().alias("rejected")).unionByName(
        days.select(F.lit(None).cast("string").alias("symbol"), "day", F.lit(False).alias("rejected")))
    append_rows(rows.select("symbol", F.col("day").alias("bar_date"), deadline(F.col("day"), due_after).alias("deadline"),
                            "rejected"), f"{path}/reports")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Every report so far: symbol, day, deadline, and whether a rejected bar had arrived."""
    reports = read_log(spark, f"{path}/reports")
    return spark.createDataFrame([], REPORT) if reports is None else reports.where("symbol IS NOT NULL")


def start_missing_bar_stream(spark: SparkSession, source_path: str, universe: DataFrame, path: str,
                             checkpoint_path: str, due_after: dt.timedelta = DUE_AFTER,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the reports below ``path`` current."""
    stream = read_stream(spark, source_path, "daily_bars", max_files_per_trigger)

    def step(batch: DataFrame, epoch_id: int) -> None:
        take_deliveries(spark, batch, universe, path, due_after)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_missing_bar_stream(spark: SparkSession, source_path: str, universe: DataFrame, path: str, checkpoint_path: str,
                           due_after: dt.timedelta = DUE_AFTER, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, let all remaining deadlines pass and return the reports."""
    start_missing_bar_stream(spark, source_path, universe, path, checkpoint_path, due_after,
                             max_files_per_trigger).awaitTermination()
    report_missing(spark, universe, path, due_after=due_after)
    return read_reports(spark, path)
