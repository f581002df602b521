"""Runs of trading days on which a listed stock has no clean bar.

A run breaks at the next expected day with a clean bar, so weekends and holidays never
split one. Every stock is checked against its own expected days only: the table grows with
stocks times trading days, like the bars themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ingest import latest_bar_deliveries
from panelcast.operators.universe import index_symbols, normalized_universe


def delivered_days(raw: DataFrame) -> DataFrame:
    """Each (symbol, day) with a bar delivery, and whether it gave a clean bar."""
    return (latest_bar_deliveries(raw).groupBy("symbol", F.to_date("timestamp").alias("day"))
            .agg(F.max(F.col("reason").isNull()).alias("clean")))


def expected_days(universe: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Each (symbol, day) on which a stock was listed and the market traded.

    The trading days are one index's calendar, about 250 a year, so they fit one array.
    """
    calendar = trading_days.agg(F.sort_array(F.collect_set("day"))).scalar()
    stocks = normalized_universe(universe).where(~F.coalesce("is_index", F.lit(False)))
    listed = stocks.withColumn("_days", calendar).select("symbol", F.explode(F.filter(
        "_days", lambda d: (d >= F.col("listed_on"))
        & (F.col("delisted_on").isNull() | (d < F.col("delisted_on"))))).alias("day"))
    return listed.distinct()


def bar_gaps(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per run: first and last day, its trading days, and how many of these had a
    delivery that was not valid. The other days were never delivered."""
    found = delivered_days(raw)
    trading = found.where("clean").join(index_symbols(universe), "symbol", "left_semi")
    days = expected_days(universe, trading).join(found, ["symbol", "day"], "left")
    in_order = Window.partitionBy("symbol").orderBy("day")
    # The number of clean days so far is the same on all days of a run.
    runs = days.withColumn("_run", F.count_if(F.coalesce("clean", F.lit(False))).over(in_order))
    return (runs.where(~F.coalesce("clean", F.lit(False))).groupBy("symbol", "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("days"), F.count("clean").alias("rejected_days"))
            .drop("_run"))
