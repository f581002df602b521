"""Prices around each news item: an as-of join of news and closes.

The closes of a symbol cut time into intervals, each with the bar before and the bar after it.
An item lies in exactly one of them. Intervals are listed for every day they touch, so news
meets them by symbol and day: a symbol with a large share of all news is spread over its days,
and no row is compared with the symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import pct_change
from panelcast.operators.universe import index_symbols

#: Time from a bar's timestamp, midnight at the exchange, to its close.
CLOSE_AFTER = "INTERVAL 16 HOURS"
BAR_SIDES = ["before_bar", "after_bar", "before_close", "after_close", "before_index", "after_index"]


def close_intervals(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per bar the time from its close to the next one, with both bars and the index's closes.

    The interval that follows a symbol's last close has no end; one without a start and a bar
    before it leads to the first close.
    """
    index = (bars.join(index_symbols(universe), "symbol", "left_semi").groupBy("timestamp")
             .agg(F.min("close").alias("index_close")))
    closes = bars.select("symbol", "timestamp", "close").join(index, "timestamp", "left")
    closes = closes.withColumn("closed_at", F.col("timestamp") + F.expr(CLOSE_AFTER))
    order = Window.partitionBy("symbol").orderBy("timestamp")
    sides = [("timestamp", "bar"), ("close", "close"), ("index_close", "index")]
    after = closes.select(
        "symbol", F.col("closed_at").alias("start"), F.lead("closed_at").over(order).alias("end"),
        *[F.col(c).alias(f"before_{side}") for c, side in sides],
        *[F.lead(c).over(order).alias(f"after_{side}") for c, side in sides],
        F.row_number().over(order).alias("_n"))
    first = after.where("_n = 1").select(
        "symbol", F.lit(None).cast("timestamp_ntz").alias("start"), F.col("start").alias("end"),
        *[F.lit(None).cast(after.schema[f"before_{side}"].dataType).alias(f"before_{side}") for _, side in sides],
        *[F.col(f"before_{side}").alias(f"after_{side}") for _, side in sides])
    return after.drop("_n").unionByName(first)


def news_reaction(news: DataFrame, bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Move of a stock from the last close at or before each clean news item to the next close.

    ``index_reaction`` is the market index's move between the same two bars. Without a bar on
    one side the values that need it are NULL. Days without a bar are skipped.
    """
    intervals = close_intervals(bars, universe)
    inner = intervals.where("start IS NOT NULL AND end IS NOT NULL").withColumn(
        "news_date", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    # Before a symbol's first close and after its last one, time is open: one row each per symbol.
    first = intervals.where("start IS NULL").select("symbol", F.col("end").alias("_first"),
                                                    *[F.col(c).alias(f"_first_{c}") for c in BAR_SIDES])
    last = intervals.where("end IS NULL").select("symbol", F.col("start").alias("_last"),
                                                 *[F.col(c).alias(f"_last_{c}") for c in BAR_SIDES])
    items = news.select("news_id", "symbol", "published_at", "news_date").alias("n")
    within = ((F.col("n.symbol") == F.col("i.symbol")) & (F.col("n.news_date") == F.col("i.news_date"))
              & (F.col("published_at") >= F.col("start")) & (F.col("published_at") < F.col("end")))
    found = items.join(inner.alias("i"), within, "left").select("n.*", *BAR_SIDES)
    found = found.join(first.join(last, "symbol"), "symbol", "left")
    early, late = F.col("published_at") < F.col("_first"), F.col("published_at") >= F.col("_last")
    found = found.select("news_id", "symbol", "published_at", *[
        F.when(early, F.col(f"_first_{c}")).when(late, F.col(f"_last_{c}")).otherwise(F.col(c)).alias(c)
        for c in BAR_SIDES])
    return found.select(
        "news_id", "symbol", "published_at", "before_bar", "after_bar", "before_close", "after_close",
        pct_change(F.col("after_close"), F.col("before_close")).alias("reaction"),
        pct_change(F.col("after_index"), F.col("before_index")).alias("index_reaction"))
