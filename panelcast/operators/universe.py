"""Symbol universe: watch-list membership, the market index proxy, missing symbols.

The universe is a dimension table (one row per requested symbol). Joins against it carry
no broadcast hint: the planner broadcasts it when its measured size is under the
broadcast threshold (adaptive execution re-checks the runtime size), and shuffles both
sides otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import norm_symbol, trim_ws

def normalized_universe(universe: DataFrame) -> DataFrame:
    return universe.withColumn("symbol", norm_symbol("symbol"))


def watch_list_members(universe: DataFrame) -> DataFrame:
    """One row per (watch list, symbol), list names trimmed and lower case."""
    exploded = (normalized_universe(universe)
                .select("symbol", "sector", "is_index", "news_keywords",
                        F.explode(F.array_distinct(F.transform(
                            "watch_lists", lambda x: F.lower(trim_ws(x))))).alias("watch_list"))
                .where(F.col("watch_list").isNotNull()))
    return exploded.select("watch_list", "symbol", "sector", "is_index", "news_keywords")


def list_symbols(universe: DataFrame, watch_list: str) -> DataFrame:
    """Symbols of one watch list (single column ``symbol``)."""
    return (watch_list_members(universe)
            .where(F.col("watch_list") == watch_list.strip().lower())
            .select("symbol").distinct())


def index_symbols(universe: DataFrame) -> DataFrame:
    """The market index proxy symbol(s) (single column ``symbol``)."""
    return (normalized_universe(universe).where(F.col("is_index"))
            .select("symbol").distinct())


def stock_symbols(universe: DataFrame) -> DataFrame:
    """Every universe symbol that is not the index proxy."""
    return (normalized_universe(universe)
            .where(~F.coalesce(F.col("is_index"), F.lit(False)))
            .select("symbol").distinct())


def panel_symbols(universe: DataFrame, watch_list: str | None,
                  include_index: bool = False) -> DataFrame:
    """Symbols a panel job loads: a watch list (or all stocks), optionally plus the index."""
    syms = stock_symbols(universe) if watch_list is None else list_symbols(universe, watch_list)
    if include_index:
        syms = syms.unionByName(index_symbols(universe)).distinct()
    return syms


def missing_symbols(universe: DataFrame, bars: DataFrame,
                    start: dt.date = dt.date(2021, 1, 4),
                    end: dt.date = dt.date(2023, 12, 29)) -> DataFrame:
    """Requested symbols without a clean bar in [start, end] and why.

    ``bars`` is the clean bar table. One aggregation per symbol (bar count overall and in
    range) joined to the requested symbols.
    """
    d = F.to_date("timestamp")
    per_symbol = bars.groupBy("symbol").agg(
        F.count_if(d.between(F.lit(start), F.lit(end))).alias("_in_range"))
    requested = normalized_universe(universe).select("symbol").distinct()
    joined = requested.join(per_symbol, "symbol", "left")
    return (joined.where(F.coalesce(F.col("_in_range"), F.lit(0)) == 0)
            .select("symbol",
                    F.when(F.col("_in_range").isNull(), F.lit("never_traded"))
                    .otherwise(F.lit("no_bars_in_range")).alias("reason")))
