"""Bar panels: per-symbol tails, the index return series and the index join.

Every operator here is a window partitioned by symbol and ordered by timestamp. On the
clean bar table (already partitioned by symbol) they add sorts but no shuffle. A tail is
``row_number() <= n`` over a descending order, which Spark plans as a partial
``WindowGroupLimit`` before any exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import pct_change
from panelcast.operators.universe import index_symbols, panel_symbols, stock_symbols

def by_symbol():
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("timestamp")

PANEL_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "vwap"]


def restrict_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars of the given symbols (semi join).

    The symbol list is a dimension-sized table; the planner broadcasts it when its size
    is under the threshold. Otherwise the join is co-partitioned with the bars, which are
    already partitioned by symbol, so only the list moves.
    """
    return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def tail_bars(bars: DataFrame, n: int | None = 271) -> DataFrame:
    """The last ``n`` bars of every symbol (all when ``n`` is None), numbered 0.. by time."""
    if n is None:
        return bars.withColumn("row_idx", (F.row_number().over(by_symbol()) - 1).cast("int"))
    desc = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    kept = bars.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= n)
    kept_count = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return (kept.withColumn("row_idx", (kept_count - F.col("_rn")).cast("int"))
            .drop("_rn"))


def date_window(rows: DataFrame, start: dt.date | None, end: dt.date,
                time_col: str = "timestamp") -> DataFrame:
    """Rows whose date lies in [start, end], from the first row on without a start.

    Written as a timestamp range so the predicate reaches the Parquet scan. The bounds are
    wall-clock text, which no time zone of a machine or session can shift.
    """
    def midnight(day: dt.date):
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")

    recent = rows.where(F.col(time_col) < midnight(end + dt.timedelta(days=1)))
    return recent if start is None else recent.where(F.col(time_col) >= midnight(start))


def panel_bars(bars: DataFrame, universe: DataFrame, watch_list: str = "regression",
               days: int = 250, as_of: dt.date = dt.date(2023, 12, 29)) -> DataFrame:
    """Recent clean bars of a watch list and the index: the last ``days + 21`` bars of each
    symbol within [as_of - 2 * days, as_of] calendar days."""
    syms = panel_symbols(universe, watch_list, include_index=True)
    recent = date_window(restrict_symbols(bars, syms), as_of - dt.timedelta(days=2 * days), as_of)
    return tail_bars(recent, days + 21).select(
        "symbol", "timestamp", "row_idx", "open", "high", "low", "close", "volume",
        "trade_count", "vwap")


def benchmark_returns(bars: DataFrame, universe: DataFrame, n: int | None = 271) -> DataFrame:
    """Index return series: previous bar's one-day close return on the index's own rows."""
    idx = tail_bars(restrict_symbols(bars, index_symbols(universe)), n)
    c1 = F.lag("close", 1).over(by_symbol())
    c2 = F.lag("close", 2).over(by_symbol())
    return idx.select("timestamp", pct_change(c1, c2).alias("target_sp500"))


def attach_benchmark(stock_rows: DataFrame, bench: DataFrame) -> DataFrame:
    """Inner join of stock rows with the index return on timestamp.

    The index series is one symbol's bars: at most one row per bar day (n rows with a
    tail), a few kilobytes per decade of daily bars, so it is broadcast and the stock rows
    keep their symbol partitioning.
    """
    return stock_rows.join(F.broadcast(bench), "timestamp", "inner")


def panel_with_benchmark(bars: DataFrame, universe: DataFrame, n: int | None = 271,
                         symbols: DataFrame | None = None) -> DataFrame:
    """Stock tails joined with the index return; stock days the index lacks are dropped."""
    syms = stock_symbols(universe) if symbols is None else symbols
    stocks = tail_bars(restrict_symbols(bars, syms), n).select(*PANEL_COLUMNS)
    bench = benchmark_returns(bars, universe, n)
    return attach_benchmark(stocks, bench).select(*PANEL_COLUMNS, "target_sp500")
