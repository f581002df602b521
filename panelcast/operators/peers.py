"""Stocks whose daily returns move together, across the whole market.

Every stock's returns form one row of numbers. The stocks are dealt to blocks of bounded size, and
each pair of blocks is one task that correlates all its stocks by matrix products and hands on
only the best peers of each. No pair of stocks is ever a row, so a market of any size needs
memory for two blocks at a time, and the result is exact.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import date_window, restrict_symbols
from panelcast.operators.universe import index_symbols, stock_symbols
from panelcast.operators.windows import period_returns

#: Stocks in a block, on average.
BLOCK = 1024
#: Correlations that differ by less are ties.
DIGITS = 12
_BEST = "symbol string, peer string, correlation double"


def correlated_peers(bars: DataFrame, universe: DataFrame, as_of: dt.date = dt.date(2023, 12, 29),
                     days: int = 250, min_shared: int = 200, k: int = 10) -> DataFrame:
    """The ``k`` stocks whose one-day returns correlate most with each stock's.

    Compared are the days of the index's last ``days`` bars up to ``as_of``. Two stocks are
    comparable if both have a return on ``min_shared`` of them and both returns vary there. Ties
    go to the lesser symbol; a stock without a comparable one has no row.
    """
    known = date_window(bars, None, as_of)
    index = index_symbols(universe)
    recent = (restrict_symbols(known, index).select("timestamp").distinct()
              .orderBy(F.col("timestamp").desc()).limit(days))
    numbered = recent.withColumn("day", F.row_number().over(Window.orderBy("timestamp")) - 1)
    stocks = stock_symbols(universe).join(index, "symbol", "left_anti")
    returns = period_returns(restrict_symbols(known, stocks), (1,)).where("ret_1 IS NOT NULL")
    # At most ``days`` rows, so the returns stay where they are.
    series = (returns.join(F.broadcast(numbered), "timestamp").groupBy("symbol")
              .agg(F.collect_list(F.struct("day", "ret_1")).alias("returns"))
              .where(F.size("returns") >= min_shared)
              .select("symbol", F.col("returns.day").alias("days"), F.col("returns.ret_1").alias("values")))
    series = series.checkpoint()
    n_blocks = max(1, math.ceil(series.count() / BLOCK))
    block, others = F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)), F.sequence(F.lit(0), F.lit(n_blocks - 1))
    asking = series.select("*", block.alias("asked_by"), F.explode(others).alias("held_by"), F.lit(True).alias("asks"))
    held = series.select("*", F.explode(others).alias("asked_by"), block.alias("held_by"), F.lit(False).alias("asks"))

    def best(rows: pa.Table) -> pa.Table:
        return _best_of_blocks(rows, days, min_shared, k)

    found = asking.unionByName(held).groupBy("asked_by", "held_by").applyInArrow(best, _BEST)
    order = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("symbol", "peer", "rank", "correlation")


def _best_of_blocks(rows: pa.Table, days: int, min_shared: int, k: int) -> pa.Table:
    """For each stock of the asking block its ``k`` best peers in the other block."""
    rows = rows.sort_by("symbol")
    asks = rows["asks"].to_numpy()
    symbols = np.array(rows["symbol"].to_pylist(), dtype=object)
    values = np.zeros((len(symbols), days))
    known = np.zeros((len(symbols), days))
    for row, (at, series) in enumerate(zip(rows["days"].to_pylist(), rows["values"].to_pylist())):
        # Moving a series does not change its correlations, and sums near 0 keep their digits.
        values[row, at] = np.array(series) - np.mean(series)
        known[row, at] = 1.0
    correlation = _correlations(values[asks], known[asks], values[~asks], known[~asks], min_shared)
    correlation[symbols[asks][:, None] == symbols[~asks][None, :]] = -np.inf
    # Peers are in the order of their symbols, which a stable sort keeps among ties.
    order = np.argsort(-correlation, axis=1, kind="stable")[:, :k]
    top = np.take_along_axis(correlation, order, axis=1)
    row, column = np.nonzero(np.isfinite(top))
    return pa.table({
        "symbol": pa.array(symbols[asks][row], pa.string()),
        "peer": pa.array(symbols[~asks][order[row, column]], pa.string()),
        "correlation": pa.array(top[row, column], pa.float64()),
    })


def _correlations(left: np.ndarray, left_known: np.ndarray, right: np.ndarray, right_known: np.ndarray,
                  min_shared: int) -> np.ndarray:
    """Pearson correlation of every left with every right series over their shared days.

    Unknown values are 0 in ``left`` and ``right``. Minus infinity where the two are not comparable.
    """
    n = left_known @ right_known.T
    left_sum, right_sum = left @ right_known.T, left_known @ right.T
    left_squares, right_squares = n * (left**2 @ right_known.T), n * (left_known @ (right**2).T)
    left_spread, right_spread = left_squares - left_sum**2, right_squares - right_sum**2
    # What rounding leaves of a constant series is no variation.
    varies = (left_spread > 1e-12 * left_squares) & (right_spread > 1e-12 * right_squares)
    comparable = (n >= min_shared) & varies
    spread = np.sqrt(np.where(comparable, left_spread * right_spread, 1.0))
    return np.where(comparable, np.round((n * (left @ right.T) - left_sum * right_sum) / spread, DIGITS), -np.inf)
