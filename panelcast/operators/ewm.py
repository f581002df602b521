"""Exponentially weighted moving average as a blocked linear-recurrence scan.

For span s the average is y0 = x0, y_i = q * y_{i-1} + a * x_i with a = 2 / (s + 1) and
q = 1 - a. Spark has no recurrence operator, so the scan is rewritten as window sums:

* rows of a symbol are numbered i = 0, 1, ... and cut into blocks of B rows
  (b = i div B, j = i mod B);
* inside a block, ``local_i = q^j * sum_{k <= j} c_k q^-k`` with c_0 = x_0 on the very
  first row and c = a * x elsewhere: a running window sum over (symbol, block);
* y_i = local_i + q^(j+1) * (local at the end of the block before).

Blocks are as long as q^-B stays far from overflow. What reaches a row from two blocks back
is then smaller than the rounding of a double, so one earlier value replaces a fold over all
earlier blocks: a running ``last`` over the rows themselves. Every row costs the same however
long the history is, and the scan adds sorts inside the symbol partitions but no shuffle.

Averages share their blocks if their decays allow it. One that decays too slowly for the
blocks of the fastest (by a factor of about 14) gets longer blocks of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest power of ten q^-j may reach inside a block (doubles overflow near 1e308).
EXPONENT_BUDGET = 250.0
# Power of ten by which a value must have decayed over a block to be left out after it.
NEGLIGIBLE = 18.0


def block_sizes(decays) -> dict[float, int]:
    """Rows per block for each decay q in (0, 1); as few different sizes as possible."""
    sizes, size = {}, 0
    for q in sorted(d for d in decays if 0.0 < d < 1.0):
        digits = -math.log10(q)
        if size * digits < NEGLIGIBLE:
            size = max(1, int(EXPONENT_BUDGET / digits))
        sizes[q] = size
    return sizes


def decay_filters(df: DataFrame, value_col: str, filters: dict[str, tuple[float, float]],
                  partition: str = "symbol", order: str = "timestamp",
                  seeds: dict[str, str] | None = None) -> DataFrame:
    """Add one column per filter ``name -> (q, a)``: y_i = sum_k c_k q^(i-k) with c_0 = x_0
    on each partition's first row and c_k = a * x_k afterwards.

    With q = 1 - a this is the exponential average; other (q, a) pairs let compositions
    of averages be written as sums of such filters, all computed in one pass.
    ``seeds`` optionally names, per filter, a column holding the value before the first
    row (constant within a partition): where it is set, the filter continues from it
    (c_0 = a * x_0 and q^(i+1) * seed is added), which extends an average incrementally.
    """
    seeds = seeds or {}
    cols = df.columns
    sizes = block_sizes(q for q, _ in filters.values())
    by_row = Window.partitionBy(partition).orderBy(order)
    d = df.select(*cols, (F.row_number().over(by_row) - 1).alias("_i")).withColumns(
        {f"_b{size}": F.floor(F.col("_i") / size).cast("long") for size in set(sizes.values())})
    x, i = F.col(value_col), F.col("_i")
    locals_ = {}
    for name, (q, a) in filters.items():
        first = i == 0
        if name in seeds:
            first = first & F.col(seeds[name]).isNull()
        c = F.when(first, x).otherwise(F.lit(a) * x)
        if q == 0.0:
            locals_[f"_local_{name}"] = c
            continue
        in_block = (Window.partitionBy(partition, f"_b{sizes[q]}").orderBy("_i")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        j = i % sizes[q]
        locals_[f"_local_{name}"] = F.pow(F.lit(q), j) * F.sum(c * F.pow(F.lit(q), -j)).over(in_block)
    d = d.withColumns(locals_)

    # The value at the end of the block before: the last one that lies before the row.
    before = (Window.partitionBy(partition).orderBy("_i")
              .rowsBetween(Window.unboundedPreceding, -1))
    slow = {name: q for name, (q, _) in filters.items() if q != 0.0}
    out = d.withColumns({
        f"_carry_{name}": F.last(F.when(i % sizes[q] == sizes[q] - 1, F.col(f"_local_{name}")),
                                 ignorenulls=True).over(before)
        for name, q in slow.items()})
    values = []
    for name, (q, _) in filters.items():
        y = F.col(f"_local_{name}")
        if name in slow:
            carry = F.coalesce(F.col(f"_carry_{name}"), F.lit(0.0))
            y = y + carry * F.pow(F.lit(q), i % sizes[q] + 1)
        if name in seeds:
            y = y + F.coalesce(F.col(seeds[name]), F.lit(0.0)) * F.pow(F.lit(q), i + 1)
        values.append(y.alias(name))
    return out.select(*cols, *values)


def ewm(df: DataFrame, value_col: str, spans: dict[str, float], partition: str = "symbol",
        order: str = "timestamp", seeds: dict[str, str] | None = None) -> DataFrame:
    """Add one exponentially weighted average column per entry of ``spans``.

    ``spans`` maps output column name to span (>= 1). Averages start at each partition's
    first row (by ``order``) and use no adjustment, like a recursive filter seeded with
    the first value. ``value_col`` must be non-null.
    """
    filters = {}
    for name, s in spans.items():
        if s < 1:
            raise ValueError(f"span must be >= 1, got {s}")
        a = 2.0 / (s + 1.0)
        filters[name] = (1.0 - a, a)
    return decay_filters(df, value_col, filters, partition, order, seeds)


def macd(df: DataFrame, value_col: str = "close", fast: float = 12, slow: float = 26,
         signal: float = 9, partition: str = "symbol", order: str = "timestamp",
         names=("ema_fast", "ema_slow", "macd", "macd_signal")) -> DataFrame:
    """Fast and slow exponential averages, MACD line (fast - slow) and its signal line
    (span-``signal`` average of the MACD line started on the first row), in one scan.

    The MACD line starts at 0, so the signal is a times the average-of-average
    G_p[F_q[c]] = (p F_p[c] - q F_q[c]) / (p - q) of both lines: two more single-decay
    filters with the signal's decay, computed in the same pass instead of scanning the
    MACD column a second time.
    """
    af, asl, ag = (2.0 / (s + 1.0) for s in (fast, slow, signal))
    qf, qs, qg = 1.0 - af, 1.0 - asl, 1.0 - ag
    if min(abs(qg - qf), abs(qg - qs)) < 1e-9:
        raise ValueError("signal span must differ from the fast and slow spans")
    d = decay_filters(df, value_col, {"_ef": (qf, af), "_es": (qs, asl),
                                      "_gf": (qg, af), "_gs": (qg, asl)}, partition, order)
    ef, es, gf, gs = (F.col(c) for c in ("_ef", "_es", "_gf", "_gs"))
    sig = F.lit(ag) * ((F.lit(qg) * gf - F.lit(qf) * ef) / F.lit(qg - qf)
                       - (F.lit(qg) * gs - F.lit(qs) * es) / F.lit(qg - qs))
    fast_n, slow_n, macd_n, sig_n = names
    return d.withColumns({fast_n: ef, slow_n: es, macd_n: ef - es, sig_n: sig}).drop(
        "_ef", "_es", "_gf", "_gs")
