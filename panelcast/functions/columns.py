"""Column-expression helpers.

Spark runs with ANSI mode on, where ``x / 0.0`` raises and ``corr`` over a zero-variance
frame raises too. Every ratio therefore goes through ``try_divide`` (null on a zero
divisor) and every rolling statistic is guarded so that a partial frame gives NULL, the
way a fixed-length rolling window with ``min_periods = n`` behaves.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# White space removed when trimming symbols and headlines: space, tab, CR, LF.
WHITESPACE = " \t\r\n"


def trim_ws(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def norm_symbol(c: Column | str) -> Column:
    """Ticker as the jobs compare it: white space trimmed, upper case."""
    return F.upper(trim_ws(c))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never an error or infinity)."""
    return F.try_divide(a, b)


def pct_change(x: Column, prev: Column) -> Column:
    """x / prev - 1 with a NULL for a missing or zero ``prev``."""
    return safe_div(x, prev) - F.lit(1.0)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (``greatest``/``least`` alone skip it)."""
    return F.when(c.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), c)))


def gain(diff: Column) -> Column:
    """Positive part of a change; NULL stays NULL (``greatest`` alone would turn it into 0)."""
    return F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0)))


def loss(diff: Column) -> Column:
    """Magnitude of the negative part of a change; NULL stays NULL."""
    return F.when(diff.isNotNull(), -F.least(diff, F.lit(0.0)))


def trailing(agg: Column, present: Column, frame: WindowSpec, n: int) -> Column:
    """``agg`` over ``frame`` only where the frame holds ``n`` non-null inputs.

    ``present`` is the column whose non-null count must reach ``n`` (for pairs, pass a
    column that is NULL unless both sides are set).
    """
    return F.when(F.count(present).over(frame) == n, agg.over(frame))


def adjusted_skew(x: Column, frame: WindowSpec, n: int) -> Column:
    """Bias-adjusted sample skewness over a full frame of ``n`` values.

    Spark's ``skewness`` is the population moment ratio g = m3 / m2^1.5; the adjusted
    estimator is g * sqrt(n (n - 1)) / (n - 2). A constant frame gives NULL.
    """
    g = F.skewness(x).over(frame)
    factor = ((n * (n - 1)) ** 0.5) / (n - 2)
    constant = F.max(x).over(frame) == F.min(x).over(frame)
    return F.when((F.count(x).over(frame) == n) & ~constant, g * F.lit(factor))


def pearson(x: Column, y: Column, frame: WindowSpec, n: int) -> Column:
    """Pearson correlation of (x, y) over a frame of ``n`` complete pairs.

    Built from ``covar_pop`` and ``stddev_pop`` with a guarded division because ``corr``
    raises under ANSI mode on a zero-variance frame. NULL unless all ``n`` pairs are set
    and both sides vary; clamped to [-1, 1] against rounding.
    """
    both = F.when(x.isNotNull() & y.isNotNull(), F.lit(1))
    px = F.when(both.isNotNull(), x)
    py = F.when(both.isNotNull(), y)
    cov = F.covar_pop(px, py).over(frame)
    denom = F.stddev_pop(px).over(frame) * F.stddev_pop(py).over(frame)
    r = F.when(denom > 0, safe_div(cov, denom))
    return F.when(F.count(both).over(frame) == n, clamp(r, -1.0, 1.0))


def capitalize(c: Column) -> Column:
    """First letter upper case, the rest lower case (one-word labels)."""
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))),
                    F.lower(c.substr(F.lit(2), F.length(c))))
