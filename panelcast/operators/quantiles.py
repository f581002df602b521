"""Approximate per-symbol return quantiles for risk screens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the sketch is about n / ACCURACY; 1,000 keeps it under 0.1% of n.
ACCURACY = 1000


def return_quantiles(returns: DataFrame, probs=(0.05, 0.5, 0.95), col: str = "ret_1"
                     ) -> DataFrame:
    """Count and approximate quantiles of ``col`` per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregation is
    partial (map side) and a symbol holding a large share of the rows is summarised in
    pieces before the shuffle; every returned value is an actual return of the symbol.
    """
    q = F.percentile_approx(col, list(probs), ACCURACY)
    r = returns.where(F.col(col).isNotNull()).groupBy("symbol").agg(
        F.count(col).alias("n"), q.alias("_q"))
    return r.select("symbol", F.col("n").cast("bigint"), *[
        F.col("_q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probs)])
