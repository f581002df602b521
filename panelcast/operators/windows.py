"""Generic per-symbol time-series operators over the clean bars.

All are windows partitioned by symbol and ordered by timestamp; a trailing window of n
ends at the current row. Fixed-length statistics are NULL until the frame holds n
values, and every ratio is a guarded division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import adjusted_skew, gain, loss, pct_change, pearson, trailing
from panelcast.operators.ewm import ewm

def by_symbol():
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("timestamp")


def ending_here(n: int):
    """Frame of the current row and the n - 1 rows before it."""
    return by_symbol().rowsBetween(-(n - 1), 0)


def period_returns(bars: DataFrame, periods=(1, 5, 10)) -> DataFrame:
    """close / close k bars earlier - 1 for every bar."""
    return bars.select("symbol", "timestamp", *[
        pct_change(F.col("close"), F.lag("close", k).over(by_symbol())).alias(f"ret_{k}")
        for k in periods])


def price_changes(bars: DataFrame) -> DataFrame:
    """Bar-to-bar close change and its gain and loss parts."""
    diff = F.col("close") - F.lag("close", 1).over(by_symbol())
    d = bars.select("symbol", "timestamp", diff.alias("diff"))
    return d.select("symbol", "timestamp", "diff", gain(F.col("diff")).alias("gain"),
                    loss(F.col("diff")).alias("loss"))


def rolling_means(bars: DataFrame) -> DataFrame:
    """Trailing averages of close (5, 10, 14, 20 bars) and volume (10 bars)."""
    cols = [trailing(F.avg("close"), F.col("close"), ending_here(n), n).alias(f"close_mean_{n}")
            for n in (5, 10, 14, 20)]
    cols.append(trailing(F.avg("volume"), F.col("volume"), ending_here(10), 10)
                .alias("volume_mean_10"))
    return bars.select("symbol", "timestamp", *cols)


def rolling_std(bars: DataFrame) -> DataFrame:
    """Trailing sample standard deviation of close over 5, 10 and 20 bars."""
    return bars.select("symbol", "timestamp", *[
        trailing(F.stddev_samp("close"), F.col("close"), ending_here(n), n)
        .alias(f"close_std_{n}") for n in (5, 10, 20)])


def rolling_range(bars: DataFrame) -> DataFrame:
    """Trailing 14-bar lowest low and highest high."""
    f = ending_here(14)
    return bars.select("symbol", "timestamp",
                       trailing(F.min("low"), F.col("low"), f, 14).alias("low_min_14"),
                       trailing(F.max("high"), F.col("high"), f, 14).alias("high_max_14"))


def rolling_skew(bars: DataFrame) -> DataFrame:
    """Trailing 5-bar bias-adjusted skewness of one-day returns."""
    r = period_returns(bars, (1,))
    return r.select("symbol", "timestamp",
                    adjusted_skew(F.col("ret_1"), ending_here(5), 5).alias("skew_5"))


def stock_vs_index(panel: DataFrame) -> DataFrame:
    """Panel rows with r = one-day close return and m = index return."""
    r = pct_change(F.col("close"), F.lag("close", 1).over(by_symbol()))
    return panel.select("symbol", "timestamp", r.alias("r"), F.col("target_sp500").alias("m"))


def rolling_corr_market(panel: DataFrame) -> DataFrame:
    """Trailing 10-bar correlation of the stock's one-day return with the index return."""
    d = stock_vs_index(panel)
    return d.select("symbol", "timestamp",
                    pearson(F.col("r"), F.col("m"), ending_here(10), 10).alias("corr_10"))


def rolling_beta(panel: DataFrame) -> DataFrame:
    """Trailing 20-bar covariance with the index, index variance and beta."""
    d = stock_vs_index(panel)
    f = ending_here(20)
    both = F.when(F.col("r").isNotNull() & F.col("m").isNotNull(), F.lit(1))
    full = F.count(both).over(f) == 20
    cov = F.when(full, F.covar_samp("r", "m").over(f))
    var = F.when(full, F.var_samp("m").over(f))
    d = d.select("symbol", "timestamp", cov.alias("cov_20"), var.alias("var_20"))
    return d.withColumn("beta_20", F.try_divide(F.col("cov_20"), F.col("var_20")))


def ewm_mean(bars: DataFrame) -> DataFrame:
    """Exponentially weighted close averages, spans 9, 12 and 26, over each history."""
    d = bars.select("symbol", "timestamp", "close")
    return ewm(d, "close", {"ewm_9": 9, "ewm_12": 12, "ewm_26": 26}).drop("close")
