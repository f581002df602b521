"""Actual outcomes and prediction scoring.

Predictions and actuals are small per-symbol tables (one row per symbol); the metrics
are plain aggregates over their join, so they run as one tiny job whatever the panel
size. The model that produced the predictions is not this module's concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import pct_change


def last_return(panel: DataFrame) -> DataFrame:
    """Per symbol: its last panel row and the close return into it (NULL with one row)."""
    w = Window.partitionBy("symbol").orderBy("timestamp")
    d = panel.select("symbol", "timestamp",
                     pct_change(F.col("close"), F.lag("close", 1).over(w)).alias("last_return"),
                     F.lead("timestamp", 1).over(w).isNull().alias("_last"))
    return d.where("_last").drop("_last")


def direction(ret: F.Column) -> F.Column:
    """0 for a negative return, 1 for zero or positive, NULL for a missing one."""
    return F.when(ret < 0, F.lit(0)).when(ret >= 0, F.lit(1)).cast("int")


def last_direction(panel: DataFrame) -> DataFrame:
    lr = last_return(panel)
    return lr.select("symbol", "timestamp", direction(F.col("last_return")).alias("actual"))


def regression_errors(pairs: DataFrame) -> DataFrame:
    """n, mse, rmse, mae over (symbol, predicted, actual) rows with both values set."""
    p = pairs.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    err = F.col("actual") - F.col("predicted")
    agg = p.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                F.avg(F.abs(err)).alias("mae"))
    return agg.select(F.col("n").cast("bigint"), "mse", F.sqrt("mse").alias("rmse"), "mae")


def directional_accuracy(pairs: DataFrame) -> DataFrame:
    """n, hits (same sign, both zero counts) and pct = 100 * hits / n (0 when empty)."""
    p = pairs.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    hit = F.signum("predicted") == F.signum("actual")
    agg = p.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits"))
    return agg.select(F.col("n").cast("bigint"), F.col("hits").cast("bigint"),
                      F.coalesce(F.try_divide(100.0 * F.col("hits"), F.col("n")),
                                 F.lit(0.0)).alias("pct"))


def correctness_table(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per target symbol: actual, predicted (NULL if missing) and whether they agree."""
    t = actuals.where(F.col("actual").isNotNull()).select("symbol", "actual")
    j = t.join(predictions.select("symbol", "predicted"), "symbol", "left")
    return j.select("symbol", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce(F.col("predicted") == F.col("actual"), F.lit(False))
                    .alias("correct"))


def classification_accuracy(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """correct / targets, a missing prediction counting as wrong; 0 without targets."""
    t = correctness_table(actuals, predictions)
    agg = t.agg(F.count_if("correct").alias("correct"), F.count(F.lit(1)).alias("total"))
    return agg.select(F.col("correct").cast("bigint"), F.col("total").cast("bigint"),
                      F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")),
                                 F.lit(0.0)).alias("accuracy"))


def confusion_matrix(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) over symbols with a prediction; all four cells.

    One global aggregate counts the four cells, which are then laid out as rows, so an
    empty cell still appears with 0.
    """
    t = correctness_table(actuals, predictions).where(F.col("predicted").isNotNull())
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = t.agg(*[F.count_if((F.col("actual") == a) & (F.col("predicted") == p))
                  .alias(f"c{a}{p}") for a, p in cells])
    rows = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                              F.col(f"c{a}{p}").cast("bigint").alias("symbols"))
                     for a, p in cells])
    return agg.select(F.inline(rows))


def pred_vs_actual(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per symbol predicted and actual return with the prediction date and its label."""
    j = predictions.select("symbol", "predicted").join(
        actuals.select("symbol", "timestamp", F.col("last_return").alias("actual")), "symbol")
    d = F.to_date("timestamp")
    return j.select("symbol", d.alias("prediction_date"),
                    F.date_format(d, "MMMM dd, yyyy").alias("date_label"),
                    "predicted", "actual")


def magnitude_adjust(predictions: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Predictions at or above ``threshold`` become their absolute value."""
    p = predictions.where(F.col("predicted").isNotNull())
    adj = F.when(F.col("predicted") >= threshold, F.abs("predicted")).otherwise(F.col("predicted"))
    return p.select("symbol", "predicted", adj.alias("adjusted"))


def proba_threshold(probabilities: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Predicted class 1 where P(class 1) >= threshold (equality gives 1)."""
    p = probabilities.where(F.col("probability").isNotNull())
    return p.select("symbol", "probability",
                    (F.col("probability") >= threshold).cast("int").alias("predicted"))
