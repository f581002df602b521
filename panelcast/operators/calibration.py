"""Probabilities that match how often something happens, learned from earlier predictions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bands of equal width over which the calibration error is measured.
BANDS = 10


def with_calibrated(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``calibrated`` to rows with a ``probability``.

    The correction is the rising step function that fits the rows of ``known``, (probability,
    actual), best. It keeps the order of the probabilities. Without known rows they stay as they are.
    """
    if known.isEmpty():
        return scored.withColumn("calibrated", F.col("probability"))
    vector = array_to_vector(F.array("probability"))
    steps = IsotonicRegression(featuresCol="_raw", labelCol="actual", predictionCol="_steps")
    model = steps.fit(known.select(vector.alias("_raw"), F.col("actual").cast("double").alias("actual")))
    found = model.transform(scored.withColumn("_raw", vector))
    return found.withColumn("calibrated", F.least(F.greatest("_steps", F.lit(0.0)), F.lit(1.0))).drop("_raw", "_steps")


def calibration_errors(scored: DataFrame, versions: list[str]) -> DataFrame:
    """Brier score and calibration error of each version's probabilities.

    ``scored`` has ``actual``, 0 or 1, and a probability column for each version. The calibration
    error is the distance between mean probability and share of ones in each band of
    probabilities, weighted by the band's rows. A version is listed without rows too.
    """
    pairs = F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("probability")) for v in versions])
    miss = F.col("probability") - F.col("actual")
    band = F.least(F.floor(F.col("probability") * BANDS), F.lit(BANDS - 1))
    bands = scored.select("actual", F.inline(pairs)).groupBy("version", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("actual") == 1).alias("actual_up"),
        F.sum(miss * miss).alias("squared"), F.abs(F.sum(miss)).alias("distance"))
    errors = bands.groupBy("version").agg(*[F.sum(c).alias(c) for c in ("n", "actual_up", "squared", "distance")])
    every = scored.sparkSession.createDataFrame([(v,) for v in versions], "version string")
    return every.join(errors, "version", "left").select(
        "version", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("actual_up", F.lit(0)).alias("actual_up"),
        F.try_divide("squared", "n").alias("brier"), F.try_divide("distance", "n").alias("calibration_error"))
