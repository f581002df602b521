"""Tree-ensemble models over the whole panel (MLlib) and one model per symbol.

Panel models are fitted once on every symbol's training rows; MLlib distributes the
fit, so the cost grows with rows, not with a loop over symbols. The training table is
materialised once (reliable checkpoint in the shared checkpoint folder) before the fit,
because tree learners pass over their input several times. Forest fits cache each row's
node id between levels (``cacheNodeIds``) instead of shipping the growing trees to every
task, and let a task aggregate split statistics for more nodes per pass
(``max_memory_mb``); neither changes the fitted trees, only how many passes they take.
Each partition sends these statistics over the network, so ``dealt_for_fit`` keeps a fit to as
many partitions as it can use. A forest keeps to fewer still: its trees are independent, so shares
of them are fitted side by side, each over a few large partitions (``fit_forest``).

``train_per_symbol`` keeps the one-model-per-symbol shape with ``applyInPandas``: each
group holds one symbol's training and test rows only (at most ``days + 1`` rows), so no
task ever receives an unbounded group.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import FEATURES
from panelcast.session import checkpoint_root, side_by_side

VECTOR = "features_vec"
# Per-task memory for split statistics of the nodes grown in one pass over the rows.
TREE_MEMORY_MB = 512
# Training rows of a partition: fewer do not pay for a task, more do not fit its memory.
FEWEST_ROWS, MOST_ROWS = 25_000, 2_000_000
# Training rows of a partition in a forest fit, and the fewest trees worth a fit of their own.
FOREST_ROWS, FEWEST_TREES = 500_000, 8


def _all_set(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def model_rows(scaled: DataFrame, features=FEATURES) -> tuple[DataFrame, DataFrame]:
    """(training rows with a target, test rows), both with every feature set, as vectors.

    The rows are stored once, without the single feature columns, for every pass of a fit and
    for the predictions.
    """
    rows = materialize(vector_rows(scaled, features))
    return rows.where("split = 'train'"), rows.where("split = 'test'")


def vector_rows(scaled: DataFrame, features=FEATURES) -> DataFrame:
    """Training rows with a target and test rows, both with every feature set, as vectors."""
    usable = scaled.where(_all_set(features) & (
        (F.col("split") == "test") | ((F.col("split") == "train") & F.col("target").isNotNull())))
    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    kept = [c for c in scaled.columns if c in ("symbol", "timestamp", "split", "target", "weight")]
    return assembler.transform(usable).select(*kept, VECTOR)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_for_fit(train: DataFrame, at_once: int = 1) -> DataFrame:
    """Stored training rows in as many partitions as one of ``at_once`` fits can use.

    In each pass every partition sends statistics of all nodes or coefficients, however few rows
    it holds. With a partition per free core this traffic stops growing with the rows.
    """
    rows = train.count()
    cores = max(1, train.sparkSession.sparkContext.defaultParallelism // at_once)
    wanted = max(min(cores, math.ceil(rows / FEWEST_ROWS)), math.ceil(rows / MOST_ROWS), 1)
    return _in_partitions(train, wanted)


def _in_partitions(train: DataFrame, wanted: int) -> DataFrame:
    found = train.rdd.getNumPartitions()
    return train if found == wanted else train.coalesce(wanted) if found > wanted else train.repartition(wanted)


def _fit(estimator, train: DataFrame):
    """The fitted model; None when there is no training row at all (every symbol too
    short), which the predict helpers turn into empty results."""
    return None if train.isEmpty() else estimator.fit(dealt_for_fit(train))


@dataclass
class Forest:
    """Shares of a forest that were fitted on their own. Predictions and importances are the
    means over all trees, as in a forest fitted in one piece."""

    shares: list
    trees: list[int]

    def _mean(self, values: list):
        return sum(v * n for v, n in zip(values, self.trees)) / sum(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self._mean([m.featureImportances.toArray() for m in self.shares]))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, or ``probability`` if the trees tell classes."""
        found = rows
        for share in self.shares:
            found = share.transform(found)
        if isinstance(self.shares[0], RandomForestRegressionModel):
            names = [m.getPredictionCol() for m in self.shares]
            mean = self._mean([F.col(c) for c in names]).alias("prediction")
        else:
            names = [m.getProbabilityCol() for m in self.shares]
            mean = array_to_vector(F.array(*[
                self._mean([vector_to_array(F.col(c))[k] for c in names])
                for k in range(self.shares[0].numClasses)])).alias("probability")
        return found.select(*rows.columns, mean)


def forest_shares(rows: int, trees: int, cores: int) -> tuple[int, list[int]]:
    """(partitions, trees of each share) with which a forest fit keeps ``cores`` busy.

    Every partition sends the statistics of every node of a share, so the traffic of a forest
    grows with the partitions of a share, not with the shares. Only the rows add partitions.
    All shares together have no more partitions than cores while one share does not, as every
    pass over the rows would wait for the few that are left over.
    """
    partitions = max(1, math.ceil(rows / FOREST_ROWS))
    shares = max(1, min(cores // partitions, trees // FEWEST_TREES))
    if partitions > 1:
        partitions = max(partitions, cores // shares)
    return partitions, [trees // shares + (i < trees % shares) for i in range(shares)]


def fit_forest(estimator, train: DataFrame, at_once: int = 1):
    """The fitted forest, None without training rows."""
    rows = train.count()
    if rows == 0:
        return None
    cores = max(1, train.sparkSession.sparkContext.defaultParallelism // at_once)
    partitions, trees = forest_shares(rows, estimator.getNumTrees(), cores)
    dealt = _in_partitions(train, partitions)
    if len(trees) == 1:
        return estimator.fit(dealt)

    def fit_share(i: int):
        # Seeds far apart, so that forests with neighbouring seeds have no tree in common.
        params = {estimator.numTrees: trees[i], estimator.seed: estimator.getSeed() + (i << 32)}
        if estimator.hasParam("probabilityCol"):
            params |= {estimator.probabilityCol: f"_share_{i}", estimator.predictionCol: "",
                       estimator.rawPredictionCol: ""}
        else:
            params |= {estimator.predictionCol: f"_share_{i}"}
        return estimator.fit(dealt, params)

    return Forest(side_by_side(train.sparkSession, fit_share, range(len(trees)), len(trees)), trees)


def fit_rf_regressor(train: DataFrame, max_depth: int = 10, num_trees: int = 100,
                     seed: int = 42, max_memory_mb: int = TREE_MEMORY_MB, at_once: int = 1):
    """Random forest regressor: every feature considered at each split, seeded. ``at_once`` is
    the number of fits that share the cluster."""
    rf = RandomForestRegressor(featuresCol=VECTOR, labelCol="target", numTrees=num_trees,
                               featureSubsetStrategy="all", maxDepth=max_depth, seed=seed,
                               minInstancesPerNode=1, cacheNodeIds=True,
                               maxMemoryInMB=max_memory_mb)
    return fit_forest(rf, train, at_once)


def fit_gbt_regressor(train: DataFrame, rounds: int = 100, max_depth: int = 6,
                      learning_rate: float = 0.3, seed: int = 42,
                      max_memory_mb: int = TREE_MEMORY_MB):
    """Gradient-boosted regression trees with squared loss."""
    gbt = GBTRegressor(featuresCol=VECTOR, labelCol="target", maxIter=rounds,
                       maxDepth=max_depth, stepSize=learning_rate, lossType="squared",
                       seed=seed, subsamplingRate=1.0, featureSubsetStrategy="all",
                       maxMemoryInMB=max_memory_mb)
    return _fit(gbt, train)


def fit_rf_classifier(train: DataFrame, weight_col: str = "weight", max_depth: int = 10,
                      num_trees: int = 100, seed: int = 42,
                      max_memory_mb: int = TREE_MEMORY_MB):
    """Class-weighted random forest classifier, log2(#features) tried per split."""
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol="target", weightCol=weight_col,
                                numTrees=num_trees, maxDepth=max_depth,
                                featureSubsetStrategy="log2", minInstancesPerNode=1,
                                seed=seed, cacheNodeIds=True, maxMemoryInMB=max_memory_mb)
    return fit_forest(rf, train.withColumn("target", F.col("target").cast("double")))


def predict_values(model, test: DataFrame) -> DataFrame:
    if model is None:
        return test.where(F.lit(False)).select(
            "symbol", "timestamp", F.lit(None).cast("double").alias("prediction"))
    return model.transform(test).select("symbol", "timestamp",
                                        F.col("prediction").cast("double").alias("prediction"))


def predict_classes(model, test: DataFrame, threshold: float = 0.45) -> DataFrame:
    if model is None:
        return test.where(F.lit(False)).select(
            "symbol", "timestamp", F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("int").alias("predicted"))
    # A model fitted on one class only has no class-1 entry: its probability is 0.
    p = F.coalesce(F.try_element_at(vector_to_array(F.col("probability")), F.lit(2)),
                   F.lit(0.0))
    return model.transform(test).select("symbol", "timestamp", p.alias("probability"),
                                        (p >= threshold).cast("int").alias("predicted"))


def feature_importance(model, spark, features=FEATURES) -> DataFrame:
    """(feature, importance) of a fitted tree ensemble; importances sum to 1. Without a
    model (nothing to train on) the table is empty."""
    if model is None:
        return spark.createDataFrame([], "feature string, importance double")
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)],
                                 "feature string, importance double")


def top_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features, ties broken by name; rank 1 is the largest."""
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = importance.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "importance")


# ---------------------------------------------------------------------------------------
# One model per symbol


def train_per_symbol(scaled: DataFrame, features,
                     make_estimator: Callable[[], object]) -> DataFrame:
    """Fit one model per symbol on its scaled training rows and predict its test row.

    ``make_estimator`` returns an object with ``fit(x, y)`` and ``predict(x)`` (any
    scikit-learn style regressor works). Symbols whose test row lacks a feature are
    left out.
    """
    cols = ["symbol", "timestamp", "split", "target", *features]
    rows = scaled.where(F.col("split").isin("train", "test")).select(*cols)

    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[(pdf["split"] == "train") & pdf["target"].notna()].dropna(subset=list(features))
        test = pdf[pdf["split"] == "test"].dropna(subset=list(features))
        if train.empty or test.empty:
            return pd.DataFrame({"symbol": [], "timestamp": [], "prediction": []})
        model = make_estimator()
        model.fit(train[list(features)].to_numpy(float), train["target"].to_numpy(float))
        pred = model.predict(test[list(features)].to_numpy(float))
        return pd.DataFrame({"symbol": test["symbol"].to_numpy(),
                             "timestamp": test["timestamp"].to_numpy(),
                             "prediction": np.asarray(pred, dtype=float)})

    return rows.groupBy("symbol").applyInPandas(
        fit_predict, "symbol string, timestamp timestamp_ntz, prediction double")
