"""Train/test split per symbol, per-symbol standardisation and balanced class weights.

On rows that were just computed, everything is a window over the symbol partition the feature
table already has: the split numbers rows, the scaler's statistics are whole-partition window
aggregates over the training rows. A stored feature table no longer has that partition, and a
window would send all its columns over the network. There the statistics are one row per symbol
that is joined back (``scaled_stored``, ``stored_with_class_weight``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import FEATURES


def time_split(features: DataFrame, days: int = 250) -> DataFrame:
    """Add row_idx and split: 'train' for the first ``days`` rows of a symbol, 'test' for
    the next one, 'unused' after; every row of a symbol with at most ``days`` rows is
    'too_short'."""
    w = Window.partitionBy("symbol").orderBy("timestamp")
    rows = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    d = features.withColumn("row_idx", (F.row_number().over(w) - 1).cast("int"))
    split = (F.when(rows <= days, F.lit("too_short"))
             .when(F.col("row_idx") < days, F.lit("train"))
             .when(F.col("row_idx") == days, F.lit("test"))
             .otherwise(F.lit("unused")))
    return d.withColumn("split", split)


def with_train_stats(split_rows: DataFrame, features=FEATURES) -> DataFrame:
    """Add _mean_<f> and _scale_<f> per symbol from its training rows (window aggregates)."""
    whole = Window.partitionBy("symbol")
    train = F.col("split") == "train"
    cols = {}
    for f in features:
        x = F.when(train, F.col(f))
        cols[f"_mean_{f}"] = F.avg(x).over(whole)
        cols[f"_std_{f}"] = F.stddev_pop(x).over(whole)
    # From the column, as a window aggregate is computed again for each mention.
    scales = {f"_scale_{f}": _scale(f"_std_{f}") for f in features}
    return split_rows.withColumns(cols).withColumns(scales)


def _scale(std: str) -> F.Column:
    return F.when(F.col(std) == 0, F.lit(1.0)).otherwise(F.col(std))


def scaler_stats(split_rows: DataFrame, features=FEATURES) -> DataFrame:
    """One row per (symbol, feature): training mean, population std and the scale used.

    The wide per-symbol aggregate is computed first and unpivoted afterwards, so the
    unpivot touches one row per symbol instead of one per feature row.
    """
    wide = _wide_stats(split_rows, features)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_mean_{f}").alias("mean"),
                               F.col(f"_std_{f}").alias("std_pop")) for f in features])
    long = wide.select("symbol", F.inline(pairs))
    return long.withColumn("scale", _scale("std_pop"))


def _wide_stats(split_rows: DataFrame, features) -> DataFrame:
    """One row per symbol with _mean_<f> and _std_<f> of its training rows."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"_mean_{f}"), F.stddev_pop(f).alias(f"_std_{f}")]
    return split_rows.where(F.col("split") == "train").groupBy("symbol").agg(*aggs)


def scaled_wide(split_rows: DataFrame, features=FEATURES, keep=("train", "test")) -> DataFrame:
    """Train/test rows with every feature replaced by (value - mean) / scale."""
    d = with_train_stats(split_rows, features).where(F.col("split").isin(*keep))
    scaled = {f: (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_scale_{f}") for f in features}
    out = d.withColumns(scaled)
    return out.drop(*[c for f in features for c in (f"_mean_{f}", f"_std_{f}", f"_scale_{f}")])


def scaled_stored(stored: DataFrame, features=FEATURES, keep=("train", "test")) -> DataFrame:
    """As ``scaled_wide``, for split rows that are read from storage."""
    rows = stored.where(F.col("split").isin(*keep))
    d = rows.join(F.broadcast(_wide_stats(stored, features)), "symbol", "left")
    scaled = {f: (F.col(f) - F.col(f"_mean_{f}")) / _scale(f"_std_{f}") for f in features}
    return d.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in stored.columns])


def scaled_features(split_rows: DataFrame, features=FEATURES) -> DataFrame:
    """Long form: one row per (symbol, timestamp, feature) with raw and scaled value."""
    d = with_train_stats(split_rows, features).where(F.col("split").isin("train", "test"))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                               ((F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_scale_{f}"))
                               .alias("scaled")) for f in features])
    return d.select("symbol", "timestamp", "split", F.inline(pairs))


def class_weights(split_rows: DataFrame) -> DataFrame:
    """Balanced weights n / (classes * n_c) per symbol from its training rows."""
    train = split_rows.where((F.col("split") == "train") & F.col("target").isNotNull())
    counts = train.groupBy("symbol", F.col("target").alias("class")).agg(
        F.count(F.lit(1)).alias("rows"))
    sym = Window.partitionBy("symbol")
    total = F.sum("rows").over(sym)
    classes = F.count(F.lit(1)).over(sym)
    return counts.select("symbol", F.col("class").cast("int"), F.col("rows").cast("bigint"),
                         (total / (classes * F.col("rows"))).alias("weight"))


def with_class_weight(split_rows: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach each training row's balanced class weight as ``weight_col`` (window counts)."""
    train = F.col("split") == "train"
    sym = Window.partitionBy("symbol")
    sym_class = Window.partitionBy("symbol", "target")
    n = F.count(F.when(train & F.col("target").isNotNull(), F.lit(1))).over(sym)
    n_c = F.count(F.when(train, F.lit(1))).over(sym_class)
    k = F.size(F.collect_set(F.when(train, F.col("target"))).over(sym))
    return split_rows.withColumn(weight_col, F.when(train, n / (k * n_c)))


def stored_with_class_weight(stored: DataFrame, weight_col: str = "weight") -> DataFrame:
    """As ``with_class_weight``, for split rows that are read from storage. Training rows without
    a target have no weight."""
    weights = class_weights(stored).select("symbol", F.col("class").alias("target"),
                                           F.col("weight").alias("_weight"))
    d = stored.join(F.broadcast(weights), ["symbol", "target"], "left")
    return d.select(*stored.columns, F.when(F.col("split") == "train", F.col("_weight")).alias(weight_col))
