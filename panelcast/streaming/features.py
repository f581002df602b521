"""Regression feature table kept current while bars arrive, late and restated ones included.

After the deliveries of a micro-batch are merged into the bar state, the rows of the stocks they
concern are computed anew from the state, and a stock is written again only if its rows changed.
A bar of the index is an input of every stock's rows. The table is partitioned by stock and its
updates are versions (see ``panelcast.sources.versions``), so a stop while writing leaves it as it
was, and a replayed batch finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import ingest, store
from panelcast.operators import panel as pan
from panelcast.operators import universe as uni
from panelcast.session import checkpoint_root
from panelcast.sources.versions import read_days, write_days
from panelcast.streaming.bars import start_bar_stream

COLUMNS = ["symbol", "timestamp", *feat.FEATURES, "target"]
#: Partition column beside ``symbol``: Spark may read a folder's name as a number, never a column.
FOLDER = "of_symbol"


def read_features(spark: SparkSession, path: str) -> DataFrame | None:
    """The feature table at ``path``; None before its first rows were written."""
    table = read_days(spark, path, FOLDER)
    # A stock that lost all its rows has one without a time.
    return None if table is None else table.where("timestamp IS NOT NULL").select(*COLUMNS)


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """One value per stock that changes with any of its rows."""
    digest = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*COLUMNS)).alias("content"))
    return rows.groupBy("symbol").agg(digest.alias(name))


def update_features(spark: SparkSession, batch: DataFrame, universe: DataFrame, bar_state_path: str,
                    path: str, watch_list: str = "regression", n: int = 271) -> list[str]:
    """Bring the table at ``path`` up to date after a batch; returns the stocks written anew.

    The bar state must already hold the batch. The list is as long as the watch list at most.
    """
    index = uni.index_symbols(universe)
    members = uni.list_symbols(universe, watch_list).join(uni.stock_symbols(universe), "symbol", "left_semi")
    changed = ingest.normalize_bars(batch).select("symbol").distinct()
    if changed.join(index, "symbol", "left_semi").isEmpty():
        members = members.join(changed, "symbol", "left_semi")
    members = members.checkpoint()
    if members.isEmpty():
        return []
    bars = pan.restrict_symbols(store.read_clean_bars(spark, bar_state_path), members.unionByName(index))
    fresh = feat.features_regression(pan.panel_with_benchmark(bars, universe, n, members)).select(*COLUMNS).checkpoint()
    written = read_features(spark, path)
    old = fresh.limit(0) if written is None else pan.restrict_symbols(written, members)
    compared = members.join(_digests(fresh, "new"), "symbol", "left").join(_digests(old, "old"), "symbol", "left")
    stocks = [r.symbol for r in compared.where(~F.col("new").eqNullSafe(F.col("old"))).select("symbol").collect()]
    if stocks:
        rows = members.where(F.col("symbol").isin(stocks)).join(fresh, "symbol", "left")
        write_days(rows.select(*COLUMNS).withColumn(FOLDER, F.col("symbol")), path, FOLDER)
    return sorted(stocks)


def start_feature_stream(spark: SparkSession, source_path: str, universe: DataFrame, bar_state_path: str,
                         path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the stream that keeps the bar state and the feature table current."""
    checkpoint_root(spark)

    def update(batch: DataFrame, days: list) -> None:
        update_features(spark, batch, universe, bar_state_path, path)

    return start_bar_stream(spark, source_path, bar_state_path, checkpoint_path, max_files_per_trigger,
                            available_now, on_batch=update)


def run_feature_stream(spark: SparkSession, source_path: str, universe: DataFrame, bar_state_path: str,
                       path: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, then return the maintained feature table."""
    start_feature_stream(spark, source_path, universe, bar_state_path, path, checkpoint_path,
                         max_files_per_trigger).awaitTermination()
    table = read_features(spark, path)
    if table is None:
        empty = store.read_clean_bars(spark, bar_state_path).limit(0)
        table = feat.features_regression(pan.panel_with_benchmark(empty, universe)).select(*COLUMNS)
    return table
