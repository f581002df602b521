"""Per-symbol exponential close averages kept current as bars stream in.

State: one row per symbol (last clean bar timestamp, ewm_12, ewm_26), written to a new folder
per micro-batch (``batch=<id>/v=<attempt>``). Readers take the newest finished one, so a stop
while writing never damages the previous state. A replayed batch starts from the state before
it and writes another attempt.

Per batch, after the deliveries are merged into the bar state:

* a symbol whose changed bars all lie after its last state timestamp is advanced
  incrementally: only its new clean bars are scanned, seeded with the stored averages;
* a symbol with a late, restated or removed bar at or before that timestamp (or with no
  state yet) is recomputed from its clean history, so the result always equals a full
  recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import ingest, store
from panelcast.operators.ewm import ewm
from panelcast.session import checkpoint_root
from panelcast.sources import read_stream
from panelcast.sources.versions import next_version, version_numbers

SPANS = {"ewm_12": 12.0, "ewm_26": 26.0}
STATE_COLUMNS = ["symbol", "last_timestamp", "ewm_12", "ewm_26"]


def read_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest finished state, or the newest from before a batch; None without any."""
    for batch in reversed(version_numbers(spark, path, complete=False, name="batch")):
        if before is None or batch < before:
            attempts = version_numbers(spark, f"{path}/batch={batch}")
            if attempts:
                newest = f"{path}/batch={batch}/v={attempts[-1]}"
                return spark.read.parquet(newest).select(*STATE_COLUMNS)
    return None


def update_state(spark: SparkSession, batch: DataFrame, bar_state_path: str,
                 ewm_path: str, epoch_id: int, days: list) -> None:
    """Write the averages after a batch whose bars lie on ``days``.

    New bars of symbols that only gained bars are on those days, so only the symbols to
    recompute read their whole history.
    """
    changed = (ingest.normalize_bars(batch).groupBy("symbol")
               .agg(F.min("timestamp").alias("_first_changed")))
    old = read_state(spark, ewm_path, before=epoch_id)
    if old is None:
        plan = changed.withColumn("_incremental", F.lit(False)).withColumns(
            {"_seed_12": F.lit(None).cast("double"), "_seed_26": F.lit(None).cast("double"),
             "_after": F.lit(None).cast("timestamp_ntz")})
    else:
        j = changed.join(old, "symbol", "left")
        inc = F.col("last_timestamp").isNotNull() & (F.col("_first_changed") > F.col("last_timestamp"))
        plan = j.select("symbol", inc.alias("_incremental"),
                        F.when(inc, F.col("ewm_12")).alias("_seed_12"),
                        F.when(inc, F.col("ewm_26")).alias("_seed_26"),
                        F.when(inc, F.col("last_timestamp")).alias("_after"))
    plan = plan.checkpoint(eager=True)
    columns = ["symbol", "timestamp", "close"]
    gained = (store.read_clean_bars(spark, bar_state_path, days).select(*columns)
              .join(plan.where("_incremental"), "symbol").where("timestamp > _after"))
    history = (store.read_clean_bars(spark, bar_state_path).select(*columns)
               .join(plan.where("not _incremental"), "symbol"))
    rows = gained.unionByName(history)
    scanned = ewm(rows, "close", SPANS, seeds={"ewm_12": "_seed_12", "ewm_26": "_seed_26"})
    last = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    fresh = (scanned.withColumn("_rn", F.row_number().over(last)).where("_rn = 1")
             .select("symbol", F.col("timestamp").alias("last_timestamp"), "ewm_12", "ewm_26"))
    # Symbols recomputed in full are replaced (or dropped when no clean bar is left);
    # incremental symbols keep their old row unless they gained bars.
    replaced = plan.where(~F.col("_incremental")).select("symbol").unionByName(
        fresh.select("symbol")).distinct()
    new_state = fresh if old is None else old.join(replaced, "symbol", "left_anti").unionByName(fresh)
    new_state.write.parquet(next_version(spark, f"{ewm_path}/batch={epoch_id}"))


def start_ewm_stream(spark: SparkSession, source_path: str, bar_state_path: str,
                     ewm_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    checkpoint_root(spark)
    stream = read_stream(spark, source_path, "daily_bars", max_files_per_trigger)

    def step(batch: DataFrame, epoch_id: int) -> None:
        days = store.merge_bar_deliveries(spark, batch, bar_state_path)
        update_state(spark, batch, bar_state_path, ewm_path, epoch_id, days)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_ewm_stream(spark, source_path, bar_state_path, ewm_path, checkpoint_path,
                   max_files_per_trigger=None) -> DataFrame:
    q = start_ewm_stream(spark, source_path, bar_state_path, ewm_path, checkpoint_path,
                         max_files_per_trigger)
    q.awaitTermination()
    return read_state(spark, ewm_path)
