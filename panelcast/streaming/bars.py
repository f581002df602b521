"""Continuously maintained clean bar table.

Bar deliveries are read as a stream; every micro-batch is merged into the bar state
table (see ``panelcast.operators.store``) with ``foreachBatch``. The stream's checkpoint
records which input files were consumed; a micro-batch replayed after a stop is merged
again, and because merges are idempotent the table neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import store
from panelcast.sources import read_stream


def start_bar_stream(spark: SparkSession, source_path: str, state_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, on_batch=None):
    """Start the stream merging deliveries under ``source_path`` into ``state_path``.

    ``on_batch(batch_df, touched_days)`` runs after each merge (for downstream upkeep).
    """
    stream = read_stream(spark, source_path, "daily_bars", max_files_per_trigger)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        days = store.merge_bar_deliveries(spark, batch, state_path)
        if on_batch is not None:
            on_batch(batch, days)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_bar_stream(spark: SparkSession, source_path: str, state_path: str,
                   checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, then return the maintained clean bar table."""
    q = start_bar_stream(spark, source_path, state_path, checkpoint_path, max_files_per_trigger)
    q.awaitTermination()
    return store.read_clean_bars(spark, state_path)
