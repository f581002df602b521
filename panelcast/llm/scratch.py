"""Intermediate tables in the shared folder that the cluster names for checkpoints, and text samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor costs no work before this point. The files stay until
    that folder is cleaned, since the result is read later than this function returns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_piece(text: Column, most: int) -> Column:
    """The text, or of a longer one ``most`` characters from a place that its hash picks."""
    places = F.greatest(F.length(text) - most + 1, F.lit(1))
    return F.substr(text, (F.pmod(F.xxhash64(text), places) + 1).cast("int"), F.lit(most))
