"""Readers for the landed tables of a folder (``<folder>/<name>.parquet``) and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed files of table ``name`` under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                      gather: bool = True) -> None:
    """Write ``df`` to a new folder, partitioned by a column, as Parquet or CSV with a header.

    Rows are brought together by the column first, so that a partition has few files. Without
    ``gather`` they are written from where they are.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    rows = df.hint("rebalance", F.col(partition_col)) if gather else df
    writer = rows.write.partitionBy(partition_col).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_features(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a feature table partitioned by symbol, so one symbol's rows read alone.

    Features are computed with the rows of a symbol in one place. They are written from there:
    Spark leaves out a repartition by the column that already deals out the rows.
    """
    write_partitioned(df.repartition("symbol"), path, "symbol", fmt=fmt, gather=False)
