"""Tables partitioned by day whose updates never touch a file that is already there.

Every update writes the days it changes, whole, to a new folder ``v=<number>``. Spark marks
the folder with ``_SUCCESS`` once all of it is in place; readers take each day from the newest
marked folder that has it. An update that stops half way therefore leaves the table as it was
and can be run again. Older versions of a day stay until whoever owns the table clears them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def version_numbers(spark: SparkSession, path: str, complete: bool = True,
                    name: str = "v") -> list[int]:
    """Numbers of the ``<name>=<number>`` folders at ``path``, ascending; by default only
    those that are finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = f"{name}=*/_SUCCESS" if complete else f"{name}=*"
    found = fs.globStatus(hadoop.Path(root, marks)) or []
    folders = [s.getPath().getParent() if complete else s.getPath() for s in found]
    return sorted(int(folder.getName().split("=")[1]) for folder in folders)


def next_version(spark: SparkSession, path: str) -> str:
    """A version folder at ``path`` that no update has used, finished or not."""
    return f"{path}/v={max(version_numbers(spark, path, complete=False), default=-1) + 1}"


def _newest_days(spark: SparkSession, path: str, day_col: str) -> list[str]:
    """The folder that holds each day now: one entry per day, so bounded by the calendar."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = {}
    for number in version_numbers(spark, path):
        for status in fs.globStatus(hadoop.Path(path, f"v={number}/{day_col}=*")):
            newest[status.getPath().getName()] = f"{path}/v={number}/{status.getPath().getName()}"
    return sorted(newest.values())


def read_days(spark: SparkSession, path: str, day_col: str) -> DataFrame | None:
    """The table as its newest finished versions have it; None when nothing was written yet."""
    folders = _newest_days(spark, path, day_col)
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).drop("v")


def write_days(df: DataFrame, path: str, day_col: str) -> None:
    """Write whole days as the next version.

    Rows are brought together by day first, so a day has few files; a large day is still
    split over several tasks.
    """
    target = next_version(df.sparkSession, path)
    df.hint("rebalance", F.col(day_col)).write.partitionBy(day_col).parquet(target)


def on_days(day_col: str, days: list) -> Column:
    """Rows of the given days, among which may be None for rows without a day."""
    known = F.col(day_col).isin([d for d in days if d is not None])
    return known | F.col(day_col).isNull() if None in days else known


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a log, whose finished versions all count."""
    df.write.parquet(next_version(df.sparkSession, path))


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows that were added to the log at ``path``; None when there are none yet."""
    folders = [f"{path}/v={number}" for number in version_numbers(spark, path)]
    return spark.read.parquet(*folders) if folders else None
