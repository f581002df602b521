"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "panelcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone keeps TIMESTAMP_NTZ bars and DATE arithmetic stable, AQE
    coalesces small shuffle partitions and splits skewed ones at run time.
    ``driver_memory`` only takes effect when this call launches the JVM, i.e. in local
    mode, where all tasks share the driver heap (forest fits let each task hold up to
    256 MB of split statistics). On a cluster, size memory in the deployment instead.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Jobs never fall back to a
    machine-local folder: when the setting is missing the caller must set it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, task: Callable, over: Iterable, at_once: int) -> list:
    """``task`` of every item, ``at_once`` at a time; each has job properties of its own."""
    tasks = [inheritable_thread_target(spark)(partial(task, item)) for item in over]
    with ThreadPool(at_once) as pool:
        return pool.map(lambda run: run(), tasks, chunksize=1)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does when the driver's JVM
    collects the objects that refer to them. A long row of fits would fill the disks before."""
    spark.sparkContext._jvm.System.gc()


__all__ = ["build_session", "checkpoint_root", "ensure_checkpoint_dir", "free_shuffles", "scratch_path",
           "side_by_side"]
