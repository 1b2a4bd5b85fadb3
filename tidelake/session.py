"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every tidelake job relies on.  Adaptive execution re-plans joins
# from runtime sizes and splits skewed shuffle partitions; UTC keeps load
# days and file times stable whatever the machine's zone.  Tasks write the load
# days of their rows side by side, so rows aren't sorted by day (and spilled)
# before they are written.  Tables of short texts take some 20 times more room in
# a grouping task than in Parquet, so a task scans 32 MB of files at most.
# Shuffles start in many parts, which adaptive execution merges up to 8 MB, so what
# a task groups or sorts doesn't grow with the tables.  Joins don't sort the rows of a
# very frequent name where the other side is small enough to look up, and else split
# them; 8 MB is little since such rows compress well.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}

# The settings of JOB_CONF that bound the work of a task, whatever the session was started with.
TASK_BOUNDS = ("spark.sql.files.maxPartitionBytes", "spark.sql.maxConcurrentOutputFileWriters",
               "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
               "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold")


# Starting settings for a large cluster (hundreds of executors, tens of TB per
# job).  Shuffles start wide and adaptive execution merges small partitions
# towards the advisory size, so one setting serves both a day's load and a
# multi-year backfill; skewed join partitions are split at run time on top of
# the explicit salting of hot names.
CLUSTER_CONF = {
    **JOB_CONF,
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "snappy",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidelake") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session settings tidelake jobs expect."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        root = tempfile.mkdtemp(prefix="tidelake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint root for one job run; Spark makes it when it writes there."""
    return f"{checkpoint_root(spark)}/tidelake-work/{name}-{uuid.uuid4().hex[:12]}"


def in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions from driver threads; Spark schedules their jobs side by side."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
