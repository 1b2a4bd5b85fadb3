"""The staged zone: typed Parquet, one ``load_date=<day>`` partition per load.

Writes replace exactly the days they carry (dynamic partition overwrite), so
reruns are idempotent and other days are untouched; Spark's commit protocol
publishes a day only when its job succeeds, so a failed rerun keeps the
earlier rows.  A load with no rows cannot replace a day that way, so that day
is overwritten directly with an empty file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import validate_load_date

DEFAULT_COMPRESSION = "snappy"
# Codecs the Parquet writer accepts; "none" and "uncompressed" write plain pages.
COMPRESSIONS = ("none", "uncompressed", "snappy", "gzip", "lz4", "zstd")


def staged_path(staged_root: str, entity: str) -> str:
    return f"{staged_root}/{entity}"


def _check_codec(compression: str) -> str:
    if compression not in COMPRESSIONS:
        raise ValueError(f"compression must be one of {COMPRESSIONS}, got {compression!r}")
    return compression


def replace_load_partitions(df: DataFrame, path: str, days: Sequence[str],
                            compression: str = DEFAULT_COMPRESSION, single_file: bool = False,
                            fmt: str = "parquet", count_rows: bool = True) -> dict[str, int | None]:
    """Publish ``df`` (which has ``load_date``) replacing exactly the given days.

    Returns the number of rows written per day.  Days in ``days`` without
    rows are emptied.  ``single_file`` writes one file per day; the input is
    still read in parallel and only the final write is a single task per day.
    The write observes only the set of days it saw (one entry per day, not
    per row); the per-day counts are then read back from the new files'
    footers, which also proves the days are readable.  With
    ``count_rows=False`` that read-back is skipped and days with rows map to
    None.
    """
    days = [validate_load_date(d) for d in days]
    _check_codec(compression)
    obs = Observation(f"staged_days_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set("load_date").alias("days"))
    if single_file:
        observed = observed.repartition(1) if len(days) == 1 else observed.repartition("load_date")
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy("load_date").format(fmt).save(path))
    seen = set(obs.get["days"] or [])
    for d in days:
        if d not in seen:
            (df.where(F.lit(False)).drop("load_date").coalesce(1).write.mode("overwrite")
             .option("compression", compression).format(fmt).save(f"{path}/load_date={d}"))
    counts: dict[str, int | None] = {d: (0 if d not in seen else None) for d in days}
    if seen and count_rows:
        written = (df.sparkSession.read.format(fmt).load(path)
                   .where(F.col("load_date").cast("string").isin(sorted(seen)))
                   .groupBy(F.col("load_date").cast("string").alias("d")).count().collect())
        counts.update({r["d"]: int(r["count"]) for r in written})
    return counts


def write_staged_parquet(df: DataFrame, staged_root: str, entity: str, load_date: str,
                         compression: str = DEFAULT_COMPRESSION, single_file: bool = False) -> int:
    """Publish one staged load (without ``load_date``) as that day's partition; returns its rows."""
    day = validate_load_date(load_date)
    rows = df.drop("load_date").withColumn("load_date", F.lit(day))
    return replace_load_partitions(rows, staged_path(staged_root, entity), [day], compression, single_file)[day]


def read_staged(spark: SparkSession, staged_root: str, entity: str, load_date: str | None = None,
                merge_schema: bool = True) -> DataFrame:
    """All loads of a staged entity (``load_date`` last, as text), or one day."""
    df = spark.read.option("mergeSchema", merge_schema).parquet(staged_path(staged_root, entity))
    df = df.withColumn("load_date", F.col("load_date").cast("string"))
    if load_date is not None:
        df = df.where(F.col("load_date") == F.lit(validate_load_date(load_date)))
    return df


def compact_staged_day(spark: SparkSession, staged_root: str, entity: str, load_date: str,
                       compression: str = "none") -> int:
    """Rewrite one staged day as a single data file with the same rows.

    The day is first checkpointed to the session's checkpoint folder, so the
    rewrite does not read the files it replaces, then republished with a
    dynamic overwrite of that day only: readers see either the old files or
    the new one.  Returns the row count.
    """
    day = validate_load_date(load_date)
    # Only this day's folder, so columns that later days gained stay out of it.
    rows = (spark.read.parquet(f"{staged_path(staged_root, entity)}/load_date={day}")
            .withColumn("load_date", F.lit(day)).checkpoint(eager=True))
    written = replace_load_partitions(rows, staged_path(staged_root, entity), [day],
                                      compression=compression, single_file=True)
    return written[day]
