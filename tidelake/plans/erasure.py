"""Erasing clients from every zone of the lake.

Rows of the clients go, and with them their names on transactions, which keep
all other values.  What to erase is worked out once and written to a journal
before anything changes, because it can't be worked out again from zones that
are half erased.  Each step then leaves the same rows however often it runs, so a
stopped run is completed by running it again with the same journal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.plans.staging import raw_load_days, raw_loads, staged_row_counts, union_by_name
from tidelake.sources.inbox import BRANCH_LEVEL, CSV_OPTIONS, hadoop_path, read_checked_csv, write_raw_days
from tidelake.sources.raw import raw_day_path
from tidelake.sources.staged import read_staged, replace_load_partitions, staged_path

ENTITIES = ("clientes", "transacciones")


def identity(document: Column) -> Column:
    """The document number that requests name: without hyphens."""
    return F.replace(document, F.lit("-"), F.lit(""))


def _journal(spark: SparkSession, path: str) -> DataFrame | None:
    """A table of the journal, or None if it was not completely written."""
    _, files = hadoop_path(spark, path)
    return spark.read.parquet(path) if files.exists(hadoop_path(spark, f"{path}/_SUCCESS")[0]) else None


def _without_clients(rows: DataFrame, identities: DataFrame) -> DataFrame:
    return rows.join(identities, identity(F.col("identificacion")) == F.col("identity"), "left_anti")


def _without_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    found = rows.join(names, F.col("nombre_entidad") == F.col("erased_name"), "left")
    kept = F.when(F.col("erased_name").isNull(), F.col("nombre_entidad")).alias("nombre_entidad")
    return found.select(*[kept if c == "nombre_entidad" else F.col(f"`{c}`") for c in rows.columns])


def _plan(spark: SparkSession, raw_root: str, identities: DataFrame, journal: str) -> None:
    """Write to the journal which names to erase, and how many rows of each day that concerns."""
    def rows_of(entity: str) -> DataFrame:
        days = raw_load_days(spark, raw_root, entity)
        return raw_loads(spark, raw_root, entity, days, checked=False)

    clients, sales = rows_of("clientes"), rows_of("transacciones")
    going = clients.join(identities, identity(F.col("identificacion")) == F.col("identity"), "left_semi")
    staying = _without_clients(clients, identities).select(F.col("nombre").alias("_name"))
    names = (going.where("nombre is not null").select(F.col("nombre").alias("erased_name")).distinct()
             .join(staying, F.col("erased_name") == F.col("_name"), "left_anti"))
    names.write.mode("overwrite").parquet(f"{journal}/names")
    names = spark.read.parquet(f"{journal}/names")
    named = sales.join(names, F.col("nombre_entidad") == F.col("erased_name"), "left_semi")
    counts = [df.groupBy("load_date").agg(F.sum(n).alias("erased")).select(F.lit(e).alias("entity"), "load_date", "erased")
              for e, df, n in (("clientes", clients, F.lit(0)), ("clientes", going, F.lit(1)),
                               ("transacciones", sales, F.lit(0)), ("transacciones", named, F.lit(1)))]
    union_by_name(counts).groupBy("entity", "load_date").agg(F.sum("erased").alias("erased")).coalesce(1).write.mode(
        "overwrite").parquet(f"{journal}/counts")


def rewrite_raw_days(spark: SparkSession, raw_root: str, entity: str, days: Sequence[str],
                     change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace raw loads by ``change`` of their rows; each keeps its own columns, and each branch its own part."""
    groups: dict[tuple, list[str]] = {}
    for day in days:
        groups.setdefault(tuple(spark.read.options(**CSV_OPTIONS).csv(raw_day_path(raw_root, entity, day)).columns), []).append(day)
    for columns, members in groups.items():
        header = [c for c in columns if c != BRANCH_LEVEL]
        rows = read_checked_csv(spark, f"{raw_root}/{entity}", header).where(F.col("load_date").cast("string").isin(members))
        rows = change(rows.withColumn("load_date", F.col("load_date").cast("string")))
        if BRANCH_LEVEL not in columns:
            write_raw_days(rows, raw_root, entity, members)
            continue
        parts = read_checked_csv(spark, f"{raw_root}/{entity}", header).select("load_date", BRANCH_LEVEL).where(
            F.col("load_date").cast("string").isin(members)).distinct().collect()
        for branch in sorted({str(p[BRANCH_LEVEL]) for p in parts}):
            own = rows.where(F.col(BRANCH_LEVEL).cast("string") == branch).drop(BRANCH_LEVEL)
            write_raw_days(own, raw_root, entity, [str(p["load_date"]) for p in parts if str(p[BRANCH_LEVEL]) == branch], branch)


def clear_results(spark: SparkSession, results_root: str) -> None:
    """Leave only the header of every saved query result, since any may name an erased client."""
    _, files = hadoop_path(spark, results_root)
    for run in files.globStatus(hadoop_path(spark, f"{results_root}/*/run=*")[0]) or []:
        path = run.getPath().toString()
        columns = spark.read.options(**CSV_OPTIONS).csv(path).columns
        empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
        empty.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def erase_clients(spark: SparkSession, raw_root: str, staged_root: str, identities: DataFrame, journal: str,
                  results_root: str | None = None, after_step: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Erase clients from the raw and the staged zone, and all saved results.

    ``identities`` has a column ``identity``: document numbers without
    hyphens.  All ``clientes`` rows with one of them are deleted.  A name on a
    transaction becomes null if it was the name of a deleted row and of no
    client that stays.  Only load days that this concerns are written again.

    ``journal`` is a folder for these requests alone.  Running them again with
    it completes a stopped run, and changes nothing after a complete one.  At
    the end the journal holds no name.  ``after_step`` is called with the name
    of each finished step.

    Returns ``entity, load_date, rows_left, erased``: for every load day the
    rows it has now, and how many rows or names the requests erased.
    """
    identities = identities.select("identity").where("identity is not null").distinct()
    counts = _journal(spark, f"{journal}/counts")
    if counts is None:
        _plan(spark, raw_root, identities, journal)
        counts = spark.read.parquet(f"{journal}/counts")
        after_step("plan")
    if _journal(spark, f"{journal}/done") is None:
        names = spark.read.parquet(f"{journal}/names")
        changes = {"clientes": lambda rows: _without_clients(rows, identities), "transacciones": lambda rows: _without_names(rows, names)}
        for entity, change in changes.items():
            days = [r["load_date"] for r in counts.where((F.col("entity") == entity) & (F.col("erased") > 0)).collect()]
            if not days:
                continue
            rewrite_raw_days(spark, raw_root, entity, days, change)
            after_step(f"raw {entity}")
            staged = read_staged(spark, staged_root, entity).where(F.col("load_date").isin(days))
            replace_load_partitions(change(staged), staged_path(staged_root, entity), days, count_rows=False)
            after_step(f"staged {entity}")
        if results_root is not None:
            clear_results(spark, results_root)
        counts.limit(0).write.mode("overwrite").parquet(f"{journal}/done")
        after_step("done")
    # Also when an earlier run stopped just before this.
    spark.createDataFrame([], "erased_name string").write.mode("overwrite").parquet(f"{journal}/names")
    left = union_by_name([staged_row_counts(spark, staged_root, e).select(F.lit(e).alias("entity"), "load_date", "rows")
                          for e in ENTITIES])
    return counts.join(left, ["entity", "load_date"], "left").select(
        "entity", "load_date", F.coalesce("rows", F.lit(0)).alias("rows_left"), "erased")
