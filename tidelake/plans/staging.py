"""Staging runs: raw CSV loads to typed, partitioned Parquet.

For each entity and load day: scan the day's raw CSV (names from its own
header), apply the column rules, and publish the day's partition with a
dynamic overwrite.  Several days of one entity are published by one Spark job;
every day still gets its own header, so reordered or extended exports keep
their values under the right names.  Nothing here shuffles: the plan is scan,
project, write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import DEFAULT_RULES, ENTITY_COLUMNS, Rule, bad_measure, standardize, validate_load_date
from tidelake.operators.quality import quarantine_bad_measures
from tidelake.sources.inbox import BRANCH_LEVEL, CSV_OPTIONS, is_header_mismatch, text_schema
from tidelake.sources.raw import raw_day_path
from tidelake.session import in_parallel
from tidelake.sources.staged import DEFAULT_COMPRESSION, replace_load_partitions, staged_path

ENTITIES = ("clientes", "proveedores", "transacciones")


def raw_load_days(spark: SparkSession, raw_root: str, entity: str) -> list[str]:
    """The load days with a raw folder for ``entity``, in order (file listing only); none if it never landed."""
    try:
        files = spark.read.format("binaryFile").load(f"{raw_root}/{entity}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    listing = files.select(F.col("load_date").cast("string").alias("load_date")).distinct()
    return sorted(r["load_date"] for r in listing.collect())


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def raw_loads(spark: SparkSession, raw_root: str, entity: str, load_dates: Sequence[str],
              checked: bool = True, options: Mapping[str, str] = {}) -> DataFrame:
    """Raw rows of several loads of one entity, every column text, ``load_date`` last.

    With ``checked`` every day is read with the first day's header as its
    schema and Spark verifies each file's header against it, so there is no
    per-day schema job; a differing header fails the read.  Otherwise each
    day is read with its own header and the days are aligned by name.
    ``options`` adds reader options.
    """
    def read(days: Sequence[str], header: list[str]) -> DataFrame:
        paths = [raw_day_path(raw_root, entity, d) for d in days]
        rows = (spark.read.schema(text_schema(header)).options(**{**CSV_OPTIONS, **options}).option("enforceSchema", "false")
                .option("basePath", f"{raw_root}/{entity}").csv(paths))
        known = [c for c in ENTITY_COLUMNS.get(entity, []) if c in header]
        ordered = known + [c for c in header if c not in known and c != "load_date"]
        return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in ordered],
                           F.col("load_date").cast("string").alias("load_date"))

    def header_of(day: str) -> list[str]:
        columns = spark.read.options(**CSV_OPTIONS).csv(raw_day_path(raw_root, entity, day)).columns
        return [c for c in columns if c != BRANCH_LEVEL]

    if checked:
        return read(load_dates, header_of(load_dates[0]))
    # Days with different headers: one checked read per group of equal headers.
    groups: dict[tuple, list[str]] = {}
    for d in load_dates:
        groups.setdefault(tuple(header_of(d)), []).append(d)
    out = union_by_name([read(days, list(header)) for header, days in groups.items()])
    return out.select(*[F.col(f"`{c}`") for c in out.columns if c != "load_date"], "load_date")


def staged_loads(spark: SparkSession, raw_root: str, entity: str, load_dates: Sequence[str],
                 rules: Mapping[str, Rule] = DEFAULT_RULES, checked: bool = True,
                 options: Mapping[str, str] = {}) -> DataFrame:
    """The staged rows of several raw loads of one entity, ``load_date`` last."""
    df = standardize(raw_loads(spark, raw_root, entity, load_dates, checked, options), rules)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != "load_date"], "load_date")


def write_quarantine(raw: DataFrame, quarantine_root: str, load_dates: Sequence[str],
                     entity: str = "transacciones") -> None:
    """Write the rows with a present but non-numeric measure to ``<quarantine_root>/<entity>/load_date=<day>/``.

    Each of ``load_dates`` is replaced, and emptied if it has no bad rows, so
    after a corrected load none of the old ones remain.
    """
    replace_load_partitions(quarantine_bad_measures(raw), f"{quarantine_root}/{entity}", load_dates, count_rows=False)


def read_quarantine(spark: SparkSession, quarantine_root: str, entity: str = "transacciones") -> DataFrame:
    """The quarantined rows of all load days, possibly none."""
    columns = [*ENTITY_COLUMNS["transacciones"], "load_date", "bad_field"]
    return spark.read.schema(text_schema(columns)).parquet(f"{quarantine_root}/{entity}").select(*columns)


def stage_loads(spark: SparkSession, raw_root: str, staged_root: str, entity: str, load_dates: Sequence[str],
                rules: Mapping[str, Rule] = DEFAULT_RULES, compression: str = DEFAULT_COMPRESSION,
                single_file: bool = False, quarantine_root: str | None = None,
                count_rows: bool = True, target: str | None = None,
                options: Mapping[str, str] = {}) -> dict[str, int | None]:
    """Stage the given raw loads of one entity and publish their days in ``target``, by default its staged folder.

    Returns the staged row count per day.  A missing raw load raises before
    anything is written.  With ``quarantine_root``, transaction rows with a
    present but non-numeric measure are also written there per load day; the
    staged data keeps them, with null measures.

    With ``options=STRICT`` a row with too few or too many fields fails the
    load, and the days keep the rows they had.
    """
    days = [validate_load_date(d) for d in load_dates]
    if not days:
        return {}
    for checked in (True, False):
        try:
            if quarantine_root is not None and entity == "transacciones":
                write_quarantine(raw_loads(spark, raw_root, entity, days, checked, options), quarantine_root, days, entity)
            df = staged_loads(spark, raw_root, entity, days, rules, checked, options)
            return replace_load_partitions(df, target or staged_path(staged_root, entity), days, compression, single_file,
                                           count_rows=count_rows)
        except Exception as exc:
            if not checked or not is_header_mismatch(exc):
                raise
    raise AssertionError("unreachable")


def stage_load(spark: SparkSession, raw_root: str, staged_root: str, entity: str, load_date: str,
               rules: Mapping[str, Rule] = DEFAULT_RULES, compression: str = DEFAULT_COMPRESSION,
               single_file: bool = False, count_rows: bool = True, options: Mapping[str, str] = {}) -> int | None:
    """Stage one entity's load for one day; returns its row count (None when not counted)."""
    day = validate_load_date(load_date)
    return stage_loads(spark, raw_root, staged_root, entity, [day], rules, compression, single_file,
                       count_rows=count_rows, options=options)[day]


def stage_all(spark: SparkSession, raw_root: str, staged_root: str, entities: Iterable[str] = ENTITIES,
              rules: Mapping[str, Rule] = DEFAULT_RULES, compression: str = DEFAULT_COMPRESSION,
              days: Iterable[str] | None = None) -> dict[str, dict[str, int]]:
    """Stage every raw load (or the given days) of each entity; entities run side by side."""
    def one(entity: str) -> dict[str, int | None]:
        wanted = sorted(days) if days is not None else raw_load_days(spark, raw_root, entity)
        return stage_loads(spark, raw_root, staged_root, entity, wanted, rules, compression)

    return in_parallel({e: (lambda e=e: one(e)) for e in entities})


def stage_entities(spark: SparkSession, raw_root: str, staged_root: str, load_date: str,
                   entities: Iterable[str] = ENTITIES, rules: Mapping[str, Rule] = DEFAULT_RULES,
                   compression: str = DEFAULT_COMPRESSION, skip_missing: bool = False) -> dict[str, int]:
    """Stage one load day for each entity; with ``skip_missing`` an entity without a raw load is skipped."""
    day = validate_load_date(load_date)
    present = None
    if skip_missing:
        present = {e for e in entities if day in raw_load_days(spark, raw_root, e)}
    out = {}
    for entity in entities:
        if present is not None and entity not in present:
            continue
        out[entity] = stage_load(spark, raw_root, staged_root, entity, day, rules, compression)
    return out


def _progress_schema() -> str:
    return "entity string, load_date string, rows bigint"


def read_progress(spark: SparkSession, progress_root: str) -> DataFrame:
    """Units a backfill has finished: ``entity, load_date, rows``."""
    try:
        return spark.read.schema(_progress_schema()).parquet(progress_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _progress_schema())
        raise


def backfill(spark: SparkSession, raw_root: str, staged_root: str, progress_root: str,
             entities: Iterable[str] = ENTITIES, rules: Mapping[str, Rule] = DEFAULT_RULES,
             batch_days: int = 16, max_batches: int | None = None,
             compression: str = DEFAULT_COMPRESSION) -> DataFrame:
    """Stage every raw load of every entity, resumably.

    Work is cut into batches of up to ``batch_days`` days of one entity.
    After a batch is published its days are appended to a progress log in
    ``progress_root``; a restart with the same arguments skips logged days and
    restages the rest.  Each batch replaces its days through a dynamic
    overwrite, so a stop in the middle of a write leaves either the old day or
    the new one, never half of it, and restaging is idempotent.
    ``max_batches`` stops after that many batches (a slice of the backfill).
    Returns the progress log.
    """
    done = {(r["entity"], r["load_date"]) for r in read_progress(spark, progress_root).collect()}
    batches = []
    for entity in entities:
        todo = [d for d in raw_load_days(spark, raw_root, entity) if (entity, d) not in done]
        batches += [(entity, todo[i:i + batch_days]) for i in range(0, len(todo), batch_days)]
    for n, (entity, days) in enumerate(batches):
        if max_batches is not None and n >= max_batches:
            break
        rows = stage_loads(spark, raw_root, staged_root, entity, days, rules, compression)
        log = spark.createDataFrame([(entity, d, rows[d]) for d in days], _progress_schema())
        log.coalesce(1).write.mode("append").parquet(progress_root)
    return read_progress(spark, progress_root)


def _reconcile_entity(spark: SparkSession, raw_root: str, staged_root: str, entity: str,
                      days: Sequence[str], checked: bool) -> list:
    raw = raw_loads(spark, raw_root, entity, days, checked)
    staged = spark.read.option("mergeSchema", True).parquet(staged_path(staged_root, entity))
    columns = [c for c in raw.columns if c != "load_date"]
    not_a_number = F.lit(False)
    for c in ("cantidad_comprada", "precio"):
        if c in columns:
            not_a_number = not_a_number | F.coalesce(bad_measure(F.col(c)), F.lit(False))

    def values(rows: DataFrame, side: str, *more: Column) -> DataFrame:
        return rows.groupBy(F.col("load_date").cast("string").alias("load_date")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), *more,
            *(F.count(F.col(f"`{c}`") if c in rows.columns else F.lit(None)).alias(f"{side}_{i}")
              for i, c in enumerate(columns)))

    both = values(raw, "raw", F.count_if(not_a_number).alias("bad")).join(values(staged, "staged"), "load_date", "left")
    # Rows with a measure that is no number, or more if a column lost more values than these explain.
    lost = [F.col(f"raw_{i}") - F.coalesce(f"staged_{i}", F.lit(0)) for i in range(len(columns))]
    return both.select(
        F.lit(entity).alias("entity"), "load_date", "raw_rows",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.greatest("bad", *lost).cast("bigint").alias("new_nulls")).collect()


def reconcile_raw_staged(spark: SparkSession, raw_root: str, staged_root: str,
                         entities: Iterable[str] = ENTITIES, fail_on_mismatch: bool = True) -> DataFrame:
    """Per entity and raw load day: raw rows, staged rows, and values staging nulled.

    ``new_nulls`` counts rows where a value present in the raw load is null
    after staging.  Both zones are read: rows whose measures are not numbers
    are expected, and a column that holds fewer values than these explain
    raises the count to what it lost.  Raises when a day's
    raw and staged counts differ.  The result has one row per entity and day,
    so it is small enough to check on the driver.
    """
    rows = []
    for entity in entities:
        days = raw_load_days(spark, raw_root, entity)
        if not days:
            continue
        try:
            rows += _reconcile_entity(spark, raw_root, staged_root, entity, days, checked=True)
        except Exception as exc:
            if not is_header_mismatch(exc):
                raise
            rows += _reconcile_entity(spark, raw_root, staged_root, entity, days, checked=False)
    bad = [r.asDict() for r in rows if r["raw_rows"] != r["staged_rows"]]
    if fail_on_mismatch and bad:
        raise RuntimeError(f"raw and staged row counts differ: {bad[:20]}")
    return spark.createDataFrame(
        rows, "entity string, load_date string, raw_rows bigint, staged_rows bigint, new_nulls bigint")


def raw_row_counts(spark: SparkSession, raw_root: str, entities: Iterable[str] = ENTITIES) -> DataFrame:
    """Data rows per entity and raw load day, read back from the raw zone."""
    parts = []
    for entity in entities:
        rows = spark.read.options(**CSV_OPTIONS).csv(f"{raw_root}/{entity}")
        parts.append(rows.groupBy(F.col("load_date").cast("string").alias("load_date"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(entity).alias("entity"), "load_date", "rows"))
    return union_by_name(parts)


def staged_row_counts(spark: SparkSession, staged_root: str, entity: str) -> DataFrame:
    """``load_date, rows`` for every staged day that holds rows."""
    return (spark.read.parquet(staged_path(staged_root, entity))
            .groupBy(F.col("load_date").cast("string").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows")))
