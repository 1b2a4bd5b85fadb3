"""Rebuilding the whole staged history under changed column rules.

All raw loads are staged anew into a folder of their own, which can stop and
resume like any backfill.  Only then do the registered tables move to it, so
readers see the old history until the new one is complete.  The old folder
stays as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import DEFAULT_RULES, Rule, standardize
from tidelake.plans.staging import ENTITIES, backfill, raw_load_days, raw_loads
from tidelake.sources.catalog import register_table
from tidelake.sources.inbox import is_header_mismatch
from tidelake.sources.staged import staged_path


def restage_history(spark: SparkSession, raw_root: str, new_root: str, rules: Mapping[str, Rule], database: str,
                    entities: Iterable[str] = ENTITIES, max_batches: int | None = None) -> bool:
    """Stage every raw load under ``rules`` into ``new_root``, then move the tables of ``database`` there.

    Call it again with the same arguments to resume after a stop.  With
    ``max_batches`` it stops after that many batches of days and returns False
    as long as loads are missing; the tables then still show the old history.
    """
    entities = list(entities)
    done = backfill(spark, raw_root, f"{new_root}/staged", f"{new_root}/progress", entities, rules, max_batches=max_batches)
    staged = {(r["entity"], r["load_date"]) for r in done.select("entity", "load_date").collect()}
    if any((entity, day) not in staged for entity in entities for day in raw_load_days(spark, raw_root, entity)):
        return False
    for entity in entities:
        move_table(spark, database, entity, staged_path(f"{new_root}/staged", entity))
    return True


def move_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let a registered table show the load days below ``path`` instead of those it showed; no files are deleted.

    The new table is complete before it takes the name.
    """
    mark = uuid.uuid4().hex[:8]
    new, old = f"{table}_new_{mark}", f"{table}_old_{mark}"
    register_table(spark, database, new, path)
    existed = spark.catalog.tableExists(f"{database}.{table}")
    if existed:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` RENAME TO `{database}`.`{old}`")
    spark.sql(f"ALTER TABLE `{database}`.`{new}` RENAME TO `{database}`.`{table}`")
    if existed:
        spark.sql(f"DROP TABLE `{database}`.`{old}`")


def changed_values(spark: SparkSession, raw_root: str, new_rules: Mapping[str, Rule],
                   old_rules: Mapping[str, Rule] = DEFAULT_RULES, entities: Iterable[str] = ENTITIES) -> DataFrame:
    """Every staged value that the new rules change: ``table_name, column, old_value, new_value, rows``.

    Both rule sets are applied to the same raw rows in one pass, and only
    values that differ are shuffled, after they are counted.
    """
    changed = [c for c in {**old_rules, **new_rules} if new_rules.get(c) is not old_rules.get(c)]

    def report(entity: str, checked: bool) -> DataFrame:
        raw = raw_loads(spark, raw_root, entity, raw_load_days(spark, raw_root, entity), checked)
        columns = [c for c in changed if c in raw.columns]
        both = raw.select(*(F.col(c).alias(f"{c}_old") for c in columns), *(F.col(c).alias(f"{c}_new") for c in columns))
        both = standardize(standardize(both, {f"{c}_old": old_rules[c] for c in columns if c in old_rules}),
                           {f"{c}_new": new_rules[c] for c in columns if c in new_rules})
        pairs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}_old").cast("string").alias("old_value"),
                          F.col(f"{c}_new").cast("string").alias("new_value")) for c in columns]
        values = both.select(F.inline(F.array(*pairs).cast(
            "array<struct<column: string, old_value: string, new_value: string>>")))
        return (values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
                .groupBy("column", "old_value", "new_value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(entity).alias("table_name"), "column", "old_value", "new_value", "rows"))

    def checked_report(entity: str) -> DataFrame:
        try:  # the counts are written, so that a differing header shows here and not at the reader
            return report(entity, checked=True).checkpoint()
        except Exception as exc:
            if not is_header_mismatch(exc):
                raise
            return report(entity, checked=False)

    return reduce(DataFrame.unionByName, [checked_report(entity) for entity in entities])
