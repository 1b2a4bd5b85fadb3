"""Reading the raw zone: one entity's CSV load for one day, as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import ENTITY_COLUMNS, validate_load_date
from tidelake.sources.inbox import BRANCH_LEVEL, CSV_OPTIONS


def raw_day_path(raw_root: str, entity: str, load_date: str) -> str:
    return f"{raw_root}/{entity}/load_date={validate_load_date(load_date)}"


def scan_raw_csv(spark: SparkSession, raw_root: str, entity: str, load_date: str,
                 columns: Sequence[str] | None = None, options: Mapping[str, str] = {}) -> DataFrame:
    """One entity's raw load for one day, every column as text, ``load_date`` last.

    Column names come from the day's own header, so values stay under their
    names whatever the file's column order; the known export columns are put
    back in table order (``columns``, by default the entity's), followed by
    any extra columns in file order.  Doubled quotes are decoded and white
    space is kept; empty fields and empty quoted text both read as null.  A
    missing load raises.  ``options`` adds reader options, such as ``STRICT``,
    under which a row with too few or too many fields fails the scan.
    """
    day = validate_load_date(load_date)
    df = spark.read.options(**{**CSV_OPTIONS, **options}).csv(raw_day_path(raw_root, entity, day))
    wanted = list(columns) if columns is not None else ENTITY_COLUMNS.get(entity, [])
    present = [c for c in wanted if c in df.columns]
    extra = [c for c in df.columns if c not in present and c not in ("load_date", BRANCH_LEVEL)]
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in present + extra],
                     F.lit(day).alias("load_date"))
