"""A staged table that remembers what each load day held, so that a bad load can be undone.

The table is a :class:`~tidelake.sources.versions.VersionedTable` with a part
for each load day.  Rolling back a day only points the table to the folder that
the day had before: no rows are copied, other days stay as they are, and
readers see the day as a whole, before or after.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.rules import validate_load_date
from tidelake.sources.versions import PART, VersionedTable


def staged_history(spark: SparkSession, root: str, schema: StructType | str) -> VersionedTable:
    """The table below ``root``; ``read(version)`` gives its rows as of a version."""
    return VersionedTable(spark, root, schema)


def stage_version(table: VersionedTable, rows: DataFrame, label: str, days: Iterable[str] = ()) -> int:
    """Replace the load days that staged ``rows`` hold, and empty those of ``days`` without rows."""
    return table.replace(rows.withColumn(PART, F.col("load_date")), label, [validate_load_date(d) for d in days])


def roll_back(table: VersionedTable, days: Iterable[str], version: int) -> int:
    """Give ``days`` the rows they held in ``version``; a day without rows then becomes empty."""
    days = [validate_load_date(d) for d in days]
    return table.restore(version, f"roll back {', '.join(days)} to version {version}", days)


def volumes_by_version(table: VersionedTable) -> DataFrame:
    """Rows and kWh of each load day in every version."""
    parts = [table.read(version).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("cantidad_comprada").cast("double")).alias("kwh"))
        .select(F.lit(version).alias("version"), "load_date", "rows", "kwh") for version in range(1, table.version + 1)]
    return reduce(DataFrame.unionByName, parts)
