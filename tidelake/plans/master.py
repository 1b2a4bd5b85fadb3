"""A client master table kept current by merging client loads one at a time.

The master is a :class:`~tidelake.sources.versions.VersionedTable` in parts by
a hash of the document number.  A merge reads one load, adds its documents to
the parts they fall in and publishes them in one step, so a merge that fails
leaves the previous master current.  Merging a load that is already in the master does
nothing, and the merge rule itself doesn't depend on the order of loads
(:func:`tidelake.operators.clients.merge_client_rows`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import validate_load_date
from tidelake.operators.clients import MASTER_COLUMNS, client_load_rows, merge_client_rows
from tidelake.sources.versions import VersionedTable, part_by_hash

#: Parts of a new master; take about one for every ten million clients.
PARTS = 16
_MASTER = ("identificacion string, tipo_identificacion string, nombre string, ciudad string, "
           "first_load string, last_load string")


def client_master(spark: SparkSession, master_root: str) -> VersionedTable:
    """The master below ``master_root``; ``read()`` gives its rows."""
    return VersionedTable(spark, master_root, _MASTER, merge_client_rows)


def merge_load(master: VersionedTable, clientes: DataFrame, load_date: str, parts: int = PARTS) -> bool:
    """Merge the staged client rows of one load day; False when that day was already merged.

    ``parts`` must stay the same for the life of a master.
    """
    day = validate_load_date(load_date)
    if day in master.changes():
        return False
    load = client_load_rows(clientes.where(F.col("load_date") == F.lit(day)))
    rows = load.withColumns({"first_load": F.col("load_date"), "last_load": F.col("load_date")}).select(*MASTER_COLUMNS)
    master.add(rows, day, part_by_hash("identificacion", parts))
    return True


def upsert_client_master(spark: SparkSession, clientes: DataFrame, master_root: str,
                         load_dates: Iterable[str] | None = None, parts: int = PARTS) -> DataFrame:
    """Merge every client load (or the given days) in day order; returns the master.

    Keep ``clientes`` partitioned by load day, so that a merge reads its load only.
    """
    if load_dates is None:
        load_dates = [r["load_date"] for r in clientes.select("load_date").distinct().collect()]
    master = client_master(spark, master_root)
    for day in sorted(load_dates):
        merge_load(master, clientes, day, parts)
    return master.read()
