"""A ledger that counts each transaction once, and the invoices drawn from it.

An export of movements names each transaction by its ID.  Of all exports of an
ID the one written last holds, whenever it was loaded; equal values under
different IDs are different transactions.  The ledger keeps the raw text of the
export that holds, so that loads can be merged in any order, and
:func:`ledger_rows` stages it on reading.

IDs are given out in order, so the ledger is in parts by ranges of IDs: a load
adds to the newest parts and to those of the transactions that it corrects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _STAGED
from tidelake.functions.rules import DECIMAL_RULES, DEFAULT_RULES, ENTITY_COLUMNS, Rule, standardize
from tidelake.operators.lake_queries import amount
from tidelake.sources.versions import PART, VersionedTable

VALUES = ENTITY_COLUMNS["transacciones"]
_LEDGER = ("id_transaccion long, " + ", ".join(f"{c} string" for c in VALUES)
           + ", exportado_en timestamp, held_load string, first_load string")
_LEDGER_COLUMNS = ["id_transaccion", *VALUES, "exportado_en", "held_load", "first_load"]
_INVOICES = "nombre_entidad string, month string, new_amount decimal(38,8), adjustments decimal(38,8), invoiced decimal(38,8)"

#: IDs in one part of the ledger.
IDS_PER_PART = 5_000_000


def holding_exports(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per transaction, from exports and ledger rows alike: the export written last.

    Equal times go to the later load, then to the smallest values, nulls last.
    """
    newest = F.struct((-F.unix_micros("exportado_en")).alias("age"), (-F.unix_date(F.to_date("held_load"))).alias("load"),
                      *(c for name in VALUES for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))),
                      "exportado_en", "held_load")
    held = rows.groupBy(*keys, "id_transaccion").agg(F.min(newest).alias("held"), F.min("first_load").alias("first_load"))
    return held.select(*keys, "id_transaccion", *(f"held.{c}" for c in (*VALUES, "exportado_en", "held_load")), "first_load")


def open_ledger(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, _LEDGER, holding_exports)


def merge_exports(ledger: VersionedTable, movimientos: DataFrame, label: str, ids_per_part: int = IDS_PER_PART) -> bool:
    """Merge exports of one or more loads under ``label``; False when that label was already merged.

    ``ids_per_part`` must stay the same for the life of a ledger.
    """
    if label in ledger.changes():
        return False
    rows = holding_exports(movimientos.withColumns({"held_load": F.col("load_date"), "first_load": F.col("load_date")}))
    part = F.floor(F.col("id_transaccion") / F.lit(ids_per_part))
    ledger.add(rows.select(*_LEDGER_COLUMNS), label, part)
    return True


def ledger_rows(ledger: VersionedTable, version: int | None = None, rules: Mapping[str, Rule] = DEFAULT_RULES) -> DataFrame:
    """The ledger's transactions with staged values, as of a version."""
    return standardize(ledger.read(version), rules)


def transaction_ledger(spark: SparkSession, movimientos: DataFrame, root: str) -> DataFrame:
    """Merge every load in day order into the ledger in ``root``; returns each transaction with its total paid."""
    ledger = open_ledger(spark, root)
    for day in sorted(r[0] for r in movimientos.select("load_date").distinct().collect()):
        merge_exports(ledger, movimientos.where(F.col("load_date") == F.lit(day)), day)
    return ledger_rows(ledger).select("id_transaccion", *VALUES, amount().alias("total_pagado"), "exportado_en", "first_load")


def invoices_of_month(before: DataFrame, after: DataFrame, month: str) -> DataFrame:
    """What each client is invoiced in ``month``, from the ledgers at the end of the month before and of this one.

    New sales are billed in full.  For earlier ones the difference to what the
    last ledger said is settled, also where a sale moved to another client or
    is no sale any more.  Quantities and prices that are no numbers count as 0.
    """
    paid = F.coalesce(F.col("cantidad_comprada") * F.col("precio"), F.lit(0)).cast("decimal(38,8)")
    new = F.substring("first_load", 1, 7) == F.lit(month)

    def sales(ledger: DataFrame, new_amount: Column, adjustments: Column) -> DataFrame:
        return ledger.where(F.col("tipo_transaccion") == "venta").select(
            "nombre_entidad", new_amount.cast("decimal(38,8)").alias("new_amount"),
            adjustments.cast("decimal(38,8)").alias("adjustments"))

    both = sales(after, F.when(new, paid).otherwise(0), F.when(new, 0).otherwise(paid)).unionByName(
        sales(before, F.lit(0), -paid))
    return both.groupBy("nombre_entidad").agg(
        F.sum("new_amount").alias("new_amount"), F.sum("adjustments").alias("adjustments")).select(
        "nombre_entidad", F.lit(month).alias("month"), "new_amount", "adjustments",
        (F.col("new_amount") + F.col("adjustments")).cast("decimal(38,8)").alias("invoiced"))


def monthly_invoices(spark: SparkSession, movimientos: DataFrame, root: str) -> DataFrame:
    """Invoice every month that isn't invoiced yet, in order, and return all invoices.

    ``root`` holds the ledger, which grows by a month at a time, and the
    invoices, a part for each month that is never written again.
    """
    ledger, invoices = open_ledger(spark, f"{root}/ledger"), VersionedTable(spark, f"{root}/invoices", _INVOICES)
    month_of = F.substring("load_date", 1, 7)
    for month in sorted(r[0] for r in movimientos.select(month_of).distinct().collect()):
        if month in invoices.changes():
            continue
        merge_exports(ledger, movimientos.where(month_of == F.lit(month)), month)
        version = ledger.changes()[month]
        rows = invoices_of_month(ledger_rows(ledger, version - 1, DECIMAL_RULES),
                                 ledger_rows(ledger, version, DECIMAL_RULES), month)
        invoices.replace(rows.withColumn(PART, F.lit(month)), month, [month])
    return invoices.read()


# Reference SQL, over the raw table.
_HOLDS = """QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY exportado_en DESC, load_date DESC,
 tipo_transaccion NULLS LAST, nombre_entidad NULLS LAST, cantidad_comprada NULLS LAST, precio NULLS LAST,
 tipo_energia NULLS LAST) = 1"""
TRANSACTION_LEDGER_SQL = f"""WITH transacciones AS (
SELECT *, min(load_date) OVER (PARTITION BY id_transaccion) AS first_load FROM movimientos {_HOLDS}),
staged AS ({_STAGED.replace("load_date", "id_transaccion, exportado_en, first_load")})
SELECT id_transaccion, tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia,
       CAST(cantidad_comprada * precio AS FLOAT) AS total_pagado, exportado_en, first_load
FROM staged"""
_EXACT_SQL = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?\\s*') THEN TRY_CAST(trim({c}) AS DECIMAL(18,4)) END"
MONTHLY_INVOICES_SQL = f"""WITH months AS (
SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT left(load_date, 7) AS month FROM movimientos)),
ledger AS (
SELECT month, m.*, min(load_date) OVER (PARTITION BY month, id_transaccion) AS first_load
FROM months JOIN movimientos m ON left(load_date, 7) <= month
{_HOLDS.replace("BY id_transaccion", "BY month, id_transaccion")}),
sales AS (
SELECT month, nombre_entidad, left(first_load, 7) AS first_month,
       coalesce({_EXACT_SQL.format(c="cantidad_comprada")} * {_EXACT_SQL.format(c="precio")}, 0) AS paid
FROM ledger WHERE lower(tipo_transaccion) = 'venta'),
parts AS (
SELECT month, nombre_entidad, CASE WHEN first_month = month THEN paid ELSE 0 END AS new_amount,
       CASE WHEN first_month = month THEN 0 ELSE paid END AS adjustments FROM sales
UNION ALL
SELECT months.month, nombre_entidad, 0, -paid FROM sales JOIN months ON sales.month = months.before)
SELECT nombre_entidad, month, sum(new_amount) AS new_amount, sum(adjustments) AS adjustments,
       sum(new_amount) + sum(adjustments) AS invoiced
FROM parts GROUP BY nombre_entidad, month"""
