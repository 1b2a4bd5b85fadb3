"""Data-quality checks over raw exports and staged tables.

Checks on raw text compare values exactly (case and spaces count) with null
equal to null, which is what Spark's grouping does.  Each check aggregates
before it shuffles wide rows, and joins only per-key summaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rules import bad_measure
from tidelake.functions.rules import BAD_MEASURE_SQL as _BAD
from tidelake.functions.rules import STAGED_CLIENTES_SQL as _C
from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T

RAW_TRANSACTION_COLUMNS = ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia"]


def load_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity and load day: rows, and distinct rows over all columns."""
    parts = []
    for entity, df in tables.items():
        per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.groupBy("load_date").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(entity).alias("entity"), "load_date", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_in_load(transacciones: DataFrame) -> DataFrame:
    """Raw rows exported two or more times in the same load, with their copies."""
    cols = RAW_TRANSACTION_COLUMNS + ["load_date"]
    return (transacciones.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def resent_transactions(transacciones: DataFrame) -> DataFrame:
    """Identical raw export rows found under two or more load days.

    Equal rows of a day are counted before they are shuffled, so a row that is
    repeated very often costs one count per task.  Days are numbers while they
    are compared.
    """
    day = F.unix_date(F.col("load_date").cast("date")).alias("_day")
    per_day = (transacciones.select(*RAW_TRANSACTION_COLUMNS, day)
               .groupBy(*RAW_TRANSACTION_COLUMNS, "_day").agg(F.count(F.lit(1)).alias("_rows")))
    found = per_day.groupBy(*RAW_TRANSACTION_COLUMNS).agg(
        F.min("_day").alias("_first"), F.max("_day").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("loads"), F.sum("_rows").alias("rows")).where(F.col("loads") >= 2)
    first, last = (F.date_from_unix_date(c).cast("string") for c in ("_first", "_last"))
    return found.select(*RAW_TRANSACTION_COLUMNS, first.alias("first_load"), last.alias("last_load"), "loads", "rows")


def _unmatched(rows: DataFrame, names: DataFrame, count_name: str) -> DataFrame:
    per_name = rows.groupBy("nombre_entidad").agg(
        F.count(F.lit(1)).alias(count_name),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"))
    known = names.where(F.col("_name").isNotNull()).distinct()
    # An anti-join would be moved before the grouping, where one task gets all rows of a frequent name.
    return per_name.join(known, per_name["nombre_entidad"] == known["_name"], "left").where("_name is null").drop("_name")


def unmatched_sales(transacciones: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sale names that match no client name in any load, with counts and load span."""
    sales = transacciones.where(F.col("tipo_transaccion") == "venta")
    return _unmatched(sales, clientes.select(F.col("nombre").alias("_name")), "sales")


def unmatched_purchases(transacciones: DataFrame, proveedores: DataFrame) -> DataFrame:
    """Purchase names that match no supplier name in any load, with counts and load span."""
    purchases = transacciones.where(F.col("tipo_transaccion") == "compra")
    return _unmatched(purchases, proveedores.select(F.col("nombre_proveedor").alias("_name")), "purchases")


def homonym_clients(clientes: DataFrame) -> DataFrame:
    """Client names used with two or more distinct documents (hyphens removed)."""
    return (clientes.where(F.col("nombre").isNotNull()).groupBy("nombre").agg(
        F.count_distinct("identificacion").cast("int").alias("documents"),
        F.count_distinct("ciudad").cast("int").alias("cities"))
        .where(F.col("documents") >= 2))


def category_spellings(proveedores: DataFrame, transacciones: DataFrame) -> DataFrame:
    """Each raw energy-type spelling per table, its staged value and its row count."""
    def one(df, table):
        return (df.groupBy(F.col("tipo_energia").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("source_table"), "raw_value",
                        F.lower("raw_value").alias("staged_value"), "rows"))
    return one(proveedores, "proveedores").unionByName(one(transacciones, "transacciones"))


def nonnumeric_ids(clientes: DataFrame) -> DataFrame:
    """Staged client rows whose document is missing, empty or not all ASCII digits."""
    ident = F.col("identificacion")
    bad = ident.isNull() | ~ident.rlike(r"\A[0-9]+\z")
    return clientes.where(bad).select("tipo_identificacion", "identificacion", "nombre", "ciudad", "load_date")


def missing_load_days(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity, the calendar days between its first and last load with no rows."""
    parts = []
    for entity, df in tables.items():
        days = df.select("load_date").distinct()
        span = df.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
        calendar = span.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("d")).select(
            F.date_format("d", "yyyy-MM-dd").alias("missing_day"))
        missing = calendar.join(days, calendar["missing_day"] == days["load_date"], "left_anti")
        parts.append(missing.select(F.lit(entity).alias("entity"), "missing_day"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_measures(transacciones: DataFrame) -> DataFrame:
    """Raw rows whose quantity or price text is present but not a number.

    ``bad_field`` names the field at fault: ``cantidad_comprada``, ``precio``
    or ``both``.  Staging keeps these rows with null measures; this is the
    set aside copy for follow-up.
    """
    bq = bad_measure(F.col("cantidad_comprada"))
    bp = bad_measure(F.col("precio"))
    field = F.when(bq & bp, "both").when(bq, "cantidad_comprada").otherwise("precio")
    return (transacciones.where(bq | bp)
            .select(*RAW_TRANSACTION_COLUMNS, "load_date", field.alias("bad_field")))


def distinct_transactions(staged: DataFrame) -> DataFrame:
    """Staged transactions with exact repeats inside a load removed."""
    cols = ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia", "load_date"]
    return staged.select(*cols).dropDuplicates()


def daily_volume_anomalies(transacciones: DataFrame, factor: int = 3, least_median: int = 5) -> DataFrame:
    """Load days on which a name's row count departs from its usual level.

    The usual level is the median count of the seven load days before, zeros
    included.  A day is reported if that is at least ``least_median`` and the
    day's count is above ``factor`` times it or below that part of it, so a
    name that falls silent is reported too.  Each name's counts are one array
    over the load days, whose number grows only with the calendar.
    """
    days = [r[0] for r in transacciones.select("load_date").where("load_date is not null").distinct()
            .orderBy("load_date").collect()]
    if len(days) < 8:
        days = days[:0]
    place = F.array_position(F.lit(days).cast("array<string>"), F.col("load_date")).cast("int") - 1
    per_day = transacciones.where("nombre_entidad is not null and load_date is not null").groupBy(
        "nombre_entidad", "load_date").agg(F.count(F.lit(1)).alias("rows"))
    by_place = per_day.groupBy("nombre_entidad").agg(
        F.map_from_entries(F.collect_list(F.struct(place.alias("place"), "rows"))).alias("rows"),
        F.max("rows").alias("_most")).where(F.col("_most") >= least_median)
    if not days:
        by_place = by_place.where(F.lit(False))
    dense = by_place.select("nombre_entidad", F.transform(
        F.sequence(F.lit(0), F.lit(max(0, len(days) - 1))), lambda i: F.coalesce(F.col("rows")[i], F.lit(0))).alias("counts"))
    judged = dense.select("nombre_entidad", F.inline(F.transform(
        F.sequence(F.lit(7), F.lit(max(7, len(days) - 1))), lambda i: F.struct(
            F.get(F.lit(days).cast("array<string>"), i).alias("load_date"), F.get("counts", i).alias("transactions"),
            F.get(F.sort_array(F.slice("counts", i - 6, 7)), F.lit(3)).alias("trailing_median")))))
    now, usual = F.col("transactions"), F.col("trailing_median")
    return judged.where((usual >= least_median) & ((now > factor * usual) | (factor * now < usual)))


def heavy_entities(transacciones: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Entity names carrying at least ``min_share`` of all transaction rows.

    Counts are exact and pre-aggregated per task; the total includes rows
    with a null name, which are never reported.
    """
    total = transacciones.select(F.count(F.lit(1))).scalar()
    counts = (transacciones.where(F.col("nombre_entidad").isNotNull())
              .groupBy("nombre_entidad").agg(F.count(F.lit(1)).alias("_rows")))
    return (counts.where(F.col("_rows") >= total * F.lit(min_share))
            .select("nombre_entidad", (F.col("_rows") / total).cast("double").alias("share")))



def sales_without_price(staged: DataFrame) -> DataFrame:
    """Per load day and client name, sales with a quantity but no usable price.

    These are the billing gaps: the total paid of such a sale is null, so
    revenue reports silently miss it.
    """
    gap = ((F.col("tipo_transaccion") == "venta") & F.col("cantidad_comprada").isNotNull()
           & F.col("precio").isNull())
    return (staged.where(gap).groupBy("load_date", "nombre_entidad")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("cantidad_comprada").cast("double")).alias("kwh")))

# Reference SQL for each check, over the raw tables.
def _row_counts_sql(table: str) -> str:
    return f"""SELECT '{table}' AS entity, load_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY load_date"""


LOAD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(_row_counts_sql(t) for t in ("clientes", "proveedores", "transacciones"))
DUPLICATE_ROWS_IN_LOAD_SQL = """
SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia, load_date, count(*) AS copies
FROM transacciones GROUP BY ALL HAVING count(*) >= 2"""
RESENT_TRANSACTIONS_SQL = """
SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia,
       min(load_date) AS first_load, max(load_date) AS last_load,
       CAST(count(DISTINCT load_date) AS INTEGER) AS loads, count(*) AS rows
FROM transacciones GROUP BY tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia
HAVING count(DISTINCT load_date) >= 2"""
UNMATCHED_SALES_SQL = f"""WITH t AS ({_T})
SELECT nombre_entidad, count(*) AS sales, min(load_date) AS first_load, max(load_date) AS last_load
FROM t WHERE tipo_transaccion = 'venta'
  AND (nombre_entidad IS NULL OR nombre_entidad NOT IN (SELECT nombre FROM clientes WHERE nombre IS NOT NULL))
GROUP BY nombre_entidad"""
UNMATCHED_PURCHASES_SQL = f"""WITH t AS ({_T})
SELECT nombre_entidad, count(*) AS purchases, min(load_date) AS first_load, max(load_date) AS last_load
FROM t WHERE tipo_transaccion = 'compra'
  AND (nombre_entidad IS NULL
       OR nombre_entidad NOT IN (SELECT nombre_proveedor FROM proveedores WHERE nombre_proveedor IS NOT NULL))
GROUP BY nombre_entidad"""
HOMONYM_CLIENTS_SQL = f"""WITH c AS ({_C})
SELECT nombre, CAST(count(DISTINCT identificacion) AS INTEGER) AS documents,
       CAST(count(DISTINCT ciudad) AS INTEGER) AS cities
FROM c WHERE nombre IS NOT NULL GROUP BY nombre HAVING count(DISTINCT identificacion) >= 2"""
CATEGORY_SPELLINGS_SQL = """
SELECT 'proveedores' AS source_table, tipo_energia AS raw_value, lower(tipo_energia) AS staged_value, count(*) AS rows
FROM proveedores GROUP BY tipo_energia
UNION ALL
SELECT 'transacciones', tipo_energia, lower(tipo_energia), count(*) FROM transacciones GROUP BY tipo_energia"""
NONNUMERIC_IDS_SQL = f"""WITH c AS ({_C})
SELECT * FROM c WHERE identificacion IS NULL OR NOT regexp_full_match(identificacion, '[0-9]+')"""
MISSING_LOAD_DAYS_SQL = """WITH days AS (
  SELECT DISTINCT 'clientes' AS entity, load_date FROM clientes
  UNION ALL SELECT DISTINCT 'proveedores', load_date FROM proveedores
  UNION ALL SELECT DISTINCT 'transacciones', load_date FROM transacciones),
span AS (SELECT entity, CAST(min(load_date) AS DATE) AS lo, CAST(max(load_date) AS DATE) AS hi FROM days GROUP BY entity),
cal AS (SELECT entity, strftime(unnest(generate_series(lo, hi, INTERVAL 1 DAY)), '%Y-%m-%d') AS missing_day FROM span)
SELECT cal.entity, cal.missing_day FROM cal
ANTI JOIN days ON cal.entity = days.entity AND cal.missing_day = days.load_date"""
QUARANTINE_BAD_MEASURES_SQL = f"""
SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia, load_date,
       CASE WHEN {_BAD.format(c='cantidad_comprada')} AND {_BAD.format(c='precio')} THEN 'both'
            WHEN {_BAD.format(c='cantidad_comprada')} THEN 'cantidad_comprada' ELSE 'precio' END AS bad_field
FROM transacciones WHERE {_BAD.format(c='cantidad_comprada')} OR {_BAD.format(c='precio')}"""
DISTINCT_TRANSACTIONS_SQL = f"WITH t AS ({_T}) SELECT DISTINCT * FROM t"
HEAVY_ENTITIES_SQL = """
SELECT nombre_entidad, count(*) / (SELECT count(*) FROM transacciones) AS share
FROM transacciones WHERE nombre_entidad IS NOT NULL GROUP BY nombre_entidad
HAVING count(*) >= 0.01 * (SELECT count(*) FROM transacciones)"""
SALES_WITHOUT_PRICE_SQL = f"""WITH t AS ({_T})
SELECT load_date, nombre_entidad, count(*) AS sales, sum(CAST(cantidad_comprada AS DOUBLE)) AS kwh
FROM t WHERE tipo_transaccion = 'venta' AND cantidad_comprada IS NOT NULL AND precio IS NULL
GROUP BY load_date, nombre_entidad"""
DAILY_VOLUME_ANOMALIES_SQL = """WITH d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS i
           FROM (SELECT DISTINCT load_date FROM transacciones WHERE load_date IS NOT NULL)),
n AS (SELECT DISTINCT nombre_entidad FROM transacciones WHERE nombre_entidad IS NOT NULL),
c AS (SELECT nombre_entidad, load_date, count(*) AS c FROM transacciones GROUP BY ALL),
g AS (SELECT n.nombre_entidad, d.load_date, d.i, coalesce(c.c, 0) AS transactions
      FROM n CROSS JOIN d LEFT JOIN c ON c.nombre_entidad = n.nombre_entidad AND c.load_date = d.load_date),
m AS (SELECT *, CAST(median(transactions) OVER (PARTITION BY nombre_entidad ORDER BY i
                                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS BIGINT) AS trailing_median FROM g)
SELECT nombre_entidad, load_date, transactions, trailing_median FROM m
WHERE i > 7 AND trailing_median >= 5 AND (transactions > 3 * trailing_median OR 3 * transactions < trailing_median)"""
