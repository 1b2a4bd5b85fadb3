"""The lake's three standing queries and their close variants.

* Q1 :func:`clients_by_id_type` - clients of one document type.
* Q2 :func:`transaction_totals` - every transaction with its total paid.
* Q3 :func:`sales_with_clients` - sales joined to clients by name.

Inputs are staged frames (see :func:`tidelake.functions.standardize`).
Loads are never de-duplicated: a client re-sent on N days appears N times,
and Q3 multiplies accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rules import STAGED_CLIENTES_SQL as _C
from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T
from tidelake.operators.joins import DEFAULT_ROWS_PER_TASK, salted_join

CLIENT_COLUMNS = ["tipo_identificacion", "identificacion", "nombre", "ciudad", "load_date"]
TRANSACTION_COLUMNS = ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia", "load_date"]


def clients_by_id_type(clientes: DataFrame, id_type: str = "CC") -> DataFrame:
    """Q1: client rows of every load whose staged document type equals ``id_type``."""
    return clientes.where(F.col("tipo_identificacion") == F.lit(id_type)).select(*CLIENT_COLUMNS)


def amount() -> F.Column:
    """A transaction's total paid: the 32-bit float product of quantity and price."""
    return (F.col("cantidad_comprada") * F.col("precio")).cast("float")


def transaction_totals(transacciones: DataFrame) -> DataFrame:
    """Q2: every transaction with ``total_pagado``, the quantity times the unit price."""
    return transacciones.select("tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio",
                                amount().alias("total_pagado"))


def transaction_totals_for_day(transacciones: DataFrame, load_date: str) -> DataFrame:
    """Q2 for one load day; on a partitioned table the filter prunes to that day."""
    day = transacciones.where(F.col("load_date") == F.lit(load_date))
    return day.select("tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio",
                      amount().alias("total_pagado"), "load_date")


def transactions_of_type(transacciones: DataFrame, kind: str = "venta") -> DataFrame:
    """Staged transactions whose lower-cased type equals ``kind`` exactly."""
    return transacciones.where(F.col("tipo_transaccion") == F.lit(kind)).select(*TRANSACTION_COLUMNS)


def _sale_client_pairs(sales: DataFrame, clients: DataFrame, rows_per_task: int | None) -> DataFrame:
    c = clients.select("nombre", "tipo_identificacion", "identificacion", "ciudad")
    # Sales keep all their columns here: a client's sales differ in quantity, price and day, which spreads them.
    pairs = salted_join(sales, c, "nombre_entidad", "nombre", rows_per_task=rows_per_task)
    return pairs.select("nombre_entidad", "tipo_identificacion", "identificacion", "ciudad", "tipo_energia")


def sales_with_clients(transacciones: DataFrame, clientes: DataFrame,
                       rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Q3: each sale paired with every client row of the same exact name.

    Null and unmatched names drop out; repeated sales and clients sharing a
    name or re-sent on several days multiply rows.  Hot names are salted.
    """
    sales = transactions_of_type(transacciones, "venta")
    return _sale_client_pairs(sales, clientes, rows_per_task)


def newest_client_rows(clientes: DataFrame) -> DataFrame:
    """Distinct staged client rows from the newest load holding each name.

    Built from two map-side-combined aggregations (distinct rows per day, the
    newest day per name) and a join on (name, day), so a very common name is
    never gathered into one task.
    """
    cols = ["tipo_identificacion", "identificacion", "nombre", "ciudad"]
    per_day = clientes.where(F.col("nombre").isNotNull()).select(*cols, "load_date").dropDuplicates()
    newest = clientes.where(F.col("nombre").isNotNull()).groupBy(F.col("nombre").alias("_n")).agg(
        F.max("load_date").alias("_d"))
    kept = per_day.join(newest, (per_day["nombre"] == newest["_n"]) & (per_day["load_date"] == newest["_d"]))
    return kept.select(*cols)


def sales_with_latest_clients(transacciones: DataFrame, clientes: DataFrame,
                              rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Q3 against each name's newest client load only, so loads do not multiply."""
    sales = transactions_of_type(transacciones, "venta")
    return _sale_client_pairs(sales, newest_client_rows(clientes), rows_per_task)


# Reference SQL for each query, over the raw tables.

CLIENTS_BY_ID_TYPE_SQL = f"WITH c AS ({_C}) SELECT * FROM c WHERE tipo_identificacion = 'CC'"
CLIENTS_BY_ID_TYPE_LITERAL_SQL = """
SELECT tipo_identificacion, replace(identificacion, '-', '') AS identificacion, nombre, ciudad, load_date
FROM clientes WHERE tipo_identificacion = 'CC'"""
TRANSACTION_TOTALS_SQL = f"""WITH t AS ({_T})
SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio,
       CAST(cantidad_comprada * precio AS FLOAT) AS total_pagado FROM t"""
TRANSACTION_TOTALS_FOR_DAY_SQL = f"""WITH t AS ({_T})
SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio,
       CAST(cantidad_comprada * precio AS FLOAT) AS total_pagado, load_date
FROM t WHERE load_date = '2024-03-31'"""
TRANSACTIONS_OF_TYPE_SQL = f"WITH t AS ({_T}) SELECT * FROM t WHERE tipo_transaccion = 'venta'"
SALES_WITH_CLIENTS_SQL = f"""WITH t AS ({_T}), c AS ({_C})
SELECT t.nombre_entidad, c.tipo_identificacion, c.identificacion, c.ciudad, t.tipo_energia
FROM t JOIN c ON t.nombre_entidad = c.nombre WHERE t.tipo_transaccion = 'venta'"""
SALES_WITH_LATEST_CLIENTS_SQL = f"""WITH t AS ({_T}), c AS ({_C}),
newest AS (SELECT nombre, max(load_date) AS d FROM c WHERE nombre IS NOT NULL GROUP BY nombre),
lc AS (SELECT DISTINCT c.tipo_identificacion, c.identificacion, c.nombre, c.ciudad
       FROM c JOIN newest n ON c.nombre = n.nombre AND c.load_date = n.d)
SELECT t.nombre_entidad, lc.tipo_identificacion, lc.identificacion, lc.ciudad, t.tipo_energia
FROM t JOIN lc ON t.nombre_entidad = lc.nombre WHERE t.tipo_transaccion = 'venta'"""
RESULTS_AS_TEXT_SQL = f"""WITH c AS ({_C})
SELECT coalesce(tipo_identificacion, '') AS tipo_identificacion, coalesce(identificacion, '') AS identificacion,
       coalesce(nombre, '') AS nombre, coalesce(ciudad, '') AS ciudad, coalesce(load_date, '') AS load_date
FROM c WHERE tipo_identificacion = 'CC'"""


def with_exact_total(transacciones: DataFrame) -> DataFrame:
    """Decimal-staged transactions plus ``total_pagado``, their exact product as decimal(38,8)."""
    total = (F.col("cantidad_comprada") * F.col("precio")).cast("decimal(38,8)")
    return transacciones.select(*TRANSACTION_COLUMNS, total.alias("total_pagado"))
