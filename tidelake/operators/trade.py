"""Trade reports: what was sold and bought, by whom, where and when.

All inputs are staged transactions (types lower-cased, measures as floats).
A sale is a row whose staged type is exactly ``'venta'``, a purchase
``'compra'``; any other type, untrimmed spellings and null included, is
neither.  Aggregations pre-aggregate on the map side, so a hot name costs
one row per task before the shuffle.  Reports over Q3's sale-client pairs
never build the pairs: they aggregate sales per name first and join those
per-name totals to the client rows, which gives the same sums without the
row multiplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidelake.functions.rules import STAGED_CLIENTES_SQL as _C
from tidelake.functions.rules import STAGED_PROVEEDORES_SQL as _P
from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T
from tidelake.operators.lake_queries import amount

def is_sale() -> F.Column:
    return F.col("tipo_transaccion") == F.lit("venta")


def is_purchase() -> F.Column:
    return F.col("tipo_transaccion") == F.lit("compra")


def _totals(df: DataFrame, key: str, count_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.col("cantidad_comprada").cast("double")).alias("cantidad_total"),
        F.sum(amount().cast("double")).alias("total_pagado"),
    )


def sales_by_client(transacciones: DataFrame) -> DataFrame:
    """Per sale name (null its own group): sale rows, quantity sold, amount billed."""
    return _totals(transacciones.where(is_sale()), "nombre_entidad", "sales")


def purchases_by_supplier(transacciones: DataFrame) -> DataFrame:
    """Per purchase name (null its own group): purchase rows, energy bought, amount paid."""
    return _totals(transacciones.where(is_purchase()), "nombre_entidad", "purchases")


def energy_mix(transacciones: DataFrame) -> DataFrame:
    """Rows, energy and money per staged transaction type and energy type."""
    return transacciones.groupBy("tipo_transaccion", "tipo_energia").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("cantidad_comprada").cast("double")).alias("cantidad_total"),
        F.sum(amount().cast("double")).alias("total_pagado"),
    )


def energy_balance_by_load(transacciones: DataFrame) -> DataFrame:
    """Per load day and energy type: energy bought, energy sold and the net position."""
    q = F.col("cantidad_comprada").cast("double")
    bought = F.coalesce(F.sum(F.when(is_purchase(), q)), F.lit(0.0))
    sold = F.coalesce(F.sum(F.when(is_sale(), q)), F.lit(0.0))
    return (transacciones.where(is_sale() | is_purchase())
            .groupBy("load_date", "tipo_energia")
            .agg(bought.alias("bought_kwh"), sold.alias("sold_kwh"))
            .withColumn("net_kwh", F.col("bought_kwh") - F.col("sold_kwh")))


def running_energy_position(transacciones: DataFrame) -> DataFrame:
    """Per energy type and load day: the day's net position and its running total.

    The window runs over the daily balance (days x energy types), never over
    transaction rows.
    """
    daily = energy_balance_by_load(transacciones).where(F.col("tipo_energia").isNotNull())
    w = Window.partitionBy("tipo_energia").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("tipo_energia", "load_date", "net_kwh",
                        F.sum("net_kwh").over(w).alias("cumulative_kwh"))


def margin_by_energy(transacciones: DataFrame) -> DataFrame:
    """Per energy type: quantity-weighted purchase and sale prices and their margin."""
    q = F.col("cantidad_comprada").cast("double")
    p = F.col("precio").cast("double")
    usable = q.isNotNull() & p.isNotNull() & (q > 0)

    def weighted(kind):
        num = F.sum(F.when(kind & usable, q * p))
        den = F.sum(F.when(kind & usable, q))
        return num / den

    return (transacciones.where(F.col("tipo_energia").isNotNull() & (is_sale() | is_purchase()))
            .groupBy("tipo_energia")
            .agg(weighted(is_purchase()).alias("buy_price"), weighted(is_sale()).alias("sell_price"))
            .withColumn("margin", F.col("sell_price") - F.col("buy_price")))


def daily_trade_summary(transacciones: DataFrame) -> DataFrame:
    """Per load day: sale, purchase and other rows, and amounts billed and paid."""
    a = amount().cast("double")
    return (transacciones.groupBy("load_date").agg(
        F.count_if(is_sale()).alias("sales"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(is_sale(), a)).alias("sales_amount"),
        F.sum(F.when(is_purchase(), a)).alias("purchases_amount"))
        .select("load_date", "sales", "purchases",
                (F.col("_rows") - F.col("sales") - F.col("purchases")).alias("other_rows"),
                "sales_amount", "purchases_amount"))


def top_clients(transacciones: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sale names with the largest amount billed, ranked 1..n.

    Ties are broken by name, so ranks are unique.  The limit is a distributed
    top-k: each task keeps its own best ``n`` before the final merge.
    """
    totals = sales_by_client(transacciones).where(
        F.col("nombre_entidad").isNotNull() & F.col("total_pagado").isNotNull())
    order = [F.col("total_pagado").desc(), F.col("nombre_entidad").asc()]
    best = totals.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "nombre_entidad", "total_pagado")


def _sales_per_name(transacciones: DataFrame, *extra: str) -> DataFrame:
    """Sale count and summed amount per name (and extra keys); null names drop."""
    return (transacciones.where(is_sale() & F.col("nombre_entidad").isNotNull())
            .groupBy("nombre_entidad", *extra)
            .agg(F.count(F.lit(1)).alias("_pairs"), F.sum(amount().cast("double")).alias("_amount")))


def _client_pairs(per_name: DataFrame, clientes: DataFrame) -> DataFrame:
    clients = clientes.select(F.col("nombre").alias("nombre_entidad"), "ciudad")
    return per_name.join(clients, "nombre_entidad", "inner")


def sales_by_city(transacciones: DataFrame, clientes: DataFrame) -> DataFrame:
    """Q3's sale-client pairs counted and their amounts summed per client city."""
    pairs = _client_pairs(_sales_per_name(transacciones), clientes)
    return pairs.groupBy("ciudad").agg(F.sum("_pairs").alias("pairs"), F.sum("_amount").alias("total_pagado"))


def client_rank_in_city(transacciones: DataFrame, clientes: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` names by amount billed in each client city, over Q3's pairs."""
    pairs = _client_pairs(_sales_per_name(transacciones), clientes).where(F.col("ciudad").isNotNull())
    per_city = (pairs.groupBy("ciudad", "nombre_entidad").agg(F.sum("_amount").alias("total_pagado"))
                .where(F.col("total_pagado").isNotNull()))
    w = Window.partitionBy("ciudad").orderBy(F.col("total_pagado").desc(), F.col("nombre_entidad").asc())
    ranked = per_city.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("ciudad", "rank", "nombre_entidad", "total_pagado")


def sales_rollup_city_energy(transacciones: DataFrame, clientes: DataFrame) -> DataFrame:
    """Amounts billed by client city and energy type, with city subtotals and a grand total."""
    pairs = _client_pairs(_sales_per_name(transacciones, "tipo_energia"), clientes)
    rolled = pairs.rollup("ciudad", "tipo_energia").agg(
        F.grouping_id().alias("_gid"), F.sum("_pairs").alias("pairs"), F.sum("_amount").alias("total_pagado"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "city").otherwise("total")
    return rolled.select(level.alias("level"), "ciudad", "tipo_energia", "pairs", "total_pagado")


def suppliers_by_energy(proveedores: DataFrame) -> DataFrame:
    """Suppliers and rows per staged energy type in the newest supplier load."""
    newest = proveedores.select(F.max("load_date")).scalar()
    return (proveedores.where(F.col("load_date") == newest)
            .groupBy("tipo_energia")
            .agg(F.count_distinct("nombre_proveedor").alias("suppliers"), F.count(F.lit(1)).alias("rows")))


def id_type_mix_by_load(clientes: DataFrame) -> DataFrame:
    """Client rows per load day and staged document type."""
    return clientes.groupBy("load_date", "tipo_identificacion").agg(F.count(F.lit(1)).alias("rows"))



def monthly_energy_trade(transacciones: DataFrame) -> DataFrame:
    """Per load month and staged energy type: energy and money bought and sold.

    Months come from the load day (``YYYY-MM``); a trend view of the
    quarter's rising volumes.  Sums skip nulls and are 0 when nothing counts.
    """
    q = F.col("cantidad_comprada").cast("double")
    a = amount().cast("double")
    zero = F.lit(0.0)
    return (transacciones.where(is_sale() | is_purchase())
            .groupBy(F.substring("load_date", 1, 7).alias("month"), "tipo_energia")
            .agg(F.coalesce(F.sum(F.when(is_purchase(), q)), zero).alias("bought_kwh"),
                 F.coalesce(F.sum(F.when(is_sale(), q)), zero).alias("sold_kwh"),
                 F.coalesce(F.sum(F.when(is_purchase(), a)), zero).alias("paid"),
                 F.coalesce(F.sum(F.when(is_sale(), a)), zero).alias("billed")))

# Reference SQL for each report, over the raw tables.  The Q3-based ones
# build the sale-client pairs explicitly.

_AMOUNT = "CAST(CAST(cantidad_comprada * precio AS FLOAT) AS DOUBLE)"
SALES_BY_CLIENT_SQL = f"""WITH t AS ({_T})
SELECT nombre_entidad, count(*) AS sales, sum(CAST(cantidad_comprada AS DOUBLE)) AS cantidad_total,
       sum({_AMOUNT}) AS total_pagado
FROM t WHERE tipo_transaccion = 'venta' GROUP BY nombre_entidad"""
PURCHASES_BY_SUPPLIER_SQL = f"""WITH t AS ({_T})
SELECT nombre_entidad, count(*) AS purchases, sum(CAST(cantidad_comprada AS DOUBLE)) AS cantidad_total,
       sum({_AMOUNT}) AS total_pagado
FROM t WHERE tipo_transaccion = 'compra' GROUP BY nombre_entidad"""
ENERGY_MIX_SQL = f"""WITH t AS ({_T})
SELECT tipo_transaccion, tipo_energia, count(*) AS rows, sum(CAST(cantidad_comprada AS DOUBLE)) AS cantidad_total,
       sum({_AMOUNT}) AS total_pagado
FROM t GROUP BY tipo_transaccion, tipo_energia"""
_BALANCE = f"""WITH t AS ({_T}), b AS (
SELECT load_date, tipo_energia,
       coalesce(sum(CASE WHEN tipo_transaccion = 'compra' THEN CAST(cantidad_comprada AS DOUBLE) END), 0) AS bought_kwh,
       coalesce(sum(CASE WHEN tipo_transaccion = 'venta' THEN CAST(cantidad_comprada AS DOUBLE) END), 0) AS sold_kwh
FROM t WHERE tipo_transaccion IN ('venta', 'compra') GROUP BY load_date, tipo_energia)"""
ENERGY_BALANCE_BY_LOAD_SQL = _BALANCE + """
SELECT load_date, tipo_energia, bought_kwh, sold_kwh, bought_kwh - sold_kwh AS net_kwh FROM b"""
RUNNING_ENERGY_POSITION_SQL = _BALANCE + """
SELECT tipo_energia, load_date, bought_kwh - sold_kwh AS net_kwh,
       sum(bought_kwh - sold_kwh) OVER (PARTITION BY tipo_energia ORDER BY load_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_kwh
FROM b WHERE tipo_energia IS NOT NULL"""
MARGIN_BY_ENERGY_SQL = f"""WITH t AS ({_T}), u AS (
SELECT tipo_transaccion, tipo_energia, CAST(cantidad_comprada AS DOUBLE) AS q, CAST(precio AS DOUBLE) AS p,
       cantidad_comprada IS NOT NULL AND precio IS NOT NULL AND cantidad_comprada > 0 AS ok
FROM t WHERE tipo_energia IS NOT NULL AND tipo_transaccion IN ('venta', 'compra')),
g AS (SELECT tipo_energia,
       sum(CASE WHEN tipo_transaccion = 'compra' AND ok THEN q * p END)
         / sum(CASE WHEN tipo_transaccion = 'compra' AND ok THEN q END) AS buy_price,
       sum(CASE WHEN tipo_transaccion = 'venta' AND ok THEN q * p END)
         / sum(CASE WHEN tipo_transaccion = 'venta' AND ok THEN q END) AS sell_price
FROM u GROUP BY tipo_energia)
SELECT tipo_energia, buy_price, sell_price, sell_price - buy_price AS margin FROM g"""
DAILY_TRADE_SUMMARY_SQL = f"""WITH t AS ({_T})
SELECT load_date,
       count(*) FILTER (WHERE tipo_transaccion = 'venta') AS sales,
       count(*) FILTER (WHERE tipo_transaccion = 'compra') AS purchases,
       count(*) FILTER (WHERE tipo_transaccion IS NULL OR tipo_transaccion NOT IN ('venta', 'compra')) AS other_rows,
       sum({_AMOUNT}) FILTER (WHERE tipo_transaccion = 'venta') AS sales_amount,
       sum({_AMOUNT}) FILTER (WHERE tipo_transaccion = 'compra') AS purchases_amount
FROM t GROUP BY load_date"""
TOP_CLIENTS_SQL = f"""WITH t AS ({_T}), s AS (
SELECT nombre_entidad, sum({_AMOUNT}) AS total_pagado FROM t
WHERE tipo_transaccion = 'venta' AND nombre_entidad IS NOT NULL GROUP BY nombre_entidad)
SELECT CAST(row_number() OVER (ORDER BY total_pagado DESC, nombre_entidad) AS INTEGER) AS rank,
       nombre_entidad, total_pagado
FROM s WHERE total_pagado IS NOT NULL
QUALIFY row_number() OVER (ORDER BY total_pagado DESC, nombre_entidad) <= 100"""
_PAIRS = f"""WITH t AS ({_T}), c AS ({_C}), pairs AS (
SELECT t.nombre_entidad, t.tipo_energia, c.ciudad, {_AMOUNT.replace('cantidad_comprada', 't.cantidad_comprada').replace('precio', 't.precio')} AS amount
FROM t JOIN c ON t.nombre_entidad = c.nombre WHERE t.tipo_transaccion = 'venta')"""
SALES_BY_CITY_SQL = _PAIRS + """
SELECT ciudad, count(*) AS pairs, sum(amount) AS total_pagado FROM pairs GROUP BY ciudad"""
CLIENT_RANK_IN_CITY_SQL = _PAIRS + """, g AS (
SELECT ciudad, nombre_entidad, sum(amount) AS total_pagado FROM pairs WHERE ciudad IS NOT NULL
GROUP BY ciudad, nombre_entidad HAVING sum(amount) IS NOT NULL)
SELECT ciudad, CAST(row_number() OVER (PARTITION BY ciudad ORDER BY total_pagado DESC, nombre_entidad) AS INTEGER) AS rank,
       nombre_entidad, total_pagado
FROM g QUALIFY row_number() OVER (PARTITION BY ciudad ORDER BY total_pagado DESC, nombre_entidad) <= 3"""
SALES_ROLLUP_CITY_ENERGY_SQL = _PAIRS + """
SELECT CASE grouping(ciudad, tipo_energia) WHEN 0 THEN 'detail' WHEN 1 THEN 'city' ELSE 'total' END AS level,
       ciudad, tipo_energia, count(*) AS pairs, sum(amount) AS total_pagado
FROM pairs GROUP BY ROLLUP (ciudad, tipo_energia)"""
SUPPLIERS_BY_ENERGY_SQL = f"""WITH p AS ({_P})
SELECT tipo_energia, count(DISTINCT nombre_proveedor) AS suppliers, count(*) AS rows
FROM p WHERE load_date = (SELECT max(load_date) FROM proveedores) GROUP BY tipo_energia"""
ID_TYPE_MIX_BY_LOAD_SQL = f"""WITH c AS ({_C})
SELECT load_date, tipo_identificacion, count(*) AS rows FROM c GROUP BY load_date, tipo_identificacion"""
MONTHLY_ENERGY_TRADE_SQL = f"""WITH t AS ({_T})
SELECT substr(load_date, 1, 7) AS month, tipo_energia,
       coalesce(sum(CASE WHEN tipo_transaccion = 'compra' THEN CAST(cantidad_comprada AS DOUBLE) END), 0) AS bought_kwh,
       coalesce(sum(CASE WHEN tipo_transaccion = 'venta' THEN CAST(cantidad_comprada AS DOUBLE) END), 0) AS sold_kwh,
       coalesce(sum(CASE WHEN tipo_transaccion = 'compra' THEN {_AMOUNT} END), 0) AS paid,
       coalesce(sum(CASE WHEN tipo_transaccion = 'venta' THEN {_AMOUNT} END), 0) AS billed
FROM t WHERE tipo_transaccion IN ('venta', 'compra') GROUP BY substr(load_date, 1, 7), tipo_energia"""
