"""Misspelt client names: matching sale names to clients by what their letters and digits say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.rules import STAGED_CLIENTES_SQL as _C
from tidelake.functions.rules import STAGED_TRANSACCIONES_SQL as _T
from tidelake.functions.text import without_accents
from tidelake.operators.quality import unmatched_sales
from tidelake.operators.trade import sales_by_client


def folded_name(name: Column) -> Column:
    """A name without accents, case, spaces and signs; null if no letter or digit is left.

    Accents are dropped whether they are part of a letter or follow it.
    """
    return F.nullif(F.regexp_replace(without_accents(F.lower(name)), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def repair_sale_names(transacciones: DataFrame, clientes: DataFrame) -> DataFrame:
    """For each sale name without a client, the client name that it most likely misspells.

    ``client_nombre`` is the name with the same letters and digits in most client
    rows, of equally frequent ones the smallest.  ``documents`` counts the
    documents behind all such names: more than one may mean namesakes.
    ``sales`` and ``total_pagado`` are what the join of sales to clients would
    regain.  Sales and clients are reduced to a row for each name before
    anything is joined.
    """
    unmatched = unmatched_sales(transacciones, clientes).where("nombre_entidad is not null").select(
        "nombre_entidad", "sales", folded_name(F.col("nombre_entidad")).alias("_folded"))
    totals = sales_by_client(transacciones).select(F.col("nombre_entidad").alias("_name"), "total_pagado")
    document = F.nullif(F.regexp_replace("identificacion", "[^0-9]", ""), F.lit(""))
    spelled = (clientes.groupBy("nombre", document.alias("_document")).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_folded", folded_name(F.col("nombre"))).where("_folded is not null"))
    likeliest = (spelled.groupBy("_folded", "nombre").agg(F.sum("_rows").alias("_rows"))
                 .groupBy("_folded").agg(F.min_by("nombre", F.struct(-F.col("_rows"), "nombre")).alias("client_nombre")))
    documents = spelled.groupBy("_folded").agg(F.count_distinct("_document").alias("documents"))
    return (unmatched.join(totals, F.col("nombre_entidad") == F.col("_name"), "left")
            .join(likeliest.join(documents, "_folded"), "_folded", "left")
            .select("nombre_entidad", "client_nombre", F.coalesce("documents", F.lit(0)).alias("documents"),
                    "sales", "total_pagado"))


_FOLDED = "nullif(regexp_replace(lower(strip_accents({})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), '')"
REPAIR_SALE_NAMES_SQL = f"""WITH t AS ({_T}), c AS ({_C}),
u AS (SELECT nombre_entidad, count(*) AS sales,
             sum(CAST(CAST(cantidad_comprada * precio AS FLOAT) AS DOUBLE)) AS total_pagado,
             {_FOLDED.format('nombre_entidad')} AS f
      FROM t WHERE tipo_transaccion = 'venta' AND nombre_entidad IS NOT NULL
        AND nombre_entidad NOT IN (SELECT nombre FROM c WHERE nombre IS NOT NULL) GROUP BY nombre_entidad),
k AS (SELECT *, {_FOLDED.format('nombre')} AS f FROM c),
n AS (SELECT f, nombre, count(*) AS n FROM k WHERE f IS NOT NULL GROUP BY f, nombre),
best AS (SELECT f, nombre FROM n QUALIFY row_number() OVER (PARTITION BY f ORDER BY n DESC, nombre) = 1),
d AS (SELECT f, count(DISTINCT nullif(regexp_replace(identificacion, '[^0-9]', '', 'g'), '')) AS documents FROM k GROUP BY f)
SELECT u.nombre_entidad, best.nombre AS client_nombre, coalesce(d.documents, 0) AS documents, u.sales, u.total_pagado
FROM u LEFT JOIN best USING (f) LEFT JOIN d USING (f)"""
