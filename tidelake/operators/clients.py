"""Client and supplier master data built from daily loads.

A client's identity is its document number with hyphens removed (the staged
``identificacion``).  When one load holds several rows for an identity, the
row kept is the smallest by (nombre, ciudad, tipo_identificacion) in
code-point order with nulls last.  "Newest load wins" and that tie-break are
expressed as one ``min`` over a struct key, so they run as partial
aggregations: a busy identity costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidelake.functions.rules import STAGED_CLIENTES_SQL as _C
from tidelake.operators.models import ENERGY_STEMS, energy_family
from tidelake.functions.rules import STAGED_PROVEEDORES_SQL as _P


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"_{name}_null"), F.col(name).alias(name)]


def _newest_first() -> Column:
    return (-F.unix_date(F.to_date("load_date"))).alias("_age")


def _client_pick(*, newest: bool) -> Column:
    fields = ([_newest_first()] if newest else []) + _nulls_last("nombre") + _nulls_last("ciudad") + \
        _nulls_last("tipo_identificacion") + [F.col("load_date").alias("load_date")]
    return F.struct(*fields)


def latest_clients(clientes: DataFrame) -> DataFrame:
    """The current client list: each identity's row from its newest load."""
    best = (clientes.where(F.col("identificacion").isNotNull())
            .groupBy("identificacion").agg(F.min(_client_pick(newest=True)).alias("_b")))
    return best.select("identificacion", "_b.tipo_identificacion", "_b.nombre", "_b.ciudad", "_b.load_date")


def client_history(clientes: DataFrame) -> DataFrame:
    """Each client's versions: maximal runs of loads with equal type, name and city."""
    per_load = (clientes.where(F.col("identificacion").isNotNull())
                .groupBy("identificacion", "load_date").agg(F.min(_client_pick(newest=False)).alias("_b"))
                .select("identificacion", "load_date", "_b.tipo_identificacion", "_b.nombre", "_b.ciudad"))
    by_day = Window.partitionBy("identificacion").orderBy("load_date")
    same = F.lit(True)
    for c in ("tipo_identificacion", "nombre", "ciudad"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_day))
    first = F.lag("load_date").over(by_day).isNull()
    opened = F.when(first | ~same, 1).otherwise(0)
    runs = per_load.withColumn("_opens", opened).withColumn(
        "_version", F.sum("_opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.where(F.col("_opens") == 1).select(
        "identificacion", F.col("load_date").alias("valid_from"), "tipo_identificacion", "nombre", "ciudad")
    by_start = Window.partitionBy("identificacion").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_start)
    return versions.select("identificacion", "valid_from", nxt.alias("valid_to"), "tipo_identificacion",
                           "nombre", "ciudad", nxt.isNull().alias("is_current"))


def client_load_diff(clientes: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Identities added or changed between the client lists as of two load days.

    Both lists come from a single pass: two conditional ``min`` aggregates.
    """
    pick = _client_pick(newest=True)
    both = (clientes.where(F.col("identificacion").isNotNull() & (F.col("load_date") <= new_day))
            .groupBy("identificacion").agg(
                F.min(F.when(F.col("load_date") <= old_day, pick)).alias("_old"),
                F.min(pick).alias("_new")))
    changed = ~(F.col("_old.tipo_identificacion").eqNullSafe(F.col("_new.tipo_identificacion"))
                & F.col("_old.nombre").eqNullSafe(F.col("_new.nombre"))
                & F.col("_old.ciudad").eqNullSafe(F.col("_new.ciudad")))
    change = F.when(F.col("_old").isNull(), "added").when(changed, "changed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("identificacion", "change",
                    F.col("_old.nombre").alias("old_nombre"), F.col("_old.ciudad").alias("old_ciudad"),
                    F.col("_new.nombre").alias("new_nombre"), F.col("_new.ciudad").alias("new_ciudad")))


def latest_suppliers(proveedores: DataFrame) -> DataFrame:
    """Each supplier name with its staged energy type from the newest load holding it."""
    pick = F.struct(_newest_first(), *_nulls_last("tipo_energia"), F.col("load_date"))
    best = (proveedores.where(F.col("nombre_proveedor").isNotNull())
            .groupBy("nombre_proveedor").agg(F.min(pick).alias("_b")))
    return best.select("nombre_proveedor", "_b.tipo_energia", "_b.load_date")


def client_load_rows(load: DataFrame) -> DataFrame:
    """One row per identity in a single client load (the tie-break row)."""
    best = (load.where(F.col("identificacion").isNotNull())
            .groupBy("identificacion").agg(F.min(_client_pick(newest=True)).alias("_b")))
    return best.select("identificacion", "_b.tipo_identificacion", "_b.nombre", "_b.ciudad", "_b.load_date")


MASTER_COLUMNS = ["identificacion", "tipo_identificacion", "nombre", "ciudad", "first_load", "last_load"]


def merge_client_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per identity from rows of a client master and of later loads, in any order.

    The values come from the row with the newest ``last_load``, equal ones from
    the smallest; ``first_load`` and ``last_load`` cover all of them.  ``keys``
    are columns that an identity decides, kept beside it.
    """
    newest = F.struct((-F.unix_date(F.to_date("last_load"))).alias("_age"), *_nulls_last("nombre"),
                      *_nulls_last("ciudad"), *_nulls_last("tipo_identificacion"))
    merged = rows.groupBy(*keys, "identificacion").agg(
        F.min(newest).alias("_b"), F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))
    return merged.select(*keys, "identificacion", "_b.tipo_identificacion", "_b.nombre", "_b.ciudad",
                         "first_load", "last_load")


def supplier_energy_changes(proveedores: DataFrame) -> DataFrame:
    """Supplier loads whose staged energy type differs from the supplier's previous load.

    One energy type per supplier and load (the smallest, nulls last), then a
    comparison with the previous load holding the supplier, null equal to
    null.  Supplier exports re-spell the type from load to load;
    ``same_family`` is true when both spellings name the same energy family
    (spelling drift) and false for a real re-classification.  The window runs
    over one row per supplier and load.
    """
    per_load = (proveedores.where(F.col("nombre_proveedor").isNotNull())
                .groupBy("nombre_proveedor", "load_date")
                .agg(F.min(F.struct(*_nulls_last("tipo_energia"))).alias("_b"))
                .select("nombre_proveedor", "load_date", F.col("_b.tipo_energia").alias("tipo_energia")))
    w = Window.partitionBy("nombre_proveedor").orderBy("load_date")
    prev_day, prev_type = F.lag("load_date").over(w), F.lag("tipo_energia").over(w)
    marked = per_load.select("nombre_proveedor", "load_date", "tipo_energia",
                             prev_day.alias("previous_load"), prev_type.alias("previous_tipo_energia"))
    same = energy_family(F.col("tipo_energia")) == energy_family(F.col("previous_tipo_energia"))
    return (marked.where(F.col("previous_load").isNotNull()
                         & ~F.col("tipo_energia").eqNullSafe(F.col("previous_tipo_energia")))
            .select("nombre_proveedor", "previous_load", "load_date", "previous_tipo_energia", "tipo_energia",
                    same.alias("same_family")))

# Reference SQL, over the raw tables.
_PICK = "nombre ASC NULLS LAST, ciudad ASC NULLS LAST, tipo_identificacion ASC NULLS LAST"
LATEST_CLIENTS_SQL = f"""WITH c AS ({_C})
SELECT identificacion, tipo_identificacion, nombre, ciudad, load_date FROM c WHERE identificacion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY load_date DESC, {_PICK}) = 1"""
CLIENT_HISTORY_SQL = f"""WITH c AS ({_C}),
per_load AS (SELECT identificacion, load_date, tipo_identificacion, nombre, ciudad FROM c
             WHERE identificacion IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY identificacion, load_date ORDER BY {_PICK}) = 1),
marked AS (SELECT *, CASE WHEN lag(load_date) OVER w IS NULL
                  OR NOT (tipo_identificacion IS NOT DISTINCT FROM lag(tipo_identificacion) OVER w
                          AND nombre IS NOT DISTINCT FROM lag(nombre) OVER w
                          AND ciudad IS NOT DISTINCT FROM lag(ciudad) OVER w) THEN 1 ELSE 0 END AS opens
           FROM per_load WINDOW w AS (PARTITION BY identificacion ORDER BY load_date)),
v AS (SELECT identificacion, load_date AS valid_from, tipo_identificacion, nombre, ciudad FROM marked WHERE opens = 1)
SELECT identificacion, valid_from,
       lead(valid_from) OVER (PARTITION BY identificacion ORDER BY valid_from) AS valid_to,
       tipo_identificacion, nombre, ciudad,
       lead(valid_from) OVER (PARTITION BY identificacion ORDER BY valid_from) IS NULL AS is_current
FROM v"""
_LIST_AS_OF = """(SELECT identificacion, tipo_identificacion, nombre, ciudad FROM c
   WHERE identificacion IS NOT NULL AND load_date <= '{day}'
   QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY load_date DESC, """ + _PICK + """) = 1)"""
CLIENT_LOAD_DIFF_SQL = f"""WITH c AS ({_C}),
o AS {_LIST_AS_OF.format(day='2024-02-29')},
n AS {_LIST_AS_OF.format(day='2024-03-31')}
SELECT n.identificacion, CASE WHEN o.identificacion IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.nombre AS old_nombre, o.ciudad AS old_ciudad, n.nombre AS new_nombre, n.ciudad AS new_ciudad
FROM n LEFT JOIN o ON n.identificacion = o.identificacion
WHERE o.identificacion IS NULL
   OR NOT (o.tipo_identificacion IS NOT DISTINCT FROM n.tipo_identificacion
           AND o.nombre IS NOT DISTINCT FROM n.nombre AND o.ciudad IS NOT DISTINCT FROM n.ciudad)"""
LATEST_SUPPLIERS_SQL = f"""WITH p AS ({_P})
SELECT nombre_proveedor, tipo_energia, load_date FROM p WHERE nombre_proveedor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nombre_proveedor ORDER BY load_date DESC, tipo_energia ASC NULLS LAST) = 1"""
UPSERT_CLIENT_MASTER_SQL = f"""WITH c AS ({_C}), latest AS (
SELECT identificacion, tipo_identificacion, nombre, ciudad FROM c WHERE identificacion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identificacion ORDER BY load_date DESC, {_PICK}) = 1),
span AS (SELECT identificacion, min(load_date) AS first_load, max(load_date) AS last_load
         FROM c WHERE identificacion IS NOT NULL GROUP BY identificacion)
SELECT latest.*, span.first_load, span.last_load FROM latest JOIN span USING (identificacion)"""
_LETTERS_SQL = "regexp_replace(strip_accents(lower({c})), '[^a-z]', '', 'g')"
_FAMILY_SQL = ("(CASE WHEN {c} IS NULL THEN 'otra' "
               + " ".join(f"WHEN starts_with({_LETTERS_SQL}, '{stem}') THEN '{name}'" for name, stem in ENERGY_STEMS)
               + " ELSE 'otra' END)")
SUPPLIER_ENERGY_CHANGES_SQL = f"""WITH p AS ({_P}),
per_load AS (SELECT nombre_proveedor, load_date, tipo_energia FROM p WHERE nombre_proveedor IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY nombre_proveedor, load_date
                                        ORDER BY tipo_energia ASC NULLS LAST) = 1),
marked AS (SELECT *, lag(load_date) OVER w AS previous_load, lag(tipo_energia) OVER w AS previous_tipo_energia
           FROM per_load WINDOW w AS (PARTITION BY nombre_proveedor ORDER BY load_date))
SELECT nombre_proveedor, previous_load, load_date, previous_tipo_energia, tipo_energia,
       {_FAMILY_SQL.format(c='tipo_energia')} = {_FAMILY_SQL.format(c='previous_tipo_energia')} AS same_family
FROM marked
WHERE previous_load IS NOT NULL AND tipo_energia IS DISTINCT FROM previous_tipo_energia"""
