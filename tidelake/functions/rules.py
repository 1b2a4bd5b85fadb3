"""The staging rules: how raw export text becomes staged values.

A rule set maps a column name to a function ``(Column, DataType) -> Column``.
:func:`standardize` applies each rule whose column exists in the frame, by
exact (case-sensitive) name, in one projection; other columns pass through in
their place.  Every rule maps null to null and is idempotent, so staging
already-staged data changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rule = Callable[[Column, T.DataType], Column]

# The export columns of each entity, in file order.
ENTITY_COLUMNS = {
    "clientes": ["tipo_identificacion", "identificacion", "nombre", "ciudad"],
    "proveedores": ["nombre_proveedor", "tipo_energia"],
    "transacciones": ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia"],
}

# A measure is a number when, after trimming white space, it is an optional
# sign, digits with an optional decimal fraction and an optional exponent.
# Anything else ('n/a', '1,500', '$612.35', 'sin precio', '') is not.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"


def is_number(c: Column) -> Column:
    """True when the text is a number by :data:`NUMBER_PATTERN`; null for null."""
    return c.rlike(NUMBER_PATTERN)


def parse_float(c: Column) -> Column:
    """Text to the nearest 32-bit float, or null when it is not a number."""
    return F.when(is_number(c), c.try_cast("float"))


def parse_decimal(c: Column, precision: int = 18, scale: int = 4) -> Column:
    """Text to an exact decimal; null when not a number or when it overflows."""
    return F.when(is_number(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def bad_measure(c: Column) -> Column:
    """True when a measure's text is present, not empty and not a number."""
    return c.isNotNull() & (c != F.lit("")) & ~is_number(c)


def upper_text(c: Column, dtype: T.DataType | None = None) -> Column:
    return F.upper(c) if dtype is None or isinstance(dtype, T.StringType) else c


def lower_text(c: Column, dtype: T.DataType | None = None) -> Column:
    return F.lower(c) if dtype is None or isinstance(dtype, T.StringType) else c


def strip_hyphens(c: Column, dtype: T.DataType | None = None) -> Column:
    """Remove every '-'; dots, spaces and check digits stay."""
    return F.replace(c, F.lit("-"), F.lit("")) if dtype is None or isinstance(dtype, T.StringType) else c


def _to_float(c: Column, dtype: T.DataType | None = None) -> Column:
    if isinstance(dtype, T.FloatType):
        return c
    if dtype is None or isinstance(dtype, T.StringType):
        return parse_float(c)
    return c.cast("float")


def _to_decimal(c: Column, dtype: T.DataType | None = None) -> Column:
    if isinstance(dtype, T.DecimalType):
        return c.cast("decimal(18,4)")
    if dtype is None or isinstance(dtype, T.StringType):
        return parse_decimal(c)
    return c.cast("string").try_cast("decimal(18,4)")


# The rule set the lake stages with.  The document type is upper-cased under
# both of its names, as documented for the exports.
DEFAULT_RULES: dict[str, Rule] = {
    "tipo_documento": upper_text,
    "tipo_identificacion": upper_text,
    "identificacion": strip_hyphens,
    "tipo_energia": lower_text,
    "tipo_transaccion": lower_text,
    "cantidad_comprada": _to_float,
    "precio": _to_float,
}

# The rules exactly as first written: the document-type rule names a column
# the client export does not have, so client types are never upper-cased.
LITERAL_RULES: dict[str, Rule] = {k: v for k, v in DEFAULT_RULES.items() if k != "tipo_identificacion"}

# Exact money: quantity and price as decimal(18,4) instead of 32-bit floats.
DECIMAL_RULES: dict[str, Rule] = {
    **DEFAULT_RULES,
    "cantidad_comprada": _to_decimal,
    "precio": _to_decimal,
}


def standardize(df: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES) -> DataFrame:
    """Apply every rule whose column is present, in a single projection.

    Row count, column order and unknown columns are kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {name: rule(F.col(f"`{name}`"), types[name]) for name, rule in rules.items() if name in types}
    return df.withColumns(changes) if changes else df


def _subset(*names: str) -> dict[str, Rule]:
    return {n: DEFAULT_RULES[n] for n in names}


def upper_document_type(df: DataFrame) -> DataFrame:
    """Upper-case the document type (``tipo_documento`` and ``tipo_identificacion``)."""
    return standardize(df, _subset("tipo_documento", "tipo_identificacion"))


def strip_id_hyphens(df: DataFrame) -> DataFrame:
    """Remove every '-' from ``identificacion``."""
    return standardize(df, _subset("identificacion"))


def lower_categories(df: DataFrame) -> DataFrame:
    """Lower-case ``tipo_energia`` and ``tipo_transaccion``."""
    return standardize(df, _subset("tipo_energia", "tipo_transaccion"))


def cast_measures(df: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES) -> DataFrame:
    """Parse ``cantidad_comprada`` and ``precio`` (32-bit floats by default, decimals with DECIMAL_RULES)."""
    return standardize(df, {n: rules[n] for n in ("cantidad_comprada", "precio")})


def document_identity(c: Column) -> Column:
    """A client's document number with every '-' removed."""
    return F.replace(c, F.lit("-"), F.lit(""))


def validate_load_date(load_date: str | dt.date | None = None) -> str:
    """Check a load day and return it as ``YYYY-MM-DD``; today in UTC if None."""
    if load_date is None:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    if isinstance(load_date, dt.date):
        return load_date.strftime("%Y-%m-%d")
    text = str(load_date)
    try:
        parsed = dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"load_date must be YYYY-MM-DD, got {text!r}") from exc
    if parsed.strftime("%Y-%m-%d") != text:
        raise ValueError(f"load_date must be YYYY-MM-DD, got {text!r}")
    return text


def stamp_load_date(df: DataFrame, load_date: str | dt.date | None = None) -> DataFrame:
    """Tag every row with its load day as ``YYYY-MM-DD`` text, placed last."""
    day = validate_load_date(load_date)
    cols = [F.col(f"`{c}`") for c in df.columns if c != "load_date"]
    return df.select(*cols, F.lit(day).alias("load_date"))


# The staging rules in SQL, for checking staged results in another engine.
# Each is a SELECT over the raw table of the same name.
_NUMBER_SQL = r"'\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*'"
STAGED_TRANSACCIONES_SQL = f"""
SELECT lower(tipo_transaccion) AS tipo_transaccion, nombre_entidad,
       CASE WHEN regexp_full_match(cantidad_comprada, {_NUMBER_SQL})
            THEN TRY_CAST(trim(cantidad_comprada) AS FLOAT) END AS cantidad_comprada,
       CASE WHEN regexp_full_match(precio, {_NUMBER_SQL})
            THEN TRY_CAST(trim(precio) AS FLOAT) END AS precio,
       lower(tipo_energia) AS tipo_energia, load_date
FROM transacciones"""
STAGED_CLIENTES_SQL = """
SELECT upper(tipo_identificacion) AS tipo_identificacion, replace(identificacion, '-', '') AS identificacion,
       nombre, ciudad, load_date
FROM clientes"""
STAGED_PROVEEDORES_SQL = """
SELECT nombre_proveedor, lower(tipo_energia) AS tipo_energia, load_date
FROM proveedores"""
BAD_MEASURE_SQL = "({c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, " + _NUMBER_SQL + "))"
