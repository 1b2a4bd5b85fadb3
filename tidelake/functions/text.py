"""Rendering query results as text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def results_as_text(df: DataFrame) -> DataFrame:
    """Every value as a string and null as '', keeping column names and order."""
    return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])


# Letters with an accent in one character, and the plain letter of each, as Unicode composes them.
_PLAIN = {chr(c): parts[0] for c in range(0x80, 0x2000)
          if len(parts := unicodedata.normalize("NFD", chr(c))) > 1 and not unicodedata.combining(parts[0])}


def without_accents(text: Column) -> Column:
    """Drop accents, whether they are part of a letter or follow it."""
    return F.regexp_replace(F.translate(text, "".join(_PLAIN), "".join(_PLAIN.values())), r"\p{M}", "")
