"""Restaging the history under new rules: resumable, and shown only when complete."""

import uuid

from pyspark.sql import functions as F
from tidelake.functions.text import without_accents

# Made-up sales whose energy types are spelled with accents in one character, in two, and with spaces.
ENERGIES = [" Térmica", "térmica", "solar", None, "  ", "Eólica", "eólica"]


def test_without_accents(spark):
    df = spark.createDataFrame([("Año Árbol térmica",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(without_accents(F.col("t"))).collect()] == ["Ano Arbol termica", None, ""]
