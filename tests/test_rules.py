"""Staging rules on hand-made edge rows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.functions.rules import LITERAL_RULES, standardize, validate_load_date
from tidelake.functions.text import results_as_text
from tidelake.operators import lake_queries as lq

# Made-up client and transaction rows for the test, with the awkward cases:
# lower-case types, hyphens, quotes and commas in names, empty and null fields.
CLIENTS = [
    ("CC", "0012345", "Ana Prueba", "Tunja"),
    ("cc", "777", "Beto Prueba", "Neiva"),
    ("NIT", "900-111-2", 'Taller "Sol", S.A.', "Pasto"),
    ("NIT", "900222-3", "Doble SAS", "Tunja"),
    ("CC", "555", "Doble SAS", "Neiva"),
    ("CC", None, "Sin Compras", "Pasto"),
    ("CC", "888", None, "Tunja"),
]
TRANSACTIONS = [
    ("VENTA", "Ana Prueba", "10", "2.5", "Eolica"),
    ("VENTA", "Ana Prueba", "10", "2.5", "Eolica"),
    ("venta", 'Taller "Sol", S.A.', "4097", "4097", "nuclear"),
    ("Venta", "Doble SAS", "1e2", "3", "nuclear"),
    ("venta", "ana prueba", "1", "1", "eolica"),
    ("venta", None, "2", "2", "eolica"),
    ("Compra", "Viento Uno", "n/a", "7", "EOLICA"),
    ("compra", "Beto Prueba", "-3", "4", "hidrica"),
    (" venta", "Ana Prueba", "5", None, "eolica"),
]


@pytest.fixture
def clientes(spark):
    df = spark.createDataFrame(CLIENTS, "tipo_identificacion string, identificacion string, nombre string, ciudad string")
    return df.withColumn("load_date", F.lit("2024-01-01"))


@pytest.fixture
def transacciones(spark):
    df = spark.createDataFrame(
        TRANSACTIONS, "tipo_transaccion string, nombre_entidad string, cantidad_comprada string, precio string, "
                      "tipo_energia string")
    return df.withColumn("load_date", F.lit("2024-01-01"))


def test_identificacion_loses_hyphens_only(clientes):
    staged = standardize(clientes)
    assert [r[0] for r in staged.select("identificacion").collect()] == [
        "0012345", "777", "9001112", "9002223", "555", None, "888"]


def test_q1_upper_cases_types_but_the_literal_rules_do_not(clientes):
    assert lq.clients_by_id_type(standardize(clientes)).count() == 5
    assert lq.clients_by_id_type(standardize(clientes, LITERAL_RULES)).count() == 4


def test_q2_totals_are_float_products(transacciones):
    totals = lq.transaction_totals(standardize(transacciones))
    assert dict(totals.dtypes)["total_pagado"] == "float"
    assert [r[0] for r in totals.select("total_pagado").collect()] == [
        25.0, 25.0, 16785408.0, 300.0, 1.0, 4.0, None, -12.0, None]


def test_q3_matches_exact_names_only(clientes, transacciones):
    pairs = lq.sales_with_clients(standardize(transacciones), standardize(clientes)).collect()
    names = sorted(r["nombre_entidad"] for r in pairs)
    assert names == ["Ana Prueba", "Ana Prueba", "Doble SAS", "Doble SAS", 'Taller "Sol", S.A.']


def test_salting_gives_the_same_pairs(clientes, transacciones):
    tx, cl = standardize(transacciones), standardize(clientes)
    plain = lq.sales_with_clients(tx, cl, rows_per_task=None).collect()
    salted = lq.sales_with_clients(tx, cl, rows_per_task=1).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, salted), key=str)


def test_strict_number_parsing(spark):
    texts = ["1e3", " 612.35", "1,500", "$612.35", "sin precio", "", "1.5f", "0x10", "-3", "0", "7.25E-1"]
    df = spark.createDataFrame([(t,) for t in texts], "precio string")
    got = [r[0] for r in standardize(df).collect()]
    assert got == [1000.0, pytest.approx(612.35), None, None, None, None, None, None, -3.0, 0.0,
                   float(np.float32(0.725))]


def test_rule_names_are_case_sensitive_and_other_columns_pass(spark):
    df = spark.createDataFrame([("X-1", "Abc", "2")], "identificacion string, PRECIO string, otra string")
    row = standardize(df).collect()[0]
    assert tuple(row) == ("X1", "Abc", "2")


def test_tipo_documento_is_upper_cased(spark):
    df = spark.createDataFrame([("cc",)], "tipo_documento string")
    assert standardize(df).collect()[0][0] == "CC"


def test_results_as_text(spark):
    df = spark.createDataFrame([(1.5, None, " a ")], "x float, y string, z string")
    assert tuple(results_as_text(df).collect()[0]) == ("1.5", "", " a ")


def test_load_date_is_validated():
    assert validate_load_date("2024-01-02") == "2024-01-02"
    for bad in ("2024-1-2", "2024-02-30", "hoy"):
        with pytest.raises(ValueError):
            validate_load_date(bad)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["CC", "cc", " nit", None, "C.C."]),
                          st.sampled_from(["9-1", "1.2-3", None, "--"]),
                          st.text(max_size=5), st.sampled_from(["1e3", "x", None, " 2 "])), max_size=6))
def test_standardize_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, "tipo_identificacion string, identificacion string, nombre string, precio string")
    once = standardize(df)
    twice = standardize(once)
    assert once.columns == df.columns
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len(rows)
