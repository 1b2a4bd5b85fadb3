"""Reports on a few rows whose answers were worked out by hand: nulls, repeats, namesakes and refunds."""

from decimal import Decimal

import pytest

from tidelake.functions.rules import DECIMAL_RULES, standardize
from tidelake.operators import lake_queries, quality, trade

D1, D2, D3 = "2024-01-01", "2024-01-02", "2024-01-03"
# Made-up clients: Ana moved to Neiva, two clients are called Beto.
CLIENTS = [("CC", "1-0", "Ana", "Tunja", D1), ("cc", "10", "Ana", "Neiva", D3), ("CC", "2", "Beto", "Tunja", D1),
           ("NIT", "3", "Beto", None, D1), ("CC", "9", None, "Tunja", D1)]
# Made-up transactions, among them a refund, a missing price and a purchase that was sent again.
TRANSACTIONS = [("VENTA", "Ana", "10", "2", "Solar", D1), ("venta", "Ana", "10", "2", "Solar", D2),
                ("venta", "Beto", "-4", "5", "solar", D1), ("venta", "Beto", "1", None, None, D3),
                ("venta", "Caro", "3", "1", "solar", D2), ("venta", None, "2", "2", "eolica", D3),
                ("compra", "Gen", "8", "1", "solar", D1), ("compra", "Gen", "8", "1", "solar", D3),
                ("compra", "Gen", "2", "3", "solar", D3)]


@pytest.fixture(scope="module")
def raw(spark):
    return (spark.createDataFrame(TRANSACTIONS, "tipo_transaccion string, nombre_entidad string, cantidad_comprada string, "
                                                "precio string, tipo_energia string, load_date string"),
            spark.createDataFrame(CLIENTS, "tipo_identificacion string, identificacion string, nombre string, "
                                           "ciudad string, load_date string"))


@pytest.fixture(scope="module")
def tables(raw):
    return tuple(standardize(t) for t in raw)


def rows(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def same(df, expected):
    assert rows(df) == sorted(expected, key=str)


def test_prices_and_positions(tables):
    sales, _ = tables
    # Bought 18 kWh for 22 and sold 23 kWh for 43; the refund has no part in the prices.
    same(trade.margin_by_energy(sales), [("solar", 1.2222, 1.8696, 0.6473), ("eolica", None, 2.0, None)])
    same(trade.running_energy_position(sales), [("solar", D1, 2.0, 2.0), ("solar", D2, -13.0, -11.0),
                                                ("solar", D3, 10.0, -1.0), ("eolica", D3, -2.0, -2.0)])


def test_cities(tables):
    same(trade.sales_by_city(*tables), [("Tunja", 4, 20.0), ("Neiva", 2, 40.0), (None, 2, -20.0)])
    same(trade.client_rank_in_city(*tables), [("Tunja", 1, "Ana", 40.0), ("Tunja", 2, "Beto", -20.0), ("Neiva", 1, "Ana", 40.0)])
    same(trade.sales_rollup_city_energy(*tables), [
        ("detail", "Tunja", "solar", 3, 20.0), ("detail", "Tunja", None, 1, None), ("detail", "Neiva", "solar", 2, 40.0),
        ("detail", None, "solar", 1, -20.0), ("detail", None, None, 1, None), ("city", "Tunja", None, 4, 20.0),
        ("city", "Neiva", None, 2, 40.0), ("city", None, None, 2, -20.0), ("total", None, None, 8, 40.0)])


def test_names(raw, tables):
    sales, clients = tables
    same(lake_queries.sales_with_latest_clients(sales, clients), [
        *[("Ana", "CC", "10", "Neiva", "solar")] * 2, ("Beto", "CC", "2", "Tunja", "solar"), ("Beto", "NIT", "3", None, "solar"),
        ("Beto", "CC", "2", "Tunja", None), ("Beto", "NIT", "3", None, None)])
    same(quality.unmatched_sales(sales, clients), [("Caro", 1, D2, D2), (None, 1, D3, D3)])
    same(quality.homonym_clients(clients), [("Beto", 2, 1)])


def test_loads(raw):
    transactions, clients = raw
    same(quality.resent_transactions(transactions), [("compra", "Gen", "8", "1", "solar", D1, D3, 2, 2)])
    same(quality.missing_load_days({"clientes": clients, "transacciones": transactions}), [("clientes", D2)])


def test_exact_totals(raw):
    totals = lake_queries.with_exact_total(standardize(raw[0], DECIMAL_RULES))
    assert [r["total_pagado"] for r in totals.collect()] == [
        None if t is None else Decimal(t) for t in (20, 20, -20, None, 3, 4, 8, 8, 6)]
