"""Tables in versions: the ledger, its invoices and load days that are rolled back."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tidelake.plans import history, ledger, master
from tidelake.sources.versions import FOLDERS, PART, VersionedTable

COLUMNS = ("id_transaccion long, exportado_en timestamp, tipo_transaccion string, nombre_entidad string, "
           "cantidad_comprada string, precio string, tipo_energia string, load_date string")


def _export(number, hour, load_date, name="Ana", quantity="10", kind="venta"):
    return number, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour), kind, name, quantity, "2", None, load_date


# Made-up exports: a correction, a late older export, ties in time, a repeat under a new ID and a sale that changes client.
EXPORTS = [
    _export(1, 1, "2024-01-01"), _export(2, 1, "2024-01-01"), _export(3, 2, "2024-01-01", "Beto"),
    _export(1, 9, "2024-01-02", quantity="7"), _export(1, 5, "2024-02-01", quantity="99"),
    _export(3, 800, "2024-02-02", "Ana"), _export(4, 801, "2024-02-02", None, "n/a", "VENTA"),
    _export(5, 802, "2024-02-02", "Gen", kind="compra"), _export(2, 1, "2024-02-02", quantity=None),
    _export(2, 1, "2024-02-02", quantity="3"), _export(4, 1600, "2024-03-05", None, "0"),
]


@pytest.fixture
def exports(spark, tmp_path):
    spark.createDataFrame(EXPORTS, COLUMNS).write.parquet(str(tmp_path / "movimientos.parquet"))
    return spark.read.parquet(str(tmp_path / "movimientos.parquet"))


def test_ledger_in_any_order_of_loads(spark, tmp_path, exports):
    want = duckdb_rows(str(tmp_path), ledger.TRANSACTION_LEDGER_SQL, ("movimientos",))
    got = ledger.transaction_ledger(spark, exports, str(tmp_path / "ordered"))
    assert_same_rows(got.collect(), want)
    assert {r["id_transaccion"]: r["cantidad_comprada"] for r in got.collect()} == {1: 7.0, 2: 3.0, 3: 10.0, 4: 0.0, 5: 10.0}
    table = ledger.open_ledger(spark, str(tmp_path / "backwards"))
    for day in ("2024-03-05", "2024-02-02", "2024-02-01", "2024-01-02", "2024-01-01"):
        assert ledger.merge_exports(table, exports.where(exports.load_date == day), day, ids_per_part=2)
        assert not ledger.merge_exports(table, exports.where(exports.load_date == day), day, ids_per_part=2)
    columns = [c for c in got.columns if c != "total_pagado"]
    assert_same_rows(ledger.ledger_rows(table).select(columns).collect(), got.select(columns).collect())


def test_a_merge_keeps_the_parts_it_does_not_touch(spark, tmp_path, exports):
    table = ledger.open_ledger(spark, str(tmp_path / "ledger"))
    ledger.merge_exports(table, exports.where("load_date < '2024-02'"), "january", ids_per_part=2)
    before = table.folders()
    ledger.merge_exports(table, exports.where("load_date = '2024-02-01'"), "first of february", ids_per_part=2)
    assert {part for part in before if table.folders()[part] != before[part]} == {"0"}


def test_merges_write_their_own_rows_and_seldom_the_whole_ledger(spark, tmp_path, exports):
    table = ledger.open_ledger(spark, str(tmp_path / "ledger"))
    rows = exports.where("load_date = '2024-01-01'")
    ledger.merge_exports(table, rows, "first")
    for n in range(FOLDERS + 1):
        ledger.merge_exports(table, rows.where("id_transaccion = 1"), f"again {n}")
    written = [spark.read.parquet(str(folder)).count() for folder in (tmp_path / "ledger/data").iterdir()]
    assert sorted(written) == [1] * (FOLDERS + 1) + [3, 3]
    again = ledger.open_ledger(spark, str(tmp_path / "ledger"))
    assert [len(found) for found in again.folders().values()] == [2] and again.read().count() == 3
    assert again.read(version=5).count() == 3


def test_invoices_add_up_to_the_last_ledger(spark, tmp_path, exports):
    root = str(tmp_path / "invoices")
    early = ledger.monthly_invoices(spark, exports.where("load_date < '2024-03'"), root).collect()
    rows = ledger.monthly_invoices(spark, exports, root).collect()
    assert_same_rows(rows, duckdb_rows(str(tmp_path), ledger.MONTHLY_INVOICES_SQL, ("movimientos",)))
    assert_same_rows([r for r in rows if r["month"] < "2024-03"], early)
    billed = {name: sum(r["invoiced"] for r in rows if r["nombre_entidad"] == name) for name in ("Ana", "Beto", None)}
    assert billed == {"Ana": 40, "Beto": 0, None: 0}


def test_a_failed_change_leaves_the_table_as_it_was(spark, tmp_path, exports):
    table = ledger.open_ledger(spark, str(tmp_path / "ledger"))
    ledger.merge_exports(table, exports.where("load_date = '2024-01-01'"), "good")
    bad = exports.where("load_date = '2024-01-02'").selectExpr(
        "* except (precio)", "if(id_transaccion = 1, raise_error('broken load'), precio) AS precio")
    with pytest.raises(Exception, match="broken load"):
        ledger.merge_exports(table, bad, "bad")
    again = ledger.open_ledger(spark, str(tmp_path / "ledger"))
    assert again.changes() == {"good": 1} and again.read().count() == 3


def test_rolling_back_one_day(spark, tmp_path):
    schema = "cantidad_comprada float, load_date string"
    table = history.staged_history(spark, str(tmp_path / "staged"), schema)
    first, second = "2024-01-01", "2024-01-02"
    history.stage_version(table, spark.createDataFrame([(1.0, first), (None, second)], schema), "all")
    history.stage_version(table, spark.createDataFrame([], schema), "emptied", [first])
    history.stage_version(table, spark.createDataFrame([(5.0, second), (6.0, second)], schema), "again")
    history.roll_back(table, [first], 1)
    history.roll_back(table, [first], 1)
    volumes = [tuple(r) for r in history.volumes_by_version(table).orderBy("version", "load_date").collect()]
    assert volumes == [(1, first, 1, 1.0), (1, second, 1, None), (2, second, 1, None), (3, second, 2, 11.0),
                       (4, first, 1, 1.0), (4, second, 2, 11.0), (5, first, 1, 1.0), (5, second, 2, 11.0)]
    assert len(table.unused_folders(oldest=4)) == 1 and not table.unused_folders(oldest=1)


def test_an_empty_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "none"), "a long")
    assert table.version == 0 and table.read().count() == 0
    table.replace(table.read().selectExpr("*", f"'0' AS {PART}"), "nothing")
    assert table.version == 1 and table.read().count() == 0 and table.changes() == {"nothing": 1}


def test_a_load_adds_only_its_own_clients_to_the_master(spark, tmp_path):
    schema = "tipo_identificacion string, identificacion string, nombre string, ciudad string, load_date string"
    # Made-up clients.
    rows = spark.createDataFrame([("CC", "1", "Ana", None, "2024-01-01"), ("CC", "2", "Luz", "Cali", "2024-01-01"),
                                  ("CC", "1", "Ana", "Pasto", "2024-01-02")], schema)
    table = master.upsert_client_master(spark, rows, str(tmp_path / "master"), parts=1)
    assert {(r["identificacion"], r["ciudad"], r["first_load"], r["last_load"]) for r in table.collect()} == {
        ("1", "Pasto", "2024-01-01", "2024-01-02"), ("2", "Cali", "2024-01-01", "2024-01-01")}
    written = [spark.read.parquet(str(folder)).count() for folder in (tmp_path / "master/data").iterdir()]
    assert sorted(written) == [1, 2]
