"""Lake behaviour: routing, landing, staging reruns, catalog drift, backfills, results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.lake_helpers import CLIENT_HEADER, TX_HEADER, write_csv
from tidelake.plans import staging
from tidelake.plans.master import client_master, upsert_client_master
from tidelake.operators.clients import latest_clients
from tidelake.functions.rules import standardize
from tidelake.sources import inbox, raw, staged

# Made-up export rows for the tests.
DAY1_CLIENTS = [("CC", "1-2", "Ana", "Tunja"), ("nit", "900-1", 'Taller "Sol", S.A.', " Pasto "),
                ("CC", "3", "Ana", None)]
DAY2_CLIENTS = [("CC", "4", "Beto", "Neiva")]
DAY1_TX = [("VENTA", "Ana", "10", "2.5", "Eolica"), ("compra", "Gen", "n/a", "7", "SOLAR"),
           ("venta", 'Taller "Sol", S.A.', "1e3", "$5", None)]
DAY2_TX = [("Compra", "Gen", "5", "1", "solar"), ("venta", "Beto", "2", "3", "Nuclear")]


def test_routing_rules(spark):
    paths = ["inbox/s1/2024-01-01/clientes.csv", "inbox/s1/2024-01-01/Clientes_2024.v2.csv",
             "inbox/s1/2024-01-01/otros.csv", "inbox/s1/2024-01-01/clientes.CSV",
             "inbox/s1/2024-01-01/proveedores.txt", "inbox/s1/2024-01-01/reprocesar/proveedores.csv",
             "inbox/s1/2024-01-01/noext"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r["file_name"]: (r["entity"], r["accepted"]) for r in inbox.route_exports(listing).collect()}
    assert got == {"clientes.csv": ("clientes", True), "Clientes_2024.v2.csv": ("Clientes_2024", True),
                   "otros.csv": ("otros", False), "clientes.CSV": ("clientes", False),
                   "proveedores.txt": ("proveedores", False), "noext": ("noext", False)}


def _inbox(tmp_path, day, clients=DAY1_CLIENTS, tx=DAY1_TX, extra=()):
    folder = tmp_path / "inbox" / day
    write_csv(folder / "clientes.csv", CLIENT_HEADER, clients)
    write_csv(folder / "transacciones.csv", TX_HEADER, tx)
    write_csv(folder / "otros.csv", ["a"], [("1",)])
    write_csv(folder / "reprocesar" / "clientes.csv", CLIENT_HEADER, clients)
    for name in extra:
        write_csv(folder / name, CLIENT_HEADER, clients)
    return str(folder)


def test_landing_keeps_values_and_rejects_conflicts(spark, tmp_path):
    lake = str(tmp_path / "lake")
    landed = inbox.land_exports(spark, _inbox(tmp_path, "2024-01-01"), "2024-01-01", f"{lake}/raw")
    assert sorted(m["entity"] for m in landed) == ["clientes", "transacciones"]
    back = raw.scan_raw_csv(spark, f"{lake}/raw", "clientes", "2024-01-01")
    assert sorted(map(tuple, back.drop("load_date").collect()), key=str) == sorted(DAY1_CLIENTS, key=str)
    conflict = _inbox(tmp_path, "2024-01-02", extra=("clientes.backup.csv",))
    with pytest.raises(inbox.LandingConflict):
        inbox.land_exports(spark, conflict, "2024-01-02", f"{lake}/raw")
    assert not os.path.exists(f"{lake}/raw/clientes/load_date=2024-01-02")


def test_reordered_headers_keep_values_under_their_names(spark, tmp_path):
    write_csv(tmp_path / "in1" / "clientes.csv", CLIENT_HEADER, DAY1_CLIENTS)
    order = ["ciudad", "nombre", "identificacion", "tipo_identificacion"]
    write_csv(tmp_path / "in2" / "clientes.csv", order,
              [tuple(r[CLIENT_HEADER.index(c)] for c in order) for r in DAY2_CLIENTS])
    raw_root, staged_root = str(tmp_path / "raw"), str(tmp_path / "staged")
    inbox.land_exports_many(spark, {"2024-01-01": str(tmp_path / "in1"), "2024-01-02": str(tmp_path / "in2")},
                            raw_root)
    staging.stage_all(spark, raw_root, staged_root, ["clientes"])
    day2 = staged.read_staged(spark, staged_root, "clientes", "2024-01-02").collect()
    assert [(r["tipo_identificacion"], r["identificacion"], r["nombre"], r["ciudad"]) for r in day2] == [
        ("CC", "4", "Beto", "Neiva")]


def test_bom_and_crlf_do_not_reach_names_or_values(spark, tmp_path):
    write_csv(tmp_path / "in" / "proveedores.csv", ["nombre_proveedor", "tipo_energia"],
              [("Viento Uno", "EÓLICA"), ("Rio Dos", " Hidrica")], bom=True, crlf=True)
    raw_root = str(tmp_path / "raw")
    inbox.land_exports(spark, str(tmp_path / "in"), "2024-01-01", raw_root)
    staging.stage_load(spark, raw_root, str(tmp_path / "st"), "proveedores", "2024-01-01")
    df = staged.read_staged(spark, str(tmp_path / "st"), "proveedores")
    assert df.columns == ["nombre_proveedor", "tipo_energia", "load_date"]
    assert sorted(r["tipo_energia"] for r in df.collect()) == [" hidrica", "eólica"]


def _raw_day(tmp_path, entity, day, header, rows):
    write_csv(tmp_path / "raw" / entity / f"load_date={day}" / "part-0.csv", header, rows)


def test_restage_replaces_one_day_and_empty_load_empties_it(spark, tmp_path):
    raw_root, st_root = str(tmp_path / "raw"), str(tmp_path / "st")
    _raw_day(tmp_path, "transacciones", "2024-01-01", TX_HEADER, DAY1_TX)
    _raw_day(tmp_path, "transacciones", "2024-01-02", TX_HEADER, DAY2_TX)
    staging.stage_all(spark, raw_root, st_root, ["transacciones"])
    counts = lambda: {r["load_date"]: r["rows"] for r in staging.staged_row_counts(spark, st_root, "transacciones").collect()}
    assert counts() == {"2024-01-01": 3, "2024-01-02": 2}
    _raw_day(tmp_path, "transacciones", "2024-01-02", TX_HEADER, DAY2_TX[:1])
    staging.stage_load(spark, raw_root, st_root, "transacciones", "2024-01-02")
    staging.stage_load(spark, raw_root, st_root, "transacciones", "2024-01-02")
    assert counts() == {"2024-01-01": 3, "2024-01-02": 1}
    _raw_day(tmp_path, "transacciones", "2024-01-01", TX_HEADER, [])
    assert staging.stage_load(spark, raw_root, st_root, "transacciones", "2024-01-01") == 0
    assert counts() == {"2024-01-02": 1}
    with pytest.raises(Exception):
        staging.stage_load(spark, raw_root, st_root, "transacciones", "2024-01-09")


def test_failed_restage_keeps_earlier_rows(spark, tmp_path):
    raw_root, st_root = str(tmp_path / "raw"), str(tmp_path / "st")
    _raw_day(tmp_path, "transacciones", "2024-01-01", TX_HEADER, DAY1_TX)
    staging.stage_all(spark, raw_root, st_root, ["transacciones"])
    failing = staging.staged_loads(spark, raw_root, "transacciones", ["2024-01-01"]).withColumn(
        "precio", F.when(F.col("nombre_entidad") == "Gen", F.raise_error(F.lit("writer lost"))).otherwise(F.col("precio")))
    with pytest.raises(Exception):
        staged.replace_load_partitions(failing, f"{st_root}/transacciones", ["2024-01-01"])
    assert staged.read_staged(spark, st_root, "transacciones").count() == 3


def test_backfill_resumes_and_matches_an_uninterrupted_run(spark, tmp_path):
    raw_root = str(tmp_path / "raw")
    for i in range(1, 6):
        _raw_day(tmp_path, "transacciones", f"2024-01-0{i}", TX_HEADER, DAY1_TX[: 1 + i % 3])
    progress, st_root = str(tmp_path / "progress"), str(tmp_path / "st")
    staging.backfill(spark, raw_root, st_root, progress, ["transacciones"], batch_days=2, max_batches=1)
    assert len(read_progress_rows(spark, progress)) == 2
    done = staging.backfill(spark, raw_root, st_root, progress, ["transacciones"], batch_days=2)
    assert len(done.collect()) == 5
    clean = str(tmp_path / "clean")
    staging.stage_all(spark, raw_root, clean, ["transacciones"])
    a = staged.read_staged(spark, st_root, "transacciones").collect()
    b = staged.read_staged(spark, clean, "transacciones").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def read_progress_rows(spark, progress):
    return staging.read_progress(spark, progress).collect()


def test_compaction_leaves_one_file_and_the_same_rows(spark, tmp_path):
    st_root = str(tmp_path / "st")
    rows = spark.createDataFrame(DAY1_TX * 5, ", ".join(f"{c} string" for c in TX_HEADER))
    standardize(rows).withColumn("load_date", F.lit("2024-01-01")).repartition(4).write.partitionBy(
        "load_date").parquet(f"{st_root}/transacciones")
    before = sorted(map(tuple, staged.read_staged(spark, st_root, "transacciones").collect()), key=str)
    assert staged.compact_staged_day(spark, st_root, "transacciones", "2024-01-01", compression="none") == 15
    files = [f for f in os.listdir(f"{st_root}/transacciones/load_date=2024-01-01") if f.endswith(".parquet")]
    assert len(files) == 1
    after = sorted(map(tuple, staged.read_staged(spark, st_root, "transacciones").collect()), key=str)
    assert before == after


def test_master_merge_is_idempotent_and_matches_latest_clients(spark, tmp_path):
    rows = [r + ("2024-01-01",) for r in DAY1_CLIENTS] + [("CC", "1-2", "Ana María", "Tunja", "2024-01-02")]
    clientes = standardize(spark.createDataFrame(
        rows, "tipo_identificacion string, identificacion string, nombre string, ciudad string, load_date string"))
    root = str(tmp_path / "master")
    m1 = sorted(map(tuple, upsert_client_master(spark, clientes, root).collect()))
    m2 = sorted(map(tuple, upsert_client_master(spark, clientes, root).collect()))
    assert m1 == m2 and len(client_master(spark, root).changes()) == 2
    latest = {r["identificacion"]: r["nombre"] for r in latest_clients(clientes).collect()}
    assert {r[0]: r[2] for r in m1} == latest
    assert [r for r in m1 if r[0] == "12"][0][4:] == ("2024-01-01", "2024-01-02")


def test_quarantine_sets_bad_rows_aside_while_staging_keeps_them(spark, tmp_path):
    raw_root, st_root, q_root = str(tmp_path / "raw"), str(tmp_path / "st"), str(tmp_path / "q")
    _raw_day(tmp_path, "transacciones", "2024-01-01", TX_HEADER, DAY1_TX)
    _raw_day(tmp_path, "transacciones", "2024-01-02", TX_HEADER, DAY2_TX)
    staging.stage_loads(spark, raw_root, st_root, "transacciones", ["2024-01-01", "2024-01-02"],
                        quarantine_root=q_root)
    assert staged.read_staged(spark, st_root, "transacciones").count() == 5
    bad = [(r["nombre_entidad"], r["bad_field"], r["load_date"])
           for r in staging.read_quarantine(spark, q_root).collect()]
    assert sorted(bad) == [("Gen", "cantidad_comprada", "2024-01-01"), ('Taller "Sol", S.A.', "precio", "2024-01-01")]


def test_command_line_runs_a_day_and_sql(spark, tmp_path, capsys):
    from tidelake.__main__ import main

    lake = str(tmp_path / "lake")
    main(["daily", "--inbox", _inbox(tmp_path, "2024-01-01"), "--lake", lake, "--database", "t_cli",
          "--load-date", "2024-01-01"])
    assert '"sales_with_clients"' in capsys.readouterr().out
    main(["sql", "--database", "t_cli", "--query", "SELECT count(*) AS n FROM transacciones"])
    assert "|3  |" in capsys.readouterr().out


def test_backfill_stopped_inside_a_write_resumes_cleanly(spark, tmp_path):
    from tidelake.functions.rules import DEFAULT_RULES, parse_float

    raw_root = str(tmp_path / "raw")
    for i in range(1, 5):
        _raw_day(tmp_path, "transacciones", f"2024-01-0{i}", TX_HEADER, DAY1_TX)
    progress, st_root = str(tmp_path / "progress"), str(tmp_path / "st")

    def crash_on_day_three(c, dtype=None):
        # Simulates an executor failure while the batch holding 2024-01-03 is being written.
        return F.when(F.col("load_date") == "2024-01-03", F.raise_error(F.lit("stopped"))).otherwise(parse_float(c))

    crashing = {**DEFAULT_RULES, "precio": crash_on_day_three}
    with pytest.raises(Exception):
        staging.backfill(spark, raw_root, st_root, progress, ["transacciones"], rules=crashing, batch_days=2)
    assert sorted(r["load_date"] for r in read_progress_rows(spark, progress)) == ["2024-01-01", "2024-01-02"]
    days_visible = {r["load_date"] for r in staged.read_staged(spark, st_root, "transacciones").collect()}
    assert days_visible == {"2024-01-01", "2024-01-02"}
    staging.backfill(spark, raw_root, st_root, progress, ["transacciones"], batch_days=2)
    clean = str(tmp_path / "clean")
    staging.stage_all(spark, raw_root, clean, ["transacciones"])
    a = staged.read_staged(spark, st_root, "transacciones").collect()
    b = staged.read_staged(spark, clean, "transacciones").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_raw_loads_can_be_compressed(spark, tmp_path):
    write_csv(tmp_path / "in" / "clientes.csv", CLIENT_HEADER, DAY1_CLIENTS)
    raw = str(tmp_path / "raw")
    inbox.land_exports_many(spark, {"2024-01-01": str(tmp_path / "in")}, raw, compression="gzip")
    files = [p.name for p in (tmp_path / "raw" / "clientes" / "load_date=2024-01-01").glob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert staging.stage_load(spark, raw, str(tmp_path / "st"), "clientes", "2024-01-01") == len(DAY1_CLIENTS)
