"""Loads that arrive under odd names, again, or changed; joins on names with very many sales."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.lake_helpers import CLIENT_HEADER, TX_HEADER, write_csv
from tidelake.operators import quality
from tidelake.operators.lake_queries import sales_with_clients
from tidelake.operators.models import client_segments, client_segments_profile
from tidelake.plans import staging
from tidelake.sources import inbox, staged
from tidelake.streaming import loads

# Made-up export rows for the tests.
CLIENTS = [("CC", "1-2", "Ana", "Tunja"), ("CC", "3", "Beto", None)]
SALES = [("VENTA", "Ana", "10", "2.5", "Eolica"), ("compra", "Gen", "n/a", "7", "SOLAR")]


@pytest.mark.parametrize("name", ["_clientes.csv", "clientes (1).csv", "clientes [copia] é.csv", "clientes {a,b}.csv",
                                  ".clientes.csv", "clientes%20x.csv"])
def test_every_accepted_name_is_landed(spark, tmp_path, name):
    for day in ("2024-01-01", "2024-01-02"):
        write_csv(tmp_path / "in" / day / name, CLIENT_HEADER, CLIENTS)
    inboxes = {day: str(tmp_path / "in" / day) for day in ("2024-01-01", "2024-01-02")}
    landed = inbox.land_exports_many(spark, inboxes, str(tmp_path / "raw"))
    assert [(m["file_name"], m["load_date"]) for m in landed] == [(name, "2024-01-01"), (name, "2024-01-02")]
    day = tmp_path / "raw" / name.split(".")[0] / "load_date=2024-01-02"
    lines = [line for part in day.glob("part-*.csv") for line in part.read_text().splitlines()]
    assert lines == [",".join(CLIENT_HEADER), "CC,1-2,Ana,Tunja", "CC,3,Beto,"]
    assert os.path.exists(tmp_path / "in" / "2024-01-01" / name)


def test_empty_files_count_as_conflicts_but_not_as_loads(spark, tmp_path):
    write_csv(tmp_path / "in" / "clientes.csv", CLIENT_HEADER, CLIENTS)
    (tmp_path / "in" / "proveedores.csv").touch()
    assert [m["entity"] for m in inbox.land_exports(spark, str(tmp_path / "in"), "2024-01-01", str(tmp_path / "raw"))] == [
        "clientes"]
    (tmp_path / "in" / "clientes.backup.csv").touch()
    with pytest.raises(inbox.LandingConflict):
        inbox.land_exports(spark, str(tmp_path / "in"), "2024-01-01", str(tmp_path / "raw"))


def test_branches_share_a_load_day(spark, tmp_path):
    raw, st = str(tmp_path / "raw"), str(tmp_path / "st")

    def send(branch, rows):
        write_csv(tmp_path / branch / "clientes.csv", CLIENT_HEADER, rows)
        inbox.land_exports(spark, str(tmp_path / branch), "2024-01-01", raw, branch=branch)
        staging.stage_load(spark, raw, st, "clientes", "2024-01-01")
        return sorted(r["nombre"] for r in staged.read_staged(spark, st, "clientes").collect())

    assert send("sede-1", CLIENTS) == ["Ana", "Beto"]
    assert send("sede-2", [("CC", "4", "Caro", "Neiva")]) == ["Ana", "Beto", "Caro"]
    assert send("sede-1", CLIENTS) == ["Ana", "Beto", "Caro"]
    assert send("sede-2", []) == ["Ana", "Beto"]
    (tmp_path / "sede-2" / "clientes.x.csv").touch()
    with pytest.raises(inbox.LandingConflict):
        send("sede-2", [])


def _raw(tmp_path, entity, day, header, rows, file="part-0.csv"):
    write_csv(tmp_path / "raw" / entity / f"load_date={day}" / file, header, rows)
    return str(tmp_path / "raw")


def test_a_corrected_load_clears_its_quarantine(spark, tmp_path):
    for rows, bad in ((SALES, 1), (SALES[:1], 0)):
        raw = _raw(tmp_path, "transacciones", "2024-01-01", TX_HEADER, rows)
        staging.stage_loads(spark, raw, str(tmp_path / "st"), "transacciones", ["2024-01-01"],
                            quarantine_root=str(tmp_path / "q"))
        assert staging.read_quarantine(spark, str(tmp_path / "q")).count() == bad


def test_a_stream_stages_a_day_that_is_landed_again_once(spark, tmp_path):
    source, out, progress = str(tmp_path / "raw" / "transacciones"), str(tmp_path / "st"), str(tmp_path / "progress")
    _raw(tmp_path, "transacciones", "2024-01-01", TX_HEADER, SALES)
    loads.stage_new_loads(spark, source, out, progress)
    shutil.rmtree(f"{source}/load_date=2024-01-01")
    _raw(tmp_path, "transacciones", "2024-01-01", TX_HEADER, SALES, "part-1.csv")
    _raw(tmp_path, "transacciones", "2024-01-02", [*TX_HEADER, "canal"], [(*r, "web") for r in SALES])
    loads.stage_new_loads(spark, source, out, progress)
    found = spark.read.option("mergeSchema", True).parquet(out)
    assert sorted(map(tuple, found.groupBy("canal").count().collect()), key=str) == [("web", 2), (None, 2)]


def test_compacting_a_day_keeps_its_own_columns(spark, tmp_path):
    _raw(tmp_path, "clientes", "2024-01-01", CLIENT_HEADER, CLIENTS)
    raw = _raw(tmp_path, "clientes", "2024-01-02", [*CLIENT_HEADER, "canal"], [(*r, "web") for r in CLIENTS])
    for day in ("2024-01-01", "2024-01-02"):
        staging.stage_load(spark, raw, str(tmp_path / "st"), "clientes", day)
    assert staged.compact_staged_day(spark, str(tmp_path / "st"), "clientes", "2024-01-01") == 2
    assert "canal" not in spark.read.parquet(f"{tmp_path}/st/clientes/load_date=2024-01-01").columns


def test_reconciliation_sees_values_that_staging_lost(spark, tmp_path):
    raw, st = _raw(tmp_path, "clientes", "2024-01-01", CLIENT_HEADER, CLIENTS), str(tmp_path / "st")
    _raw(tmp_path, "transacciones", "2024-01-01", TX_HEADER, SALES)
    entities = ["clientes", "transacciones"]
    staging.stage_all(spark, raw, st, entities)
    assert [r["new_nulls"] for r in staging.reconcile_raw_staged(spark, raw, st, entities).collect()] == [0, 1]
    lossy = staging.staged_loads(spark, raw, "clientes", ["2024-01-01"]).withColumn("ciudad", F.lit(None).cast("string"))
    staged.replace_load_partitions(lossy, f"{st}/clientes", ["2024-01-01"])
    assert [r["new_nulls"] for r in staging.reconcile_raw_staged(spark, raw, st, entities).collect()] == [1, 1]


def test_days_that_depart_from_a_names_usual_volume(spark):
    # Rows per load day of made-up names: a peak, exactly three times the median, a silent day, too few to judge.
    volumes = {"peak": [5] * 7 + [16], "edge": [5] * 7 + [15], "silent": [6] * 7 + [0], "few": [4] * 7 + [40],
               "new": [0, 0, 0, 0, 5, 5, 5, 5], "half": [9, 9, 9, 9, 0, 0, 0, 2]}
    rows = [(name, f"2024-01-{day + 1:02d}") for name, counts in volumes.items() for day, n in enumerate(counts)
            for _ in range(n)]
    found = quality.daily_volume_anomalies(spark.createDataFrame([*rows, (None, "2024-01-08")],
                                                                 "nombre_entidad string, load_date string"))
    assert sorted(map(tuple, found.collect())) == [
        ("half", "2024-01-08", 2, 9), ("peak", "2024-01-08", 16, 5), ("silent", "2024-01-08", 0, 6)]


def test_segment_profile_describes_the_segments(spark):
    # Made-up sales; the refund and the row without a price do not count.
    rows = [("venta", f"c{i}", float(10 ** (i % 3 + 1) + i), 2.0 + i % 3, "solar" if i % 2 else None) for i in range(60)]
    rows += [("venta", "c1", -5.0, 2.0, "solar"), ("venta", "c2", 5.0, None, "solar")]
    sales = spark.createDataFrame(rows, "tipo_transaccion string, nombre_entidad string, cantidad_comprada float, "
                                        "precio float, tipo_energia string")
    members = client_segments(sales, k=3).toPandas()
    profile = client_segments_profile(sales, k=3).orderBy("segment").collect()
    assert [r["segment"] for r in profile] == [1, 2, 3] and members["sales"].sum() == 60
    assert [r["kwh"] for r in profile] == sorted((r["kwh"] for r in profile), reverse=True)
    for r in profile:
        own = members[members["segment"] == r["segment"]]
        assert (r["clients"], r["kwh"]) == (len(own), pytest.approx(own["kwh"].sum()))
        assert r["centre"] == pytest.approx(own[["volume", "frequency", "price", "main_share"]].mean().tolist(), abs=1e-9)
        assert r["avg_price"] == pytest.approx(own["billed"].sum() / own["kwh"].sum())
