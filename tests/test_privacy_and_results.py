"""Erasing and hiding clients, strict and multi-line loads, saved results and forecasts."""

import hashlib
import hmac
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidelake.functions.rules import standardize
from tidelake.operators import forecast, names
from tidelake.operators.lake_queries import sales_with_clients
from tidelake.plans import sharing, staging
from tidelake.sources import inbox, staged
from tidelake.sources.tables import read_table

# Made-up people and companies.
CLIENTS = {
    "2024-01-01": [("cc", "10-7", "Ana", "Cali"), ("CC", "11", "Luz", None), ("NIT", "900-7", "Sol, \"S.A.\"", "Cali")],
    "2024-01-02": [("CC", "107", "Ana María", "Cali"), ("CC", "12", "Ana", "Tunja"), (None, None, "Eva", None)],
    "2024-01-03": [("CC", "207", "Eva\nDos", "Cali")],
}
SALES = {
    "2024-01-01": [("venta", "Sol, \"S.A.\"", "1", "2", "solar"), ("compra", "Sol, \"S.A.\"", "x", "2", "solar")],
    "2024-01-02": [("venta", "Ana", "1", "2", "solar"), ("venta", "Ana María", "1", "2", "solar"), ("VENTA", None, "1", "2", None)],
    "2024-01-03": [("venta", "Luz", "1", "2", "solar")],
}
COLUMNS = {"clientes": ["tipo_identificacion", "identificacion", "nombre", "ciudad"],
           "transacciones": ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia"]}


def lake(spark, root, branch=None):
    for entity, loads in (("clientes", CLIENTS), ("transacciones", SALES)):
        for day, rows in loads.items():
            df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS[entity]))
            inbox.write_raw_days(df.withColumn("load_date", F.lit(day)), f"{root}/raw", entity, [day], branch)
    staging.stage_all(spark, f"{root}/raw", f"{root}/staged", ("clientes", "transacciones"))
    return f"{root}/raw", f"{root}/staged"


def zones(spark, raw, stage):
    """All rows of both zones, by entity."""
    found = {}
    for entity, columns in COLUMNS.items():
        days = staging.raw_load_days(spark, raw, entity)
        rows = standardize(staging.raw_loads(spark, raw, entity, days, checked=False)).select(*columns, F.col("load_date"))
        found[entity] = Counter(map(tuple, rows.collect()))
        assert found[entity] == Counter(map(tuple, staged.read_staged(spark, stage, entity).select(*rows.columns).collect()))
    return found


class Stopped(Exception):
    pass


def test_a_shared_copy_names_nobody_and_still_joins(spark, tmp_path):
    _, stage = lake(spark, str(tmp_path))
    identifying = {e: sharing.IDENTIFYING[e] for e in COLUMNS}
    key = b"made up for this test"
    sharing.share_pseudonymized_lake(spark, stage, f"{tmp_path}/copy", key, identifying)

    def pairs(root):
        return sales_with_clients(*(staged.read_staged(spark, root, e) for e in ("transacciones", "clientes"))).collect()

    def token(value):
        return value and hmac.new(key, value.encode(), hashlib.sha256).hexdigest()

    renamed = [(token(r[0]), r[1], token(r[2]), *r[3:]) for r in pairs(stage)]
    assert_same_rows(pairs(f"{tmp_path}/copy"), renamed)
    files = b"".join(p.read_bytes() for p in (tmp_path / "copy").rglob("*") if p.is_file())
    assert b"Ana" not in files and key not in files
    long_key = b"k" * 100
    assert spark.range(1).select(sharing.token(F.lit("ñ"), long_key)).first()[0] == hmac.new(long_key, "ñ".encode(), "sha256").hexdigest()
    with pytest.raises(ValueError):
        sharing.token(F.lit("a"), b"short")


def test_values_keep_their_line_breaks_and_strict_loads_fail_whole(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    export = folder / "clientes.csv"
    export.write_text('tipo_identificacion,identificacion,nombre,ciudad\ncc,1-2,"Ana\nLuz\n",Cali\nCC,3," Eva ""E""",\n')
    raw, stage = f"{tmp_path}/raw", f"{tmp_path}/staged"

    def load(options):
        inbox.land_exports(spark, str(folder), "2024-01-01", raw, options=options)
        staging.stage_load(spark, raw, stage, "clientes", "2024-01-01", options=options)
        return sorted(tuple(r)[:4] for r in staged.read_staged(spark, stage, "clientes").collect())

    whole = [("CC", "12", "Ana\nLuz\n", "Cali"), ("CC", "3", ' Eva "E"', None)]
    assert load({}) == load(inbox.STRICT) == whole
    export.write_text("tipo_identificacion,identificacion,nombre,ciudad\nCC,1,Ana\nCC,2,Luz,Cali,more\n")
    with pytest.raises(Exception, match="MALFORMED"):
        load(inbox.STRICT)
    assert sorted(tuple(r)[:4] for r in staged.read_staged(spark, stage, "clientes").collect()) == whole
    assert load({}) == [("CC", "1", "Ana", None), ("CC", "2", "Luz", "Cali")]
    with pytest.raises(Exception, match="MALFORMED"):  # also when a malformed file is in the raw zone already
        (tmp_path / "raw/clientes/load_date=2024-01-01/more.csv").write_bytes(export.read_bytes())
        staging.stage_load(spark, raw, stage, "clientes", "2024-01-01", options=inbox.STRICT)


def test_names_are_folded_alike_however_they_are_written(spark):
    alike = ["Muñoz Gómez S.A.", "MUÑOZ  GÓMEZ SA", "munoz-gomez, s.a"]
    rows = spark.createDataFrame([(n,) for n in [*alike, " .- ", None, "Łódź 2"]], "n string")
    assert [r[0] for r in rows.select(names.folded_name(F.col("n"))).collect()] == ["munozgomezsa"] * 3 + [None, None, "łodz2"]
    clients = spark.createDataFrame([("1-1", "Ana Gómez"), ("2", "ANA GÓMEZ"), ("2", "ANA GÓMEZ"), ("2.0", "Ana  Gómez"), (None, "-")],
                                    "identificacion string, nombre string")
    sales = spark.createDataFrame([("venta", n, 2.0, 3.0, "d") for n in ("ana gomez", "ana gomez", "--", "Ana Gómez", None)],
                                  "tipo_transaccion string, nombre_entidad string, cantidad_comprada float, precio float, load_date string")
    assert_same_rows(names.repair_sale_names(sales, clients).collect(),
                     [("ana gomez", "ANA GÓMEZ", 3, 2, 12.0), ("--", None, 0, 1, 6.0)])


def test_forecasts_use_earlier_days_only_and_stay_near_a_plain_mean(spark, sf0001):
    sales = standardize(read_table(spark, sf0001, "transacciones"))
    found = forecast.forecast_held_out_days(sales).collect()
    sold = {(r[0], r[1]): r[2] for r in duckdb_rows(sf0001, forecast.HELD_OUT_DEMAND_SQL)}
    assert_same_rows([(r[0], r[1], r[3]) for r in found], [(*k, v) for k, v in sold.items()])
    held_out = sorted({r["load_date"] for r in found})
    before = [d for d in forecast.load_days(sales) if d < held_out[0]][-28:]
    means = Counter()
    for r in forecast.daily_demand(sales).where(F.col("load_date").isin(before)).collect():
        means[r["tipo_energia"]] += r["sold_kwh"] / len(before)
    plain = sum(abs(means[r["tipo_energia"]] - r["sold_kwh"]) for r in found)
    assert sum(abs(r["forecast_kwh"] - r["sold_kwh"]) for r in found) <= 1.1 * plain
    changed = sales.withColumn("cantidad_comprada", F.when(F.col("load_date") < held_out[0], F.col("cantidad_comprada")).otherwise(7))
    assert {(r[0], r[1]): r[2] for r in forecast.forecast_held_out_days(changed).collect()} == {(r[0], r[1]): r[2] for r in found}
    coming = forecast.forecast_next_days(sales).collect()
    assert len({r["load_date"] for r in coming}) == 14 and min(r["load_date"] for r in coming) > held_out[-1]
    for empty in (forecast.forecast_held_out_days(sales.where("false")), forecast.forecast_next_days(sales.where("false"))):
        assert empty.count() == 0
