"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from pyspark.sql import functions as F

from tests.lake_helpers import TX_HEADER, write_csv
from tidelake.functions.rules import standardize
from tidelake.operators.trade import sales_by_client
from tidelake.streaming import loads

# Made-up transaction rows for each load day.
DAYS = {
    "2024-01-01": [("venta", "Ana", "10", "2.5", "Eolica"), ("compra", "Gen", "n/a", "7", "SOLAR")],
    "2024-01-02": [("VENTA", "Ana", "1", "1", "eolica"), ("venta", None, "2", "$3", "nuclear")],
    "2024-01-03": [("venta", "Beto", "3", "3", "solar"), ("venta", "Beto", "3", "3", "solar")],
}


def _deliver(tmp_path, day):
    write_csv(tmp_path / "source" / f"load_date={day}" / "part-0.csv", TX_HEADER, DAYS[day])


def _batch(spark):
    rows = [r + (d,) for d, rs in DAYS.items() for r in rs]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TX_HEADER) + ", load_date string")


def test_stream_staging_survives_restarts_and_late_days(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "source"), str(tmp_path / "staged"), str(tmp_path / "ckpt")
    for day in ("2024-01-01", "2024-01-03"):
        _deliver(tmp_path, day)
    loads.stage_new_loads(spark, src, out, ckpt)
    loads.stage_new_loads(spark, src, out, ckpt)
    _deliver(tmp_path, "2024-01-02")
    loads.stage_new_loads(spark, src, out, ckpt)
    got = spark.read.parquet(out).withColumn("load_date", F.col("load_date").cast("string"))
    want = standardize(_batch(spark))
    key = lambda r: str(tuple(r))
    assert sorted(got.select(*want.columns).collect(), key=key) == sorted(want.collect(), key=key)


def test_streaming_sales_totals_equal_the_batch_result(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "source"), str(tmp_path / "sales"), str(tmp_path / "ckpt")
    _deliver(tmp_path, "2024-01-02")
    loads.sales_by_client_stream(spark, src, out, ckpt)
    _deliver(tmp_path, "2024-01-01")
    _deliver(tmp_path, "2024-01-03")
    loads.sales_by_client_stream(spark, src, out, ckpt)
    loads.sales_by_client_stream(spark, src, out, ckpt)
    got = sorted(map(tuple, loads.read_sales_totals(spark, out).collect()), key=str)
    want = sorted(map(tuple, sales_by_client(standardize(_batch(spark))).collect()), key=str)
    assert got == want


def test_a_batch_rewrites_only_the_totals_it_changes(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "source"), str(tmp_path / "sales"), str(tmp_path / "ckpt")
    folders = []
    for day in ("2024-01-01", "2024-01-03"):  # Ana, then Beto
        _deliver(tmp_path, day)
        loads.sales_by_client_stream(spark, src, out, ckpt, parts=64)
        folders.append(loads.VersionedTable(spark, out, loads._TOTALS).folders())
    before, after = folders
    assert len(before) == 1 and len(after) == 2 and before.items() < after.items()


def test_streaming_load_quality(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "source"), str(tmp_path / "quality"), str(tmp_path / "ckpt")
    for day in DAYS:
        _deliver(tmp_path, day)
        loads.load_quality_stream(spark, src, out, ckpt)
    got = {r["load_date"]: tuple(r)[1:] for r in loads.read_result_table(spark, out).collect()}
    assert got == {"2024-01-01": (2, 1, 0, 0), "2024-01-02": (2, 0, 1, 1), "2024-01-03": (2, 0, 0, 0)}
