"""Physical plans: pushdown, pruning, no shuffle in staging, no Python in the hot path."""

from pyspark.sql import functions as F

from tests.lake_helpers import TX_HEADER, write_csv
from tidelake.operators import quality
from tidelake.plans import staging
from tidelake.sources.tables import read_table

# Made-up transaction rows for the plan checks.
ROWS = [("venta", "Ana", "10", "2.5", "eolica"), ("compra", "Gen", "3", "7", "solar")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lake(spark, tmp_path):
    for day in ("2024-01-01", "2024-01-02"):
        write_csv(tmp_path / "raw" / "transacciones" / f"load_date={day}" / "part-0.csv", TX_HEADER, ROWS)
    raw_root, st_root = str(tmp_path / "raw"), str(tmp_path / "st")
    return raw_root, st_root


def test_staging_reads_and_writes_without_a_shuffle(spark, tmp_path):
    raw_root, _ = _lake(spark, tmp_path)
    plan = _plan(staging.staged_loads(spark, raw_root, "transacciones", ["2024-01-01", "2024-01-02"]))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_loads_are_not_sorted_by_day_before_they_are_written(spark, scratch):
    spark.sql(f"CREATE TABLE unsorted_days (id LONG, load_date STRING) USING parquet PARTITIONED BY (load_date) LOCATION '{scratch}/days'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_days SELECT id, string(id % 3) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE unsorted_days")
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan


def test_rows_of_a_table_are_not_sorted_by_day_before_they_are_written(spark, scratch):
    spark.range(9).selectExpr("id", "string(id % 3) AS load_date").write.parquet(f"{scratch}/rows.parquet")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    read_table(spark, scratch, "rows").createOrReplaceTempView("table_rows")
    spark.sql(f"CREATE TABLE days_of_rows (id LONG, load_date STRING) USING parquet PARTITIONED BY (load_date) LOCATION '{scratch}/days'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO days_of_rows SELECT id, load_date FROM table_rows").first()[0]
    finally:
        spark.sql("DROP TABLE days_of_rows")
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan


def test_a_task_scans_a_bounded_part_of_a_table(spark, scratch):
    (spark.range(6_000_000).select(F.rand(1).alias("x")).coalesce(1).write.option("parquet.block.size", 1 << 20)
     .parquet(f"{scratch}/numbers.parquet"))  # 48 MB
    settings = {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        sizes = read_table(spark, scratch, "numbers").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(r["count"] for r in sizes) == 6_000_000 and max(r["count"] for r in sizes) * 8 < 36 << 20


def test_sales_are_counted_by_name_before_they_are_matched_to_clients(spark):
    # One name can have a tenth of all sales, which would all go to one task.
    sales = spark.createDataFrame([("venta", n, "2024-01-01") for n in ["Ana", None, "Beto", "Beto"]],
                                  "tipo_transaccion string, nombre_entidad string, load_date string")
    found = quality.unmatched_sales(sales, spark.createDataFrame([("Ana",), ("Ana",), (None,)], "nombre string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [nombre_entidad")
    assert sorted(map(tuple, found.collect()), key=str) == [("Beto", 2, "2024-01-01", "2024-01-01"), (None, 1, "2024-01-01", "2024-01-01")]


def test_joins_do_not_sort_the_rows_of_a_frequent_name(spark, scratch):
    spark.range(200_000).selectExpr("'Ana' AS name", "id").write.parquet(f"{scratch}/sales.parquet")
    spark.range(5).selectExpr("if(id = 0, 'Ana', string(id)) AS name", "id AS client").write.parquet(f"{scratch}/clients.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
        joined = read_table(spark, scratch, "sales").join(read_table(spark, scratch, "clients"), "name")
        assert len(joined.collect()) == 200_000
        final = _plan(joined).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in final and "Sort " not in final


def test_tasks_group_a_bounded_part_of_the_rows(spark, scratch):
    spark.range(3_000_000).select(F.rand(2).alias("x")).write.parquet(f"{scratch}/values.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        groups = read_table(spark, scratch, "values").groupBy("x").count().groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r["count"] for r in groups) > 2_900_000 and max(r["count"] for r in groups) < 1_500_000


def test_distinct_rows_of_a_load_are_counted_in_many_parts(spark, scratch):
    spark.range(9).selectExpr("string(id) AS nombre", "'2024-01-01' AS load_date").write.parquet(f"{scratch}/exports.parquet")
    counts = quality.load_row_counts({"exports": read_table(spark, scratch, "exports")})
    assert "hashpartitioning(nombre" in _plan(counts) and _plan(counts).count(", 1000)") == 2
    assert [tuple(r) for r in counts.collect()] == [("exports", "2024-01-01", 9, 9)]
