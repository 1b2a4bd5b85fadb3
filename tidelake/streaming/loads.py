"""Streaming over the raw transaction zone.

New ``load_date=<day>/`` folders appear under a raw entity folder over time,
in any order.  The file source picks up each new file exactly once (its
progress lives in the checkpoint), ``load_date`` comes from each file's
folder, and the jobs below either stage rows into partitioned Parquet (the
file sink commits each micro-batch exactly once) or keep a running result
table current.  Every job can be stopped and restarted from its checkpoint
without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.rules import DEFAULT_RULES, ENTITY_COLUMNS, Rule, bad_measure, standardize
from tidelake.operators.trade import sales_by_client
from tidelake.plans.staging import stage_loads
from tidelake.sources.inbox import CSV_OPTIONS
from tidelake.sources.versions import INCOMING, PART, VersionedTable, part_by_hash


def raw_stream(spark: SparkSession, source_dir: str, entity: str = "transacciones",
               columns: Sequence[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows (all text) from ``<source_dir>/load_date=<day>/*.csv``.

    Each file's header must match the entity's column order; a file that does
    not fails the stream instead of shifting values between columns.
    """
    cols = list(columns) if columns is not None else ENTITY_COLUMNS[entity]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols]
                          + [T.StructField("load_date", T.StringType())])
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stage_new_loads(spark: SparkSession, source_dir: str, staged_dir: str, checkpoint_dir: str,
                    rules: Mapping[str, Rule] = DEFAULT_RULES, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage the load days of new raw transaction files into Parquet partitioned by ``load_date``.

    The stream only notices which days have new files; each of those days is
    then staged as a whole by the batch code, replacing what it had.  So a day
    that is landed again is not staged twice, a later day may have more
    columns, and a batch that runs again after a stop changes nothing.

    With ``available_now`` the call processes everything present and returns;
    otherwise the query keeps running and stages folders as they arrive.
    """
    raw_root, folder = source_dir.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema("value string, load_date string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def restage(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r["load_date"] for r in batch.select("load_date").distinct().collect())
        stage_loads(batch.sparkSession, raw_root, "", folder, days, rules, count_rows=False, target=staged_dir)

    writer = (reader.text(source_dir).select("load_date").writeStream.foreachBatch(restage)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


RESULT_PARTITION = "snapshot"


def _replace_table(path: str):
    """A micro-batch sink that swaps in the complete result at job commit.

    The result lives in one constant partition replaced by a dynamic
    overwrite, so readers see the previous result until the new one is
    committed, never a half-written table; a replayed batch rewrites it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(RESULT_PARTITION, F.lit("current")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(RESULT_PARTITION).parquet(path))
    return write


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    """The current counts kept by :func:`load_quality_stream`."""
    return spark.read.parquet(path).drop(RESULT_PARTITION)


_TOTALS = "nombre_entidad string, sales long, cantidad_total double, total_pagado double"
#: Parts of the totals table.  A micro-batch rewrites a part as one task, so take about one for every ten million names.
TOTALS_PARTS = 16


def read_sales_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current totals kept by :func:`sales_by_client_stream`."""
    return VersionedTable(spark, path, _TOTALS).read()


def sales_by_client_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                           available_now: bool = True, parts: int = TOTALS_PARTS) -> StreamingQuery:
    """Keep per-client sales totals current in ``result_dir`` as loads arrive.

    The aggregation state (one row per name) lives in the checkpoint.  Each
    micro-batch hands over the totals of the names that it changed, and only
    the parts of the table that hold these are rewritten.  A batch that runs
    again after a stop writes the same totals again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, result_dir, _TOTALS).merge(
            batch, f"batch {batch_id}", part_by_hash("nombre_entidad", parts), _newest_totals)

    totals = sales_by_client(standardize(raw_stream(spark, source_dir)))
    writer = (totals.writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def _newest_totals(both: DataFrame) -> DataFrame:
    newest = F.max(F.struct(INCOMING, "sales", "cantidad_total", "total_pagado")).alias("newest")
    return both.groupBy(PART, "nombre_entidad").agg(newest).select(
        PART, "nombre_entidad", "newest.sales", "newest.cantidad_total", "newest.total_pagado")


def load_quality(rows: DataFrame) -> DataFrame:
    """Per load day: rows, bad quantities, bad prices and missing names (raw text)."""
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(bad_measure(F.col("cantidad_comprada")), F.lit(False))).alias("bad_quantity"),
        F.count_if(F.coalesce(bad_measure(F.col("precio")), F.lit(False))).alias("bad_price"),
        F.count_if(F.col("nombre_entidad").isNull()).alias("null_name"))


def load_quality_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-load-day quality counts current in ``result_dir`` as loads arrive."""
    counts = load_quality(raw_stream(spark, source_dir))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_table(result_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)
