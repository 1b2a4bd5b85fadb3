"""Sharding over fixed virtual slots.

A record's key is hashed into one of thousands of slots, for ever.  A small
table maps slots to shards.  It is built from the bytes in each slot, stored in
versions, and edited when shards are added or have grown apart: a few slots
move and all other records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidelake.llm.staging import written

#: Many more than shards, so that slots are small against a shard.
SLOTS = 8192

MAP_SCHEMA = "virtual_slot int, shard int, bytes long, rows long"


def slot_of(key: Column, fallback: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: a hash of its key, or of ``fallback`` where the key is null."""
    hashed = F.when(key.isNull(), F.xxhash64(fallback)).otherwise(F.xxhash64(key))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def slot_weights(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot; at most one entry per slot, whatever the number of records."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["bytes"], r["n"]) for r in rows}


def assign_slots(weights: dict[int, int], shards: int, current: dict[int, int] | None = None,
                 tolerance: float = 0.0) -> dict[int, int]:
    """Map slots to shards so that shards weigh nearly the same.

    Slots without a shard in ``current`` go to the lightest shard, the heaviest
    slots first.  Then slots move from the heaviest to the lightest shard, each
    time the one that best evens the two out, until they differ by no more than
    ``tolerance`` of the mean or no move helps.  All other slots stay.
    """
    placed = {s: n for s, n in (current or {}).items() if s in weights and n < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += weights[slot]
    lightest = [(load[n], n) for n in range(shards)]
    heapq.heapify(lightest)
    for slot in sorted(weights.keys() - placed.keys(), key=lambda s: (-weights[s], s)):
        weight, shard = heapq.heappop(lightest)
        placed[slot] = shard
        load[shard] = weight + weights[slot]
        heapq.heappush(lightest, (load[shard], shard))
    allowed = tolerance * sum(load) / shards
    while True:
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        movable = [s for s, n in placed.items() if n == high and 0 < weights[s] < gap]
        if gap <= allowed or not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap - 2 * weights[s]), s))
        placed[slot] = low
        load[high] -= weights[slot]
        load[low] += weights[slot]


def save_slot_map(spark: SparkSession, path: str, version: int, assigned: dict[int, int],
                  weights: dict[int, tuple[int, int]]) -> None:
    """Store a new version of the map; an existing version is never changed."""
    rows = [(slot, shard, *weights[slot]) for slot, shard in sorted(assigned.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: ``virtual_slot``, ``shard``, and the slot's bytes and rows at that time."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def rebalance(spark: SparkSession, path: str, version: int, records: DataFrame, shards: int,
              tolerance: float = 0.02) -> dict[int, int]:
    """Edit version ``version`` of the map for today's records or another number of shards, and store the next."""
    current = {r["virtual_slot"]: r["shard"] for r in load_slot_map(spark, path, version).collect()}
    weights = slot_weights(records)
    assigned = assign_slots({s: w[0] for s, w in weights.items()}, shards, current, tolerance)
    save_slot_map(spark, path, version + 1, assigned, weights)
    return assigned


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """What sharding needs of each document: its slot, size (bytes of the text plus 1) and the text's checksum.

    A null text has no bytes.  Text is read once; all later steps use these short rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot"),
                       (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Stores version 1 of the slot map in ``map_path``, which must not have one.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (the row's
    place in its shard, without gaps from 0) and ``virtual_slot``.  Rows are
    numbered by slot first, so no task sorts more than one slot's rows.
    Repeated rows each get a place of their own; null ids are spread by text.
    """
    spark = docs.sparkSession
    records = written(sized_records(docs, slots), "sizes")
    weights = slot_weights(records)
    save_slot_map(spark, map_path, 1, assign_slots({s: w[0] for s, w in weights.items()}, shards), weights)
    by_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    # The map has at most one row per slot, so it is always small enough to broadcast.
    placed = load_slot_map(spark, map_path, 1).select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(by_shard), F.lit(0)).alias("first"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("nth", F.row_number().over(in_slot))
            .join(F.broadcast(placed), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"),
                    "virtual_slot"))


def shard_table(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """``shard_documents`` with the law it keeps: ``bytes`` of the shards are nearly equal."""
    return shard_documents(docs, shards, map_path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
