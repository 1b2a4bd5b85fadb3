"""Finding benchmark passages in training text.

Seeds are hashes of a few words at fixed places.  The places are chosen so that
an overlap shares a seed whichever of its words were substituted.  The benchmark's seeds
are joined with those of every document, and around each hit the document is
compared with the item word by word.

The benchmark is taken in blocks of bounded size.  A block is small enough to
send to every machine, and all documents are compared with it in one pass
without a shuffle.  Each further block takes another pass over the documents,
written in between, so that no machine ever holds more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tidelake.llm.staging import bound_batches, written
from tidelake.llm.words import constants, word_hashes

#: The word places that each kind of seed looks at.  Any 3 words of 13 can differ, and one of these still fits between.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 2, 3, 7))
#: An overlap has so many words at least, or the whole item if that is shorter ...
OVERLAP = 13
#: ... and this share of them is equal.
EQUAL = 0.75
#: Items of fewer words say too little to be told from ordinary text and are left out.
SHORTEST = 5
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16 << 20

_FIELDS = ("item_id", "doc_word", "item_word", "overlap_words", "equal_words")
_FOUND = StructType()
for _name in _FIELDS:
    _FOUND = _FOUND.add(_name, LongType())
_FOUND_ARROW = pa.struct([(name, pa.int64()) for name in _FIELDS])

_FACTORS = constants(64, 11)
_FILTER_BITS = 22


@cache
def short_masks(n: int) -> list[tuple[int, ...]]:
    """Places of four words in an item of ``n``, so that whichever words may differ, one mask has none of them."""
    left = [set(places) for places in combinations(range(n), n - ceil(EQUAL * n))]
    masks = []
    while left:
        masks.append(max(combinations(range(n), 4), key=lambda mask: sum(places.isdisjoint(mask) for places in left)))
        left = [places for places in left if not places.isdisjoint(masks[-1])]
    return masks


def _seeds(words: np.ndarray, mask: tuple[int, ...], kind: int) -> np.ndarray:
    n = max(0, len(words) - mask[-1])
    found = np.full(n, _FACTORS[-1 - kind])
    for factor, at in zip(_FACTORS, mask):
        found += words[at: at + n] * factor
    return found


@dataclass
class SeedIndex:
    """A block of the benchmark: its words, and its seeds in order with the word each begins at."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray  # the first word of each item, and the end of the last
    masks: list[tuple[int, ...]]
    seeds: np.ndarray
    places: np.ndarray
    seen: np.ndarray  # by a seed's first bits: whether there can be such a seed

    @classmethod
    def build(cls, items: list[tuple[int, str | None]]) -> SeedIndex:
        texts: dict[bytes, tuple[int, np.ndarray]] = {}
        for (item, _), words in zip(items, word_hashes(text for _, text in items)):
            if len(words) >= SHORTEST:
                texts.setdefault(words.tobytes(), (item, words))
        kept = list(texts.values())
        starts = np.cumsum([0, *(len(w) for _, w in kept)])
        # Items shorter than an overlap have masks for their length.
        short = sorted({len(w) for _, w in kept if len(w) < OVERLAP})
        kinds = [*((OVERLAP, mask) for mask in MASKS), *((n, mask) for n in short for mask in short_masks(n))]
        seeds, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for (_, words), start in zip(kept, starts):
            for kind, (length, mask) in enumerate(kinds):
                if length == min(len(words), OVERLAP):
                    seeds.append(_seeds(words, mask, kind))
                    places.append(start + np.arange(len(seeds[-1])))
        flat, at = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(flat, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array([-1 if i is None else i for i, _ in kept], np.int64),
                   np.concatenate([np.empty(0, np.uint64), *(w for _, w in kept)]), starts,
                   [mask for _, mask in kinds], flat[order], at[order], seen)

    def overlaps(self, words: np.ndarray) -> list[dict]:
        """The longest overlap of a document with each item that it overlaps."""
        lines = set()  # item, and where its first word would be in the document
        for kind, mask in enumerate(self.masks):
            seeds = _seeds(words, mask, kind)
            near = np.flatnonzero(self.seen[seeds >> np.uint64(64 - _FILTER_BITS)])
            if len(near):
                first = np.searchsorted(self.seeds, seeds[near], "left")
                last = np.searchsorted(self.seeds, seeds[near], "right")
                for i in np.flatnonzero(last > first):
                    places = self.places[first[i]: last[i]]
                    items = np.searchsorted(self.starts, places, "right") - 1
                    lines.update(zip(items.tolist(), (near[i] - places + self.starts[items]).tolist()))
        best: dict[int, dict] = {}
        for item, line in sorted(lines):
            found = self._compared(words, item, line)
            if found and found["overlap_words"] > best.get(item, {"overlap_words": 0})["overlap_words"]:
                best[item] = found
        return list(best.values())

    def _compared(self, words: np.ndarray, item: int, line: int) -> dict | None:
        start, end = self.starts[item], self.starts[item + 1]
        least = min(OVERLAP, end - start)
        low, high = max(0, line), min(len(words), line + end - start)
        if high - low < least:
            return None
        equal = words[low:high] == self.words[start + low - line: start + high - line]
        sums = np.concatenate(([0], np.cumsum(equal)))
        enough = np.flatnonzero(sums[least:] - sums[:-least] >= np.ceil(EQUAL * least))
        if not len(enough):
            return None
        # The longest stretch of windows that touch each other.
        parts = np.split(enough, np.flatnonzero(np.diff(enough) > least) + 1)
        part = max(parts, key=lambda p: p[-1] - p[0])
        begins, ends = int(part[0]), int(part[-1] + least)
        return {"item_id": int(self.ids[item]), "doc_word": int(low + begins), "item_word": int(low - line + begins),
                "overlap_words": ends - begins, "equal_words": int(sums[ends] - sums[begins])}


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """Split the distinct benchmark texts by a hash into blocks of about ``block_bytes``."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    items = items.select("item_id", "text")
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i) for i in range(n)]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "overlaps",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the column ``into``: the benchmark items that each text overlaps, and where.

    Each entry has ``item_id``, the first word of the overlap in the document
    and in the item, its length in words and how many of them are equal.  All
    rows stay; a null or empty text has an empty list.  Items with the same
    words are reported as the first of them, one with a null id as -1.  A
    column that is already called ``into`` is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    found = F.array().cast(ArrayType(_FOUND))
    blocks = benchmark_blocks(benchmark, block_bytes)
    for left, block in zip(reversed(range(len(blocks))), blocks):
        items = sorted(block.collect(), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        index = spark.sparkContext.broadcast(SeedIndex.build([tuple(r) for r in items]))

        def search(texts: pa.Array, index=index) -> pa.Array:
            rows = [index.value.overlaps(words) for words in word_hashes(texts.to_pylist())]
            return pa.array(rows, pa.list_(_FOUND_ARROW))

        _search = F.arrow_udf(lambda texts, search=search: search(texts), ArrayType(_FOUND))
        docs = docs.withColumn(into, F.concat(found, _search(F.col(text))))
        if left:
            docs = written(docs, "overlaps")
            index.destroy()
            found = F.col(into)
    return docs


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that overlap."""
    return find_overlaps(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("overlaps"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns."""
    return find_overlaps(docs, benchmark, into="__overlaps").where(F.size("__overlaps") == 0).select(*docs.columns)
