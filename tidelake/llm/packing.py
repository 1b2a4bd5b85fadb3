"""Packing documents into training sequences of a fixed number of tokens.

Packing is hierarchical.  Each task packs its own pieces by best fit: the
longest first, each into the sequence with the least room that still takes it.
Nearly full sequences are done.  The others go on as single items to the next
level, where fewer tasks pack them again by best fit, and so on up the tree.
Every level works on blocks of bounded size, so no task ever holds more than
``BLOCK`` items, and only short descriptions of pieces move between machines,
never text or tokens.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tidelake.llm.staging import bound_batches, written

#: Items that one task packs together.
BLOCK = 100_000
#: A sequence is done when this share of it is filled.
NEARLY_FULL = 0.995
#: Bytes of text that are encoded at once; a longer text is a group of its own.
GROUP_BYTES = 4 << 20
#: The id that ends a document.
END_ID = 1

# Parts of Latin letters, digits and marks, which normalizing leaves as they are.
_LATIN = "^[!-~\u00A1-\u012F\u0131-\u024F]*$"
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

_PIECE = (StructType().add("piece", IntegerType()).add("start", LongType()).add("length", LongType())
          .add("ids_crc32", LongType()))
_PIECE_ARROW = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                          ("ids_crc32", pa.int64())])
_PART = pa.struct([("doc_id", pa.int64()), *_PIECE_ARROW, ("offset", pa.int64())])
_BINS = pa.schema([("filled", pa.int64()), ("parts", pa.list_(_PART))])


def _word_encoding(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The model of ``tokenizer`` as a faster byte-pair encoding, and the tokenizer's id for each of its ranks.

    A zero byte stands for the mark that ends a word.  It joins the last byte
    before any other merge, so its pairs come first; the merges follow in
    their order.  A space is encoded as itself and keeps words apart.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocabulary, end = model["vocab"], model["end_of_word_suffix"]
    shown = {b: chr(b) for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = (b for b in range(256) if b not in shown)
    byte_of = {c: b for b, c in {**shown, **{b: chr(256 + n) for n, b in enumerate(hidden)}}.items()}
    tokens = [*byte_of, *(c + end for c in byte_of), *("".join(pair) for pair in model["merges"])]
    ranks, ids = {}, []
    for token in tokens:
        letters = token.removesuffix(end)
        ranks[bytes(map(byte_of.__getitem__, letters)) + b"\0" * (letters != token)] = len(ranks)
        ids.append(vocabulary[token])
    return tiktoken.Encoding("words", pat_str=r" |[^ \x00]+\x00", mergeable_ranks=ranks, special_tokens={}), np.array(ids, "<u4")


def _joined(parts: pa.Array, end: str) -> str:
    """All parts in lower case, each with ``end`` after it."""
    if not len(parts):
        return ""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts), end)[0].as_py().lower() + end


class _WordIds:
    """Token ids of texts.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its space-separated parts, one after another.
    Most parts occur again and again and are encoded once in a group of texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.ids = _word_encoding(self.tokenizer)
        self.space = self.words.encode_single_token(" ")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null one has none."""
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        at = 0
        while at < len(texts):
            # As many texts as fit a group, and at least one.
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, "right")))
            yield from self._encode_group(texts.slice(at, end - at))
            at = end

    def _encode_group(self, texts: pa.Array) -> list[np.ndarray]:
        # The tokenizer lowers letters itself; lowering A-Z before leaves fewer different parts.
        # A text that may name a control token stays whole and as it is.
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.replace_substring(pc.ascii_lower(texts), "\n", " "))
        split = pc.split_pattern(plain.fill_null(""), " ")
        parts = split.flatten().dictionary_encode()
        found = self._encode_parts(parts.dictionary).take(parts.indices)
        ends = found.offsets.to_numpy()[split.offsets.to_numpy()[1:]]
        return np.split(found.values.to_numpy(), ends[:-1])

    def _encode_parts(self, parts: pa.Array) -> pa.LargeListArray:
        """The ids of each part."""
        latin = pc.and_not(pc.match_substring_regex(parts, _LATIN), pc.match_substring(parts, "<|"))
        words = pc.and_(latin, pc.utf8_is_alpha(parts))
        kinds = np.where(words, 0, np.where(latin, 1, 2))
        # Every word ends with a zero byte and every part with a space, which has a rank of its own.
        text = _joined(parts.filter(words), "\0 ") + _WORD.sub("\\g<0>\0", _joined(parts.filter(pc.and_not(latin, words)), " "))
        ranks = self.words.encode_to_numpy(text)
        spaces = ranks == self.space
        others = parts.filter(pc.invert(latin)).to_pylist()
        encoded = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        # In the order of their kinds, then of the parts.
        order = np.argsort(kinds, kind="stable")
        lengths = np.concatenate((np.diff(np.flatnonzero(spaces), prepend=-1) - 1, [len(e) for e in encoded])).astype(np.int64)
        ids = np.concatenate((self.ids[ranks[~spaces]], *encoded))
        ordered = pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths)))), pa.array(ids))
        return ordered.take(pa.array(np.argsort(order)))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def _cut(texts: pa.Array, tokenizer: str, capacity: int, with_ids: bool = False) -> pa.Array:
    """The pieces of each text: its token ids, with the end id after them, cut into ``capacity`` ids."""
    fields = [*_PIECE_ARROW, pa.field("token_ids", pa.list_(pa.int32()))] if with_ids else [*_PIECE_ARROW]

    def described(ids: np.ndarray, piece: int) -> dict:
        part = ids[capacity * piece: capacity * (piece + 1)]
        found = {"piece": piece, "start": capacity * piece, "length": len(part), "ids_crc32": zlib.crc32(part)}
        return found | {"token_ids": part.astype(np.int32)} if with_ids else found

    encoded = (np.append(ids, np.uint32(END_ID)) for ids in _word_ids(tokenizer).encode(texts))
    return pa.array([[described(ids, n) for n in range(-(-len(ids) // capacity))] for ids in encoded],
                    pa.list_(pa.struct(fields)))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, with the end id after them, into pieces of ``capacity`` ids.

    Only longer documents are cut, and only their last piece may be shorter.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the
    ids as unsigned 32-bit little-endian integers, and if asked ``token_ids``.
    A null or empty text is one piece with the end id alone.
    """
    bound_batches(docs.sparkSession)
    made = StructType([*_PIECE, *([StructField("token_ids", ArrayType(IntegerType()))] if with_ids else [])])
    _pieces = F.arrow_udf(lambda texts: _cut(texts, tokenizer, capacity, with_ids), ArrayType(made))
    return docs.select("doc_id", _pieces("text").alias("pieces")).select("doc_id", F.inline("pieces"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins: the longest first, each where the least room is left over."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = room - lengths[item]
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _items(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of documents as items to pack: ``filled`` and ``parts``, of which each has one."""
    for batch in batches:
        pieces = _cut(batch["text"], tokenizer, capacity)
        found, of = pieces.flatten(), pc.list_parent_indices(pieces)
        columns = {"doc_id": batch["doc_id"].take(of), **dict(zip(found.type.names, found.flatten()))}
        parts = pa.StructArray.from_arrays([*columns.values(), pa.array(np.zeros(len(found), np.int64))], fields=[*_PART])
        yield pa.RecordBatch.from_arrays(
            [columns["length"], pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1), pa.int32()), parts)], schema=_BINS)


def _packed(capacity: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``filled`` and ``parts`` in blocks."""
    def pack(items: pa.Table) -> pa.RecordBatch:
        bins = best_fit(items["filled"].to_pylist(), capacity)
        lists = items["parts"].combine_chunks().take(pa.array([i for held in bins for i in held], pa.int64()))
        parts = lists.flatten()
        offsets = lists.offsets.to_numpy()[np.cumsum([0, *map(len, bins)])] - lists.offsets[0].as_py()
        begins = np.concatenate(([0], np.cumsum(parts.field("length").to_numpy())))
        places = begins[:-1] - np.repeat(begins[offsets[:-1]], np.diff(offsets))
        placed = pa.StructArray.from_arrays([*parts.flatten()[:-1], pa.array(places)], fields=[*_PART])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.diff(begins[offsets])), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), placed)], schema=_BINS)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch.select(_BINS.names).cast(_BINS))
        if sum(b.num_rows for b in held) >= BLOCK:
            yield pack(pa.Table.from_batches(held))
            held = []
    if sum(b.num_rows for b in held):
        yield pack(pa.Table.from_batches(held))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, its place in the sequence.
    Every row of ``docs`` is packed, also repeated ones and those with a null
    id; other columns than ``doc_id`` and ``text`` are not read.

    A level ends the tree when its items fit one block, or when packing them
    again saved less than one sequence in a thousand.
    """
    schema = "filled long, parts array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"
    full = F.col("filled") >= int(capacity * NEARLY_FULL)
    bound_batches(docs.sparkSession)
    # Tokens are counted and packed by the same Python worker, so each task has only one.
    level = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _packed(capacity, _items(batches, tokenizer, capacity)), schema)
    done, before = [], None
    while True:
        level = written(level, "packed")
        left = level.where(~full)
        count = left.count()
        if before is not None and (before <= BLOCK or count > 0.999 * before) or count <= 1:
            done.append(level)
            break
        done.append(level.where(full))
        # Fewer tasks at each level; repartitioning deals the items out evenly.
        items, before = left.repartition(max(1, -(-count // BLOCK))), count
        level = items.mapInArrow(lambda batches: _packed(capacity, batches), schema)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    # Numbered before the parts become rows, so that all parts of a sequence get its number.
    numbered = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline("parts")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def sequence_tokens(docs: DataFrame, placed: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """The token ids of every packed sequence: ``sequence_id`` and ``token_ids``.

    ``placed`` is what ``pack_documents`` returned for ``docs``.  Pieces find
    their places by document, piece and checksum.  Of repeated rows one gives
    the tokens for all their places.
    """
    keys = ["doc_id", "piece", "ids_crc32"]
    pieces = token_pieces(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, capacity, with_ids=True)
    pieces = pieces.dropDuplicates(keys).select(*(F.col(k).alias(f"_{k}") for k in keys), "token_ids")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))  # at most one sequence of tokens
    return placed.join(pieces, same).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.token_ids").alias("token_ids"))
