"""Chat formatting: conversations as token ids with a loss mask.

A conversation reads ``<s>`` and then its turns:

* user: ``[INST]`` text ``[/INST]``
* assistant: text ``</s>``
* any other role: ``[ROLE]`` role ``[TEXT]`` text ``</s>``

Text and roles are encoded on their own and control tokens are put between
them as reserved ids, which lie beyond the vocabulary.  No text can therefore
produce a control token.  Control strings that occur in a text are escaped as
well, so the formatted conversation stays unambiguous when it is written out as
text; reading back removes the escapes.

The loss mask covers what an assistant writes, with the ``</s>`` that ends it.
It is the running sum of +1 where such a stretch begins and -1 where it ends.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from tidelake.llm.staging import bound_batches

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]")

#: How text is split before byte-pair encoding: contractions, words, numbers, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in pieces of so many characters, which bounds the time for one without spaces.
PIECE = 50_000

# An escape is a backslash after the first character of a control string.  A
# string that has backslashes there already gets one more, so each can be undone.
_ESCAPE = re.compile("([<[])(" + r"\\*" + ")(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")")
_UNESCAPE = re.compile("([<[])" + r"\\(\\*)" + "(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")")

_TURN = StructType().add("token_ids", ArrayType(IntegerType())).add("loss_mask", ArrayType(BooleanType()))
_READ = (StructType().add("role", StringType()).add("text", StringType()).add("loss_text", StringType())
         .add("chars", LongType()))


def escape(text: str) -> str:
    """Make every control string in ``text`` unlike a control string."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2\3", text)


@lru_cache(maxsize=4)
def _encoding(vocabulary: str) -> tuple[tiktoken.Encoding, int]:
    """The encoding of a rank file, and the first id beyond its vocabulary."""
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 1


def _segments(role: str, text: str) -> list[str | int]:
    """A turn as texts and, for control tokens, places in CONTROLS."""
    if role == "user":
        return [2, text, 3]
    if role == "assistant":
        return [text, 1]
    return [4, role, 5, text, 1]


def _encode_turns(vocabulary: str, roles: pa.Array, texts: pa.Array) -> pa.Array:
    encoding, reserved = _encoding(vocabulary)
    ids: list[int] = []
    ends, steps = [0], []
    for role, text in zip(roles.to_pylist(), texts.to_pylist()):
        begins = len(ids)
        for part in _segments(role or "", text or ""):
            if isinstance(part, int):
                ids.append(reserved + part)
            else:
                part = escape(part)
                for at in range(0, len(part), PIECE):
                    ids.extend(encoding.encode_ordinary(part[at: at + PIECE]))
        if role == "assistant":
            steps += [(begins, 1), (len(ids), -1)]
        ends.append(len(ids))
    change = np.zeros(len(ids) + 1, np.int8)
    for at, by in steps:
        change[at] += by
    mask = np.cumsum(change[:-1]) > 0
    offsets = pa.array(ends, pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.array(ids, np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(mask))]
    return pa.StructArray.from_arrays(lists, ["token_ids", "loss_mask"])


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every turn and place it in its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  ``vocabulary`` is a byte-level rank file at the same path on
    every machine.  Returns a row per turn: ``conv_id``, ``turn_index`` from 0,
    ``token_start`` (its place among the conversation's tokens), ``token_ids``
    and ``loss_mask``.  The turns' ids in order are the conversation, so a
    conversation of any length needs no large row.

    Turns are ordered by ``turn``; a null comes first, and rows with equal
    ``turn`` follow by role and text.  A null text or role counts as empty.
    Rows with a null ``conv_id`` form one conversation.
    """
    bound_batches(turns.sparkSession)
    _encode = F.arrow_udf(lambda role, text: _encode_turns(vocabulary, role, text), _TURN)
    encoded = turns.select("conv_id", "turn", "role", "text", _encode("role", "text").alias("made"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begin = reserved_ids(vocabulary)["<s>"]
    first = F.col("turn_index") == 0
    return (encoded
            .withColumn("turn_index", F.row_number().over(order).cast("long") - 1)
            .withColumn("through", F.sum(F.size("made.token_ids")).over(so_far))
            .select("conv_id", "turn_index",
                    F.when(first, F.lit(0)).otherwise(F.col("through") - F.size("made.token_ids") + 1)
                    .cast("long").alias("token_start"),
                    F.when(first, F.concat(F.array(F.lit(begin)), F.col("made.token_ids")))
                    .otherwise(F.col("made.token_ids")).alias("token_ids"),
                    F.when(first, F.concat(F.array(F.lit(False)), F.col("made.loss_mask")))
                    .otherwise(F.col("made.loss_mask")).alias("loss_mask")))


def reserved_ids(vocabulary: str) -> dict[str, int]:
    """The id of each control string."""
    _, reserved = _encoding(vocabulary)
    return {control: reserved + i for i, control in enumerate(CONTROLS)}


def _read_turn(vocabulary: str, ids: list[int], mask: list[bool]) -> dict:
    encoding, reserved = _encoding(vocabulary)
    found: list[tuple[int | None, list[int], list[int]]] = [(None, [], [])]  # control, ids after it, those with loss
    for i, loss in zip(ids, mask):
        if i >= reserved:
            found.append((i - reserved, [], []))
        else:
            found[-1][1].append(i)
            if loss:
                found[-1][2].append(i)
    texts = {control: encoding.decode(part) for control, part, _ in found}
    controls = [c for c, _, _ in found if c is not None and c != 0]
    if controls[0] == 2:
        role, text = "user", texts[2]
    elif controls[0] == 4:
        role, text = texts[4], texts[5]
    else:  # its text stands before the first control token, or after <s>
        role, text = "assistant", texts[0] if 0 in texts else texts[None]
    return {"role": unescape(role), "text": unescape(text),
            "loss_text": unescape("".join(encoding.decode(part) for _, _, part in found)),
            "chars": sum(len(CONTROLS[c]) for c, _, _ in found if c is not None) + sum(map(len, texts.values()))}


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read turns back from token ids.

    Returns ``conv_id``, ``turn_index``, ``role``, ``text``, ``loss_text`` (the
    text under the loss mask) and ``chars`` (code points of the turn as
    formatted, control strings and escapes included).
    """
    def read(ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = [_read_turn(vocabulary, i, m) for i, m in zip(ids.to_pylist(), masks.to_pylist())]
        return pa.array(rows, pa.struct([("role", pa.string()), ("text", pa.string()), ("loss_text", pa.string()),
                                         ("chars", pa.int64())]))

    _read = F.arrow_udf(lambda ids, masks: read(ids, masks), _READ)
    return formatted.select("conv_id", "turn_index", _read("token_ids", "loss_mask").alias("made")).select(
        "conv_id", "turn_index", "made.*")


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations whose turns come one after another, holding one turn at a time."""
    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, schema=_DIGEST)

    now, done = None, []

    def close() -> None:
        done.append({"conv_id": now["id"], "n_turns": now["n"], "turns_sha256": now["all"].hexdigest(),
                     "loss_chars": now["loss_chars"], "loss_sha256": now["loss"].hexdigest(),
                     "formatted_chars": now["chars"]})

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now["id"]:
                if now is not None:
                    close()
                now = {"id": row["conv_id"], "n": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(),
                       "loss_chars": 0, "chars": 0}
            now["n"] += 1
            now["all"].update(f"{row['role']}\n{row['text']}\n".encode())
            now["loss"].update(row["loss_text"].encode())
            now["loss_chars"] += len(row["loss_text"])
            now["chars"] += row["chars"]
        if done:
            yield closed()
            done = []
    if now is not None:
        close()
        yield closed()


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format conversations, read them back, and return a row per conversation.

    ``turns_sha256`` digests role, line feed, text, line feed of each turn;
    ``loss_sha256`` digests all text under the loss mask.  A long conversation
    is encoded and decoded turn by turn in many tasks; only its digest, which
    must take the text in order, runs in one, and it holds one turn at a time.
    """
    read = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn_index")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
