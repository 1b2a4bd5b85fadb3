"""Finding and removing secrets in text.

An Aho-Corasick automaton looks for all keywords in one pass over a text.
Exact patterns are tried only where a keyword was found, anchored there, so
their cost does not depend on the length of the text.  Tokens that carry a
checksum must also pass it, which rules out look-alikes.

Kinds of secrets, in their order of rank:

``assign``  a value of six or more characters assigned to a password, secret, token or API key
``access``  a cloud access key id: ``AKIA`` and capitals or digits, 20 or more characters in all
``hex``     a run of 24 or more lower-case hexadecimal digits
``forge``   a code-hosting or package-registry token whose last six characters are the
            base-62 CRC-32 of the 30 before them

Only ``hex`` has no keyword; its runs are found by one pattern over the text.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tidelake.llm.staging import bound_batches

KINDS = ("assign", "access", "hex", "forge")
BASE_KINDS = KINDS[:3]

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_FORGE_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_VALUE = re.compile(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_FORGE = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))


def checksum62(body: str) -> str:
    """The six base-62 digits of the CRC-32 of ``body``."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = _BASE62[rest] + digits
    return digits


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", _ASSIGN_WORDS), ("access", ("akia",)), ("forge", _FORGE_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start and then kind."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    # Only ASCII letters may match in either case; lowering the bytes keeps all positions.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = {"assign": 0, "access": 0, "forge": 0}  # where the next match of a kind may begin
    for last, (kind, length) in _keywords().iter(lowered):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            match = _VALUE.match(text, last + 1)
            valid = match and len(match[1]) >= 6
        elif kind == "access":
            match = _ACCESS.match(text, start)
            valid = match and match.end() - start >= 20
        else:
            match = None if start and text[start - 1].isalnum() else _FORGE.match(text, start)
            valid = match and checksum62(match[1]) == match[2]
        if match:
            free[kind] = match.end()
            if valid:
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS_TYPE)
def secret_spans(texts: pa.Array) -> pa.Array:
    """The secrets of each text; a null text has none."""
    rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans_in(t)] if t else [] for t in texts.to_pylist()]
    return pa.array(rows, type=pa.list_(_SPAN))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into`` with the secrets of each text.

    Every row stays, repeated ones too.  A null or empty text has an empty
    list.  A column that is already called ``into`` is replaced.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn(into, secret_spans(F.col(text)))


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap are replaced once."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(
            F.concat(done["kept"], gap, F.lit(mark)).alias("kept"), span["end"].alias("at"))).otherwise(
            F.struct(done["kept"].alias("kept"), F.greatest(done["at"], span["end"]).alias("at")))

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redact_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """Replace the secrets in ``text`` and bring the length column up to date.

    All rows and columns stay; texts without secrets are unchanged, and so are nulls.
    """
    found = find_secrets(docs, text, "__secrets")
    clean = found.withColumn("__clean", redacted(F.col(text), F.col("__secrets")))
    columns = {text: F.col("__clean")}
    if length in docs.columns:
        columns[length] = F.when(F.size("__secrets") > 0, F.length("__clean").cast(
            docs.schema[length].dataType)).otherwise(F.col(length))
    return clean.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, the spans, and a digest of those of the base kinds."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(count(k) for k in BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("forge"))
