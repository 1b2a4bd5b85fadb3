"""Near-duplicate documents by order MinHash and alignment.

Texts are compared as sequences of five-word runs in which repeated runs are
told apart by their occurrence.  An order MinHash sketch takes the few runs
with the smallest hash values and keeps them in text order, so two texts share
it only if they have the same runs in the same order: it follows edit
similarity, where plain MinHash ignores order.

1. Equal texts are one text from here on, however many rows have it.
2. Every text gets ``SKETCHES`` sketches.  Texts are sorted by sketch, and by the
   next smallest runs among those that share one.  Each text is a candidate with
   its next ``NEIGHBOURS`` in that order.  A group of any size thus gives a
   number of pairs in proportion to its texts; each sketch sorts the group
   anew, so its texts meet many different others.
3. Candidates are aligned within a band, and linked if 0.8 of their words align.
4. Linked texts form classes.
5. Copies that were each edited on their own can be similar to their original
   only, and in a large group few of them are its neighbours.  So where texts
   that share a sketch are still in several classes, all are compared with the
   centre of the group: the text that agrees with most others in what follows
   its sketches.  While this links many texts, groups in which it did go on with
   the rest.
6. In groups that even then hold several classes, every two texts of different
   classes are compared.  How often words occur in both texts bounds their
   similarity from above, so only pairs that can be similar are aligned.

So all similar texts that share a sketch get into one class, however many
others share it.

A text with one word in 20 changed shares a sketch with the original in 999 of
1000 cases, one with a word in 10 changed in 95 of 100.

``exhaustive`` compares every text with all others that share a sketch instead
of steps 2 to 6.  That aligns the texts of every group in pairs, and shows on a
part of a corpus that the usual way finds the same classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructType

from tidelake.llm.staging import bound_batches, written
from tidelake.llm.words import constants, labelled, mixed, runs, word_hashes
from tidelake.operators.entities import connected_labels

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
#: Runs in a sketch; as many again order the texts that share it.
DEPTH = 2
NEIGHBOURS = 2
#: Words are counted in this many classes to bound the similarity of two texts.
COUNTS = 512
#: Texts of a group that one task compares with as many others.
BLOCK = 1000
#: Groups are compared with further centres while that links so many classes; then the rest is compared in pairs.
WORTHWHILE = 1000

_SALTS, _FACTORS = constants(SKETCHES, 21)[:, None], constants(SKETCHES, 22)[:, None]
_SKETCH = (StructType().add("length", IntegerType()).add("keys", ArrayType(LongType()))
           .add("next", ArrayType(LongType())))
_PAIRED = ["u", "v", "sketch"]


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """A text's five-word runs in order, as distinct hashes."""
    return labelled(runs(words, WORDS))


def order_sketches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash function, the smallest runs in text order as one hash, and the next smallest as another."""
    taken = min(2 * DEPTH, len(found))
    smallest = np.empty((SKETCHES, taken), np.int64)
    rows = max(1, (1 << 18) // len(found))  # bounds the memory for a long text
    for at in range(0, SKETCHES, rows):
        values = (found ^ _SALTS[at: at + rows]) * _FACTORS[at: at + rows]
        places = np.argpartition(values, taken - 1, axis=1)[:, :taken]
        ranks = np.argsort(np.take_along_axis(values, places, 1), axis=1)
        smallest[at: at + rows] = np.take_along_axis(places, ranks, 1)

    def combined(places: np.ndarray) -> np.ndarray:
        key = _SALTS[:, 0].copy()
        for column in np.sort(places, axis=1).T:
            key = mixed(key * np.uint64(3) + found[column])
        return key.view(np.int64)

    return combined(smallest[:, :DEPTH]), combined(smallest[:, DEPTH:])


def _sketch(texts: pa.Array) -> pa.Array:
    lengths, keys, following = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for words in word_hashes(texts.to_pylist()):
        lengths.append(len(words))
        if len(words):
            first, then = order_sketches(labelled_runs(words))
            keys.append(first)
            following.append(then)
    offsets = pa.array(np.concatenate(([0], np.cumsum([SKETCHES * (n > 0) for n in lengths]))).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(lengths, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys))),
         pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(following)))], ["length", "keys", "next"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair texts with the next ones that share their sketch, in rows sorted by sketch.

    The first and last texts can have partners among the rows of other tasks.
    They are given once more, without a partner but with their sketch.
    """
    def alone(rows: pa.Table) -> pa.RecordBatch:
        names = rows["text_key"].combine_chunks()
        return pa.RecordBatch.from_arrays([names, pa.nulls(len(names), names.type), rows["sketch"].combine_chunks()], _PAIRED)

    last, seen = None, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if last is not None:
            table = pa.concat_tables([last, table]).combine_chunks()
        old = 0 if last is None else last.num_rows
        yield alone(table.slice(old, max(0, NEIGHBOURS - seen)))
        seen += batch.num_rows
        sketches, lengths = table["sketch"].to_numpy(), table["length"].to_numpy()
        names = table["text_key"].combine_chunks()
        for step in range(1, NEIGHBOURS + 1):
            # Pairs whose second text came in earlier batches were given then.
            seconds = np.arange(max(old, step), table.num_rows)
            firsts = seconds - step
            short, long = (f(lengths[firsts], lengths[seconds]) for f in (np.minimum, np.maximum))
            pairs = (sketches[firsts] == sketches[seconds]) & (short >= SIMILARITY * long)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(firsts[pairs])), names.take(pa.array(seconds[pairs])),
                                              pa.nulls(int(pairs.sum()), pa.int64())], _PAIRED)
        last = table.slice(max(0, table.num_rows - NEIGHBOURS))
    if last is not None:
        yield alone(last)


def aligned_runs(a: np.ndarray, b: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the most equal values in the same order, at most ``band`` apart.

    The values of each array are distinct, so these are a longest increasing
    sequence of the places that common values have in ``b``.
    """
    order = np.argsort(b)
    places = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    firsts = np.flatnonzero((b[places] == a) & (np.abs(places - np.arange(len(a))) <= band))
    seconds = places[firsts]
    if (np.diff(seconds) > 0).all():
        return firsts, seconds
    ends: list[int] = []  # the smallest last place of an increasing sequence of each length
    holders: list[int] = []  # and which value that is
    before = []
    for n, place in enumerate(seconds.tolist()):
        at = bisect_left(ends, place)
        ends[at: at + 1] = [place]
        before.append(holders[at - 1] if at else -1)
        holders[at: at + 1] = [n]
    chain, n = [], holders[-1]
    while n >= 0:
        chain.append(n)
        n = before[n]
    return firsts[chain[::-1]], seconds[chain[::-1]]


def longest_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays have in common in the same order."""
    if len(a) > len(b):
        a, b = b, a
    found = np.zeros(len(b) + 1, np.int64)
    for value in a:
        found[1:] = np.maximum(found[1:], found[:-1] + (b == value))
        found = np.maximum.accumulate(found)
    return int(found[-1])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The share of words that two texts have in common in the same order, of all their words.

    Equal runs of five words are aligned first, within the band that similar
    texts can need, and then the words between them.
    """
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b), 1):
        return 0.0
    band = int((1 - SIMILARITY) / SIMILARITY * max(len(a), len(b))) + 1
    firsts, seconds = aligned_runs(labelled_runs(a), labelled_runs(b), band)
    if not len(firsts):
        return 0.0
    # Runs that go on from one another are one stretch of equal words.
    begins = np.flatnonzero(np.diff(seconds - firsts, prepend=band + 1) | (np.diff(firsts, prepend=0) > WORDS))
    ends = np.append(begins[1:], len(firsts)) - 1
    common, between, at, there = 0, [], 0, 0
    for start, last, shift in zip(firsts[begins].tolist(), firsts[ends].tolist(), (seconds - firsts)[begins].tolist()):
        start, end = max(start, at, there - shift), min(last + WORDS, len(a))
        if start < end:
            between.append((a[at:start], b[there: start + shift]))
            common, at, there = common + end - start, end, end + shift
    between.append((a[at:], b[there:]))
    most = common + sum(min(len(x), len(y)) for x, y in between)
    if most >= SIMILARITY * (len(a) + len(b) - most):
        common += sum(longest_common(x, y) for x, y in between if len(x) and len(y))
    return common / (len(a) + len(b) - common)


@F.arrow_udf(DoubleType())
def text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """``similarity`` of two columns of texts."""
    return pa.array([similarity(x, y) for x, y in zip(word_hashes(a.to_pylist()), word_hashes(b.to_pylist()))], pa.float64())


def text_key(text: Column) -> Column:
    """128 bits that name a text; null for a null or empty one, which is never a duplicate."""
    return F.when(text != "", F.unhex(F.md5(text)))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _full_texts(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key`` and ``text`` of the ``wanted`` keys, each taken from one document."""
    chosen = written(wanted.distinct().join(texts.select("text_key", "first_id"), "text_key")
                     .withColumnRenamed("text_key", "wanted_key"), "wanted")
    # Spark drops other documents by a Bloom filter before it shuffles any text.  It makes one at
    # every size of the documents with this setting, and only from a table that has a condition.
    docs.sparkSession.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    # Joining by document as well spreads the rows of a frequent text.
    return written(rows.join(chosen.where(F.length("wanted_key") > 0),
                             (F.col("text_key") == F.col("wanted_key")) & _same("doc_id", "first_id"))
                   .select("text_key", "text").dropDuplicates(["text_key"]), "texts")


def _similar(pairs: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts ``u`` and ``v`` are similar."""
    full = _full_texts(docs, texts, pairs.select(F.explode(F.array("u", "v")).alias("text_key")))
    compared = (pairs.join(full.select(F.col("text_key").alias("u"), F.col("text").alias("a")), "u")
                .join(full.select(F.col("text_key").alias("v"), F.col("text").alias("b")), "v")
                .select(*pairs.columns, text_similarity("a", "b").alias("similarity")))
    return written(compared.where(F.col("similarity") >= SIMILARITY), "links")


def _similar_length(a: str, b: str) -> Column:
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _by_sketch(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select("text_key", "length", *columns, F.inline(F.arrays_zip("keys", "next"))).withColumnRenamed("keys", "sketch")


def _neighbour_pairs(texts: DataFrame) -> DataFrame:
    """``u`` and ``v``: texts that follow one another among those with the same sketch.

    Where a group's texts are dealt to several tasks, those of different tasks
    are paired only if the group is too small to be compared again later.
    """
    ordered = (_by_sketch(texts).repartitionByRange("sketch", "next", "text_key")
               .sortWithinPartitions("sketch", "next", "text_key").select("text_key", "length", "sketch"))
    found = ordered.mapInArrow(_neighbours, "u binary, v binary, sketch long")
    found = written(found.select(F.least("u", "v").alias("u"), F.when(F.col("v").isNotNull(), F.greatest("u", "v")).alias("v"), "sketch")
                    .distinct(), "neighbours")
    ends = found.where("v is null").groupBy("sketch").agg(F.collect_set("u").alias("texts")).where(F.size("texts") <= NEIGHBOURS + 1)
    across = ends.select(F.explode("texts").alias("u"), "texts").select("u", F.explode("texts").alias("v")).where("u < v")
    return found.where("v is not null").select("u", "v").unionByName(across).distinct()


def _all_pairs(texts: DataFrame) -> DataFrame:
    """``u`` and ``v``: all texts with the same sketch."""
    rows = _by_sketch(texts).select("sketch", "text_key", "length")
    others = rows.select("sketch", F.col("text_key").alias("other"), F.col("length").alias("other_length"))
    return (rows.join(others, "sketch").where((F.col("text_key") < F.col("other")) & _similar_length("length", "other_length"))
            .select(F.col("text_key").alias("u"), F.col("other").alias("v")).distinct())


def _mixed_groups(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of every sketch that texts of several classes share and that not all were compared under."""
    labelled_texts = texts.join(labels.withColumnRenamed("vertex", "text_key"), "text_key", "left").withColumn(
        "class", F.coalesce("label", "text_key"))
    rows = _by_sketch(labelled_texts, "class")
    groups = rows.groupBy("sketch").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    mixed_groups = written(groups.where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") != F.col("high"))).select("sketch"), "mixed")
    return written(rows.join(mixed_groups, "sketch"), "groups")


@F.arrow_udf(BinaryType())
def _word_counts(texts: pa.Array) -> pa.Array:
    """How many words of a text fall in each class of words, up to 255 each."""
    found = (np.bincount((words % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS) for words in word_hashes(texts.to_pylist()))
    return pa.array([np.minimum(counts, 255).astype(np.uint8).tobytes() for counts in found], pa.binary())


def possible_pairs(counts: np.ndarray, lengths: np.ndarray, classes: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Texts with all later ones of another class that can be similar to them.

    Texts of several ``parts`` are compared with those of other parts only.
    Of ``n`` words in two texts, similar ones have at least 0.8 / 1.8 in common,
    so the counts of their words differ by at most the rest.
    """
    across = (parts != parts[0]).any()
    differing = 1 - 2 * SIMILARITY / (1 + SIMILARITY)
    counts = counts.astype(np.int16)
    for first in range(len(lengths) - 1):
        short, long = (f(lengths[first], lengths[first + 1:]) for f in (np.minimum, np.maximum))
        wanted = (classes[first + 1:] != classes[first]) & (short >= SIMILARITY * long)
        if across:
            wanted &= parts[first + 1:] != parts[first]
        others = first + 1 + np.flatnonzero(wanted)
        if len(others):
            apart = np.abs(counts[others] - counts[first]).sum(axis=1, dtype=np.int64)
            yield first, others[apart <= differing * (lengths[others] + lengths[first]) + 1e-6]


def _possible(block: pa.Table) -> pa.Table:
    block = block.combine_chunks()
    classes = block["class"].combine_chunks().dictionary_encode().indices.to_numpy()
    firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if classes.any():
        counts = np.frombuffer(b"".join(block["counts"].to_pylist()), np.uint8).reshape(-1, COUNTS)
        for first, others in possible_pairs(counts, block["length"].to_numpy().astype(np.int64), classes, block["part"].to_numpy()):
            firsts.append(np.full(len(others), first))
            seconds.append(others)
    return pa.table({"u": block["text_key"].take(pa.array(np.concatenate(firsts))),
                     "v": block["text_key"].take(pa.array(np.concatenate(seconds)))})


def _remaining_pairs(docs: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame | None:
    """``u`` and ``v``: all texts of different classes in the same group that can be similar; None if no group has several.

    Large groups are dealt into parts, and every two parts are compared by a task of their own.
    """
    sizes = rows.groupBy("sketch").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    left = written(sizes.where(F.col("low") != F.col("high")).select("sketch", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "mixed")
    if left.isEmpty():
        return None
    rows = written(rows.select("sketch", "text_key", "length", "class").join(left, "sketch"), "groups")
    counted = _full_texts(docs, texts, rows.select("text_key")).select("text_key", _word_counts("text").alias("counts"))
    part, other = F.pmod(F.xxhash64("text_key"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = rows.join(written(counted, "counts"), "text_key").select("*", part.alias("part"), other.alias("other"))
    blocks = dealt.groupBy("sketch", F.least("part", "other"), F.greatest("part", "other"))
    pairs = blocks.applyInArrow(lambda block: _possible(block), "u binary, v binary")
    return written(pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "pairs")


def _with_centres(rows: DataFrame) -> DataFrame:
    """The rows of groups, each with its group's centre: the text that agrees with most others."""
    agreeing = written(rows.groupBy("sketch", "next").count().where("count > 1"), "agreeing")
    scores = rows.join(agreeing, ["sketch", "next"]).groupBy("text_key").agg(F.sum("count").alias("score"))
    centres = rows.join(scores, "text_key").groupBy("sketch").agg(
        F.max(F.struct("score", "text_key", "length", "class")).alias("centre"))
    return written(rows.join(written(centres, "centres"), "sketch"), "groups")


def _centre_links(docs: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame | None:
    """``u`` and ``v``: classes that hold similar texts, found by comparing groups with their centres; None if there are none."""
    links = None
    while True:
        groups = _with_centres(rows).where(F.col("class") != F.col("centre.class"))
        pairs = groups.where(_similar_length("length", "centre.length")).select(
            F.col("text_key").alias("u"), F.col("centre.text_key").alias("v"), "class", F.col("centre.class").alias("other"))
        found = _similar(written(pairs.distinct(), "pairs"), docs, texts).select("class", "other").distinct()
        number = found.count()
        if number:
            new = found.select(F.col("class").alias("u"), F.col("other").alias("v"))
            links = new if links is None else links.unionByName(new)
        if number < WORTHWHILE:
            return links
        # Groups whose centre was similar to others may have more of its kind: they go on without the linked classes.
        marked = groups.join(found.withColumn("linked", F.lit(True)),
                             (groups["class"] == found["class"]) & (groups["centre.class"] == found["other"]), "left").select(
            groups["sketch"], "next", "text_key", "length", groups["class"], F.coalesce("linked", F.lit(False)).alias("linked"))
        marked = written(marked, "marked")
        rows = written(marked.where("not linked").join(marked.where("linked").select("sketch").distinct(), "sketch", "left_semi")
                       .drop("linked"), "groups")


def _joined_labels(labels: DataFrame, joined: DataFrame) -> DataFrame:
    """``labels`` after some of their classes were ``joined``; a class of one text is named by it and not in ``labels``."""
    further = joined.select(F.col("vertex").alias("label"), F.col("label").alias("joined"))
    return (labels.join(further, "label", "left").select("vertex", F.coalesce("joined", "label").alias("label"))
            .unionByName(joined.join(labels.select("vertex"), "vertex", "left_anti")))


def duplicate_labels(docs: DataFrame, texts: DataFrame, exhaustive: bool = False) -> DataFrame:
    """``vertex`` and ``label``: each text that is similar to another, and the smallest key of its class.

    ``texts`` has a row for each distinct text: ``text_key``, its sketches, and
    ``first_id``, a document that has it.
    """
    pairs = written(_all_pairs(texts) if exhaustive else _neighbour_pairs(texts), "pairs")
    labels = written(connected_labels(_similar(pairs, docs, texts).select("u", "v")), "labels")
    if exhaustive:
        return labels
    groups = _mixed_groups(texts, labels)
    links = _centre_links(docs, texts, groups)
    if links is not None:
        joined = written(connected_labels(links), "labels")
        labels = written(_joined_labels(labels, joined), "labels")
        groups = groups.join(joined.withColumnRenamed("vertex", "class"), "class", "left").withColumn(
            "class", F.coalesce("label", "class"))
    pairs = _remaining_pairs(docs, texts, groups)
    if pairs is None:
        return labels
    found = _similar(pairs, docs, texts)
    of = labels.select(F.col("vertex"), "label")
    for end in ("u", "v"):
        found = found.join(of.withColumnsRenamed({"vertex": end, "label": f"{end}_label"}), end, "left").withColumn(
            end, F.coalesce(f"{end}_label", end)).drop(f"{end}_label")
    return _joined_labels(labels, written(connected_labels(found.select("u", "v")), "labels"))


def duplicate_classes(docs: DataFrame, exhaustive: bool = False) -> tuple[DataFrame, DataFrame]:
    """Documents with their text's key, and for each key its class.

    The first has ``doc_id`` and ``text_key``; the second ``text_key``,
    ``class_id`` (the smallest document id of the class) and ``class_key`` (the
    text that this document has).
    """
    bound_batches(docs.sparkSession)
    _made = F.arrow_udf(lambda texts: _sketch(texts), _SKETCH)
    sketched = written(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _made("text").alias("made"))
                       .select("doc_id", "text_key", "made.*"), "sketches")
    known = sketched.where("text_key is not null")
    texts = written(known.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("length").alias("length"),
                                                  F.first("keys").alias("keys"), F.first("next").alias("next")), "texts")
    labels = duplicate_labels(docs, texts, exhaustive)
    named = texts.select("text_key", "first_id")
    linked = written(named.join(labels.withColumnRenamed("vertex", "text_key"), "text_key"), "labels")
    first = linked.groupBy("label").agg(F.min(F.struct("first_id", "text_key")).alias("first"))
    classes = linked.join(first, "label").select(
        "text_key", F.col("first.first_id").alias("class_id"), F.col("first.text_key").alias("class_key"))
    alone = named.join(linked.select("text_key"), "text_key", "left_anti").select(
        "text_key", F.col("first_id").alias("class_id"), F.col("text_key").alias("class_key"))
    return sketched.select("doc_id", "text_key"), written(classes.unionByName(alone), "classes")


def near_duplicate_table(docs: DataFrame, exhaustive: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row; near-duplicates have the same ``class_id``.

    A class is named by its smallest document id.  A document without
    near-duplicates, or with a null or empty text, is a class of its own.
    Punctuation and case do not count as differences between texts, and a text
    without words is a duplicate of equal texts only.
    """
    members, classes = duplicate_classes(docs, exhaustive)
    return members.join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id.

    Documents with a null or empty text all stay.
    """
    _, classes = duplicate_classes(docs)
    chosen = classes.where(F.col("text_key") == F.col("class_key")).select("class_key", "class_id")
    rows = docs.select(F.struct(*docs.columns).alias("__row"), "doc_id", text_key(F.col("text")).alias("text_key"))
    kept = (rows.where("text_key is not null")
            .join(chosen, (F.col("text_key") == F.col("class_key")) & _same("doc_id", "class_id"))
            .dropDuplicates(["text_key"]))
    return kept.select("__row.*").unionByName(rows.where("text_key is null").select("__row.*"))
