"""Runs of words that repeat with a period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, long
enough to hold the period several times, that no word beside it continues.

How far two places of a text go on alike is what the search asks all the time.
Suffixes are sorted only at places that a difference cover samples: of every
seven places three, such that any two places reach sampled ones after the same
few steps.  An answer compares those few words, then takes the smallest value
between two sorted suffixes from a sparse table, then compares less than seven
words more.

A run with period q holds a whole stretch between two multiples of q, so for
each q only the multiples of q are tried: n/1 + n/2 + n/3 + ... places in all.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tidelake.llm.staging import bound_batches

#: A run has at least so many words, and holds its period so many times.
LEAST_WORDS = 24
LEAST_REPEATS = 3

#: Every difference modulo 7 is one between two of these.
COVER = 7
_SAMPLED = np.array([0, 1, 3])
_SLOT = np.array([0, 1, -1, 2, -1, -1, -1])
#: Steps from places with these remainders to where both are sampled.
_STEPS = np.array([[next(d for d in range(COVER) if _SLOT[(i + d) % COVER] >= 0 and _SLOT[(j + d) % COVER] >= 0)
                    for j in range(COVER)] for i in range(COVER)])
#: Places tried at once, which bounds the memory.
TRIED = 1 << 21

_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
_FOUND = StructType().add("runs", ArrayType(_RUN)).add("collapsed", StringType())


class CommonStretches:
    """How far any two places of a sequence go on alike.

    No value may occur both at the end of the sequence and anywhere else, so
    the answers stay inside it.
    """

    def __init__(self, values: np.ndarray):
        self.values = np.concatenate((values, np.full(2 * COVER, values.max(initial=0) + 1)))
        places = (np.arange(0, len(values), COVER)[:, None] + _SAMPLED).ravel()
        # Blocks of seven words get numbers, then two, four, eight ... blocks in a row.
        numbers = np.zeros(len(places), np.int64)
        for step in range(COVER):
            numbers = self._numbered(numbers, self.values[places + step])
        levels, ahead = [numbers], len(_SAMPLED)
        while numbers.max(initial=0) + 1 < len(numbers) and ahead < len(numbers):
            following = np.zeros(len(numbers), np.int64)
            following[:-ahead] = numbers[ahead:] + 1
            numbers = self._numbered(numbers, following)
            levels.append(numbers)
            ahead *= 2
        order = np.argsort(numbers, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # Blocks that each sorted suffix has in common with the next one.
        first, second = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(first), np.int64)
        for n, level in reversed(list(enumerate(levels))):
            step = len(_SAMPLED) << n
            inside = np.maximum(first, second) < len(level)
            same = np.flatnonzero(inside)
            same = same[level[first[same]] == level[second[same]]]
            shared[same] += 1 << n
            first[same] += step
            second[same] += step
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            width, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))

    @staticmethod
    def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal values from each ``i`` and ``j`` on, at most ``most``, which is at most seven."""
        equal, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(COVER):
            open_ = open_[most[open_] > step]
            open_ = open_[self.values[i[open_] + step] == self.values[j[open_] + step]]
            equal[open_] += 1
        return equal

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal values from each place in ``i`` and the later one in ``j`` on."""
        steps = _STEPS[i % COVER, j % COVER]
        found = self._compared(i, j, steps)
        on = np.flatnonzero(found == steps)
        at, there = i[on] + steps[on], j[on] + steps[on]
        inside = there < len(self.values) - 2 * COVER
        on, at, there = on[inside], at[inside], there[inside]
        a, b = (self.rank[len(_SAMPLED) * (x // COVER) + _SLOT[x % COVER]] for x in (at, there))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.empty(len(on), np.int64)
        for n in np.unique(level):
            of = level == n
            blocks[of] = np.minimum(self.least[n][low[of]], self.least[n][high[of] - (1 << n)])
        at, there = at + COVER * blocks, there + COVER * blocks
        found[on] += COVER * blocks + self._compared(at, there, np.full(len(on), COVER))
        return found


def find_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of several texts in one array: rows of text, start in the array, length and period.

    Text n has the values from ``starts[n]`` on.  After each text comes a value that occurs nowhere else.
    """
    common = None
    texts = np.repeat(np.arange(len(starts)), lengths // LEAST_REPEATS * (lengths >= LEAST_WORDS))
    periods = np.arange(len(texts)) - np.searchsorted(texts, texts) + 1
    tried = lengths[texts] // periods - 1
    groups = np.cumsum(tried) // TRIED
    found = [np.empty((0, 4), np.int64)]
    for group in np.unique(groups):
        row = np.repeat(np.flatnonzero(groups == group), tried[groups == group])
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        i = starts[texts[row]] + nth * periods[row]
        equal = values[i] == values[i + periods[row]]
        row, nth, i = row[equal], nth[equal], i[equal]
        q = periods[row]
        more = values[i + np.minimum(1, q - 1)] == values[i + q + np.minimum(1, q - 1)]
        row, nth, i, q = row[more], nth[more], i[more], q[more]
        if not len(row):
            continue
        common = common or CommonStretches(values)
        after = common.lengths(i, i + q)
        whole = after >= q
        row, nth, i, q, after = row[whole], nth[whole], i[whole], q[whole], after[whole]
        # Of several multiples in one run the first is enough; the run begins less than a period before it.
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (nth[1:] != nth[:-1] + 1)
        row, i, q, after = row[first], i[first], q[first], after[first]
        before, most = np.zeros(len(i), np.int64), np.minimum(q - 1, i - starts[texts[row]])
        while (open_ := np.flatnonzero(before < most)).size:
            half = (before[open_] + most[open_] + 1) // 2
            reached = common.lengths(i[open_] - half, i[open_] - half + q[open_]) >= half
            before[open_[reached]] = half[reached]
            most[open_[~reached]] = half[~reached] - 1
        found.append(np.stack((texts[row], i - before, before + q + after, q), axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 2] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 3])]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1]))]
    # A run is found with multiples of its period too.
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, 1:3] == runs[:-1, 1:3]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def _described(texts: pa.Array) -> pa.Array:
    split = [(t or "").encode("utf-8", "replace").split() for t in texts.to_pylist()]
    lengths = np.array([len(words) for words in split], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    values = np.empty(lengths.sum() + len(split), np.int64)
    inside = np.ones(len(values), bool)
    inside[starts + lengths] = False
    values[inside] = words.indices.to_numpy()
    values[~inside] = len(words.dictionary) + np.arange(len(split))
    runs = find_runs(values, starts, lengths)
    # A word is dropped if a run holds it after the first period.
    change = np.zeros(len(values) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    with_runs = set(runs[:, 0].tolist())
    collapsed = [b" ".join(compress(words, kept[start: start + len(words)].tolist()) if n in with_runs else words).decode()
                 for n, (words, start) in enumerate(zip(split, starts.tolist()))]
    offsets = np.searchsorted(runs[:, 0], np.arange(len(split) + 1)).astype(np.int32)
    columns = [pa.array(runs[:, 1] - starts[runs[:, 0]]), pa.array(runs[:, 2]), pa.array(runs[:, 3])]
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    Words are separated by ASCII white space.  ``runs`` lists ``start`` (the
    first word's number, from 0), ``length`` and ``period`` by start, then period.
    ``collapsed`` is the text with each run cut to its first period, its words
    joined by one space.  A null or empty text has no runs and collapses to ''.
    Rows are judged one by one: repeated ones and null ids stay as they are.
    """
    bound_batches(docs.sparkSession)
    _describe = F.arrow_udf(lambda texts: _described(texts), _FOUND)
    return docs.select("doc_id", _describe("text").alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row how many runs it has, the one that repeats most often, and digests of all.

    ``exponent_milli`` is how often the period fits, in thousandths.  Of equal
    ones the first run counts, then the one with the smallest period.
    """
    def compare(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left > right, -1).when(left < right, 1).otherwise(0)

    # Sorting is stable, so runs that repeat equally often stay in order.
    found = periodic_runs(docs).withColumn("best", F.get(F.array_sort("runs", compare), F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
