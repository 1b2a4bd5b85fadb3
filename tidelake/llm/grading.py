"""Grading texts by ordinal regression.

Ratings are ordered grades 0, 1, 2, ...  One weight per hashed feature gives a
text its score, and ordered thresholds cut the scores into grades: the chance
of a grade up to k is ``logistic(threshold[k] - score)``.  All grades share the
weights, so rare grades learn from the others.  The model gives the expected
grade and the chance of reaching a wanted one, by which texts are selected.

Features are the words that a text has and the shares of its pairs of adjacent
bytes.  Words carry meaning; byte pairs carry capitals, symbols and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructType

from tidelake.llm.staging import bound_batches
from tidelake.llm.words import word_hashes

#: Bits of a word's hash that choose its weight.
WORD_BITS = 18
WEIGHTS = (1 << WORD_BITS) + (1 << 16)
#: The model is fitted on at most so many rated texts, chosen by a hash of their id.
MOST_RATED = 8000
#: The least share of rated texts that have a feature with a weight.
RAREST = 0.01

_FEATURES = StructType().add("features", ArrayType(IntegerType())).add("values", ArrayType(FloatType()))


def _features(text: str | None, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's features among the weights, and their values."""
    own = np.unique(words >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data[:-1].astype(np.int32) * 256 + data[1:]) if len(data) > 1 else np.empty(0, np.int64)
    pairs = np.flatnonzero(counts)
    # Even a short text gives no word more than a seventh of the whole.
    values = np.concatenate((np.full(len(own), 1 / np.sqrt(len(own) + 50)), np.sqrt(counts[pairs] / max(1, len(data) - 1))))
    return np.concatenate((own, pairs.astype(np.int32) + (1 << WORD_BITS))), values


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class GradeModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str | None, words: np.ndarray) -> float:
        places, values = _features(text, words)
        return float(self.weights[places] @ values)

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of reaching grade 1, 2, ..."""
        return 1 - _logistic(self.thresholds - np.asarray(scores)[:, None])


def fit_grades(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray,
               steps: int = 200, rate: float = 0.05, decay: float = 0.01) -> GradeModel:
    """Penalized maximum likelihood by Adam.

    ``rows``, ``features`` and ``values`` are the entries of a sparse matrix.
    Features of fewer than one text in ``1 / RAREST`` say more about these
    texts than about others and get no weight.
    """
    common = np.bincount(features, minlength=WEIGHTS)[features] >= RAREST * len(grades)
    rows, features, values = rows[common], features[common], values[common]
    n, levels = len(grades), max(2, int(grades.max(initial=1)) + 1)
    used, columns = np.unique(features, return_inverse=True)
    # Frequent features would outweigh telling ones; scaling evens them out.
    scale = 1 / np.sqrt(np.bincount(columns, values, len(used)) / max(1, n) + 1e-5)
    values = values * scale[columns]
    # The first threshold and the logarithms of the gaps between them, so that they stay in order.
    parameters = np.concatenate((np.zeros(len(used)), [-1.0], np.zeros(levels - 2)))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)

    def thresholds(p: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate((p[len(used): len(used) + 1], np.exp(p[len(used) + 1:]))))

    for step in range(1, steps + 1):
        cuts = np.concatenate(([-np.inf], thresholds(parameters), [np.inf]))
        scores = np.bincount(rows, values * parameters[columns], n)
        above, below = _logistic(cuts[grades + 1] - scores), _logistic(cuts[grades] - scores)
        chance = np.maximum(above - below, 1e-9)
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades + 1, -above * (1 - above) / chance)
        np.add.at(by_cut, grades, below * (1 - below) / chance)
        later = np.cumsum(by_cut[1:levels][::-1])[::-1]  # a gap moves all thresholds after it
        gaps = np.concatenate(([1.0], np.exp(parameters[len(used) + 1:])))
        slope = np.concatenate((np.bincount(columns, values * (1 - above - below)[rows], len(used)), later * gaps)) / max(1, n)
        slope[: len(used)] += decay * parameters[: len(used)]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        parameters = parameters - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(WEIGHTS, np.float32)
    weights[used] = parameters[: len(used)] * scale
    return GradeModel(weights, thresholds(parameters))


def train_grades(docs: DataFrame, ratings: DataFrame, most: int = MOST_RATED) -> GradeModel:
    """Fit the model to ``doc_id`` and ``grade`` in ``ratings``.

    At most ``most`` ratings are used, which bounds what the driver holds.
    Rows with a null id or grade are left out, and of several ratings of a
    document the highest counts.  Without any rating all texts score alike.
    """
    bound_batches(docs.sparkSession)

    def count(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        found = [_features(text, words) for text, words in zip(texts, word_hashes(texts))]
        return pa.array([{"features": places, "values": values} for places, values in found],
                        pa.struct([("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]))

    _count = F.arrow_udf(lambda texts: count(texts), _FEATURES)
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id")
              .agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # ``most`` rows of two numbers are always small enough to broadcast.
    rated = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("grade", _count("text").alias("made")).select("grade", "made.*").limit(most).toArrow())
    if not rated.num_rows:
        return GradeModel(np.zeros(WEIGHTS, np.float32), np.zeros(1))
    lists = rated["features"].combine_chunks()
    return fit_grades(np.repeat(np.arange(rated.num_rows), np.diff(lists.offsets.to_numpy())),
                      lists.flatten().to_numpy(), rated["values"].combine_chunks().flatten().to_numpy(),
                      rated["grade"].to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.6) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` of every document.

    ``tail_probability`` is the chance of grade ``wanted`` or a better one;
    a document is kept from ``least``.  A null or empty text has no features
    and scores 0.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        scores = np.array([shared.value.score(t, words) for t, words in zip(texts, word_hashes(texts))])
        reached = shared.value.chances(scores)
        tail = reached[:, min(wanted, reached.shape[1]) - 1]
        return pa.StructArray.from_arrays([pa.array(reached.sum(axis=1)), pa.array(tail)], ["expected", "tail"])

    _grade = F.arrow_udf(lambda texts: grade(texts), StructType().add("expected", DoubleType()).add("tail", DoubleType()))
    return docs.select("doc_id", _grade("text").alias("made")).select(
        "doc_id", F.col("made.expected").alias("expected_grade"), F.col("made.tail").alias("tail_probability"),
        (F.col("made.tail") >= least).alias("kept"))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2 from two checks: one point for good quality, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
