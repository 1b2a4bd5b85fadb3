"""Embedding whitening: vectors along the main components of a table, each with unit variance.

Spark sums up the table in two passes, first the means and then the products of
centred entries, so only one covariance matrix of fixed size reaches the driver.
Its largest eigenvalues are found by contour integration (the FEAST method): a
sum of solutions of complex shifted systems along a circle around an interval
projects onto the eigenvectors of that interval, and a Rayleigh-Ritz step
separates them.  The signs of a factorization's pivots count the eigenvalues above any number.
These counts choose the interval, and prove that none in it was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.staging import bound_batches

#: Points of the quadrature on the upper half of the circle.
POINTS = 8
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with these ``sums`` for each dimension; a column of ``directions`` for each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: as many as its factorization has positive pivots."""
    rest, positive = matrix - bound * np.eye(len(matrix)), 0
    smallest = np.finfo(float).eps * max(np.abs(matrix).max(initial=0), np.finfo(float).tiny)
    for at in range(len(rest)):
        pivot = rest[at, at] if abs(rest[at, at]) > smallest else -smallest
        positive += pivot > 0
        below = rest[at + 1:, at]
        rest[at + 1:, at + 1:] -= np.outer(below, below / pivot)
    return positive


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix from ``low`` to ``high``, largest first, and their unit eigenvectors."""
    beyond = eigenvalues_above(matrix, high)
    count = eigenvalues_above(matrix, low) - beyond
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))
    while eigenvalues_above(matrix, (low + high) / 2) == beyond:  # the upper half is empty
        high = (low + high) / 2
    size = min(len(matrix), 2 * count + 8)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    shifted = [np.linalg.inv((centre + radius * turn) * np.eye(len(matrix)) - matrix) for turn in turns]
    projector = sum(weight * radius * (turn * solved).real for weight, turn, solved in zip(weights, turns, shifted)) / 2
    space = np.random.default_rng(1).standard_normal((len(matrix), size))
    scale, best = np.abs(matrix).max(), np.inf
    for _ in range(rounds):
        basis = np.linalg.qr(projector @ space)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ rotation
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0) / scale
        if len(inside) == count and (error < 1e-15 or best <= error < 1e-12):  # no longer falling
            return values[inside], space[:, inside]
        best = error
    raise ArithmeticError(f"{count} eigenvalues lie in the interval, but they did not converge")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix, or all that are not zero, and their eigenvectors."""
    top = float(np.abs(matrix).sum(axis=0).max(initial=0)) * 1.01
    low, high = LEAST_SHARE * top, top
    if top == 0:
        return np.empty(0), np.empty((len(matrix), 0))
    if eigenvalues_above(matrix, low) > wanted:
        # Halve the range until the bound has exactly the wanted ones above it, or some equal ones more.
        while high - low > 1e-9 * top:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if above >= wanted else (low, middle)
            if above == wanted:
                break
    # Each interval spans a factor of four, so that small eigenvalues are told apart as well as large ones.
    found = []
    while top > low:
        found.append(eigenpairs_between(matrix, max(low, top / 4), top)[1])
        top /= 4
    basis = np.linalg.qr(np.hstack(found))[0]
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ rotation)[:, ::-1][:, :wanted]


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``of_rows`` gives for a batch of them: a matrix of fixed size."""
    schema = "line int, numbers array<double>"

    def added(tables: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for lines, numbers in tables:
            for line, row in zip(lines.tolist(), numbers):
                total[line] = total[line] + row if line in total else row
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))],
                                             ["line", "numbers"])

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (np.atleast_2d(of_rows(_matrix(b.column(0)))) for b in batches if b.num_rows)
        return added((np.arange(len(m)), m) for m in made)

    def of_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added((b.column(0).to_numpy(), _matrix(b.column(1))) for b in batches if b.num_rows)

    # Each line of the matrix is added up in one task, whatever the number of vectors.
    lines = vectors.mapInArrow(of_task, schema).repartition("line").mapInArrow(of_all, schema).collect()
    return np.array([row["numbers"] for row in sorted(lines, key=lambda row: row["line"])])


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit a whitening to all usable vectors in the column ``vector``; None if there are none.

    Vectors must have as many entries as the most frequent length, others are left out.
    """
    bound_batches(vectors.sparkSession)
    lengths = vectors.where(usable(F.col("vector"))).groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    if common is None:
        return None
    n, rows = common["count"], fitted_rows(vectors, common["length"]).select("vector")
    sums = _summed(rows, lambda x: x.sum(axis=0))[0]
    mean = sums / n
    covariance = _summed(rows, lambda x: (x - mean).T @ (x - mean)) / n
    values, found = largest_eigenpairs((covariance + covariance.T) / 2, components)
    directions = found / np.sqrt(values)
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, directions, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def fitted_rows(vectors: DataFrame, length: int) -> DataFrame:
    """The usable vectors of this length."""
    return vectors.where(usable(F.col("vector")) & (F.size("vector") == length))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``vector`` and its ``whitened`` coordinates for each usable vector of the model's length."""
    mean, directions = model.sums / model.n, model.directions

    def projected(column: pa.Array) -> pa.Array:
        found = (_matrix(column) - mean) @ directions if len(column) else np.empty((0, directions.shape[1]))
        offsets = np.arange(len(found) + 1, dtype=np.int32) * directions.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    _project = F.arrow_udf(lambda column: projected(column), "array<double>")
    return fitted_rows(vectors, len(model.sums)).select("vec_id", "vector", _project("vector").alias("whitened"))


def whitening_report(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each usable vector of integers and each component, numbered from 1 by falling variance.

    ``deviation`` is the exact sum of squares of n * entry - sum over the
    dimensions, null if it is too large for a long.  ``explained`` is the
    component's share of the variance and ``identity_error`` the largest
    difference between the covariance of all whitened vectors and the identity.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, repeated ones are not.  Components without variance are left out too,
    so a table of equal vectors has no rows.
    """
    model = fit_whitening(vectors, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    exact = "decimal(19,0)"
    sums = F.array(*[F.lit(int(s)).cast(exact) for s in model.sums])
    distances = F.zip_with("vector", sums, lambda x, s: ((F.lit(model.n) * x).cast(exact) - s).cast(exact))
    squares = F.transform(distances, lambda d: d * d)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (whiten(vectors, model)
            .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
