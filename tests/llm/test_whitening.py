"""Whitening against numpy's own eigenvalues and exact integers."""

import numpy as np
import pytest

from tidelake.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.arange(40, 0, -1), np.r_[5, 5, 5, np.ones(37)], np.r_[1e9, 1e3, 1, np.zeros(20)], np.ones(12), [3.0], np.zeros(4),
    1 + 1e-7 * np.arange(30)])
def test_eigenpairs_are_those_of_the_matrix(spectrum):
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
    matrix = turned @ np.diag(np.asarray(spectrum, float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    expected = [e for e in sorted(spectrum, reverse=True)[:8] if e > 1e-11 * max(spectrum)]
    values, vectors = whitening.largest_eigenpairs(matrix, 8)
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max([1, *spectrum]))
    for bound in (0.5, 2.5, 4.999):
        assert whitening.eigenvalues_above(matrix, bound) == sum(e > bound for e in spectrum)


def test_whitened_vectors_match_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((500, 10)) * np.arange(1, 11) * 50 + 100_000).astype(int).tolist()
    rows = [(n, x) for n, x in enumerate(made)] + [(None, made[0]), (3, made[3]), (900, None), (901, []), (902, [1, None]), (903, [7])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = whitening.whitening_report(vectors, 4).collect()
    x = np.array([*made, made[0], made[3]])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and {r["n"] for r in found} == {n}
    deviations = {tuple(v): sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in made}
    for r in found:
        if r["vec_id"] is None:
            continue
        vector, at = made[r["vec_id"]], -r["component"]
        assert r["deviation"] == deviations[tuple(vector)]
        expected = (vector - sums / n) @ columns[:, at] / np.sqrt(values[at])
        assert abs(r["whitened"]) == pytest.approx(abs(expected), abs=1e-8)
        assert r["explained"] == pytest.approx(values[at] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
    assert whitening.whitening_report(vectors.where("vec_id = 900")).count() == 0
    assert whitening.whitening_report(vectors.where("false")).count() == 0
    assert whitening.whitening_report(vectors.where("vec_id = 3")).count() == 0  # equal vectors do not vary


def test_vectors_with_odd_numbers_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, float("nan")]), (3, [float("inf"), 1.0]), (4, [2.0, 1.0]), (5, [None, 1.0]), (6, [0.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    model = whitening.fit_whitening(vectors)
    assert model.n == 3 and sorted(r["vec_id"] for r in whitening.whiten(vectors, model).collect()) == [1, 4, 6]
