"""Runs of repeated words against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidelake.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(24, 3 * q):
                found.setdefault((start, at + q - start), q)
            at += at == start
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts(rng: random.Random, n: int) -> list[str]:
    texts = []
    for _ in range(n):
        text = [str(rng.randrange(rng.choice((1, 2, 3, 50)))) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + text[at: at + rng.randrange(1, 20)] * rng.randrange(2, 9) + text[at + 5:]
        texts.append(rng.choice((" ", "\n", " \t")).join(text))
    return texts


def test_common_stretches_are_measured_right():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (8, 1), (200, 1), (200, 2), (300, 20)):
        values = np.append(rng.integers(0, kinds, size), 99)
        common = periodic_runs.CommonStretches(values)
        i, j = np.triu_indices(size + 1, 1)
        plain = [next(n for n in range(size + 2) if b + n > size or values[a + n] != values[b + n]) for a, b in zip(i, j)]
        assert common.lengths(i, j).tolist() == plain


def test_runs_equal_those_of_a_plain_search(spark):
    texts = made_up_texts(random.Random(2), 1500) + [None, "", " \n", "x " * 50_000, "a b c " * 20_000 + "end", " é " * 30]
    rows = [(n if n else None, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string").withColumn("runs", F.lit("own"))
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert periodic_runs.run_report(docs).count() == len(texts) + 1 and periodic_runs.run_report(docs.where("false")).count() == 0
    for doc_id, text in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        # The two long texts are too slow to search plainly.
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words) - ("end" in words), len(set(words) - {"end"}))]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in found[doc_id]["runs"]] == runs and found[doc_id]["collapsed"] == collapsed
        row = report[doc_id]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
