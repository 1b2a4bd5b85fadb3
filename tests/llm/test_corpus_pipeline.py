"""The corpus pipeline on a small table whose documents should each leave it at one known stage."""

import random

import pytest

import corpus_pipeline

ITEM = "which of the seven made up rivers in this question flows north of the old stone bridge at dawn"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int = 150) -> list[str]:
    return [f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = {n: " ".join(prose(rng)) for n in range(1, 31)}
    near = texts[3].split()
    near[40] = near[90] = "changed"
    # A made-up password, an exact and a near copy, and a document that quotes the benchmark.
    texts |= {40: texts[2], 41: " ".join(near), 42: " ".join([*prose(rng), ITEM, *prose(rng)]),
              43: " ".join([*prose(rng), "password = hunter2hunter2", *prose(rng)]), 44: None, 45: "", 46: "too short", 47: " \n" * 90}
    rows = [(n, t, None if n % 7 == 0 else "en", None if n % 5 == 0 else "made", len(t) if t else None) for n, t in texts.items()]
    rows += [(None, " ".join(prose(rng)), "en", "made", 5), rows[5], rows[5]]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before, gone = docs.columns, docs.collect(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, root), "test")
        after = docs.collect()
        assert docs.columns == columns
        if name == "secret scans":
            masked = {r["doc_id"] for r in set(after) - set(before)}
            assert masked == {43} and not any("hunter2" in r["text"] for r in after) and len(after) == len(before)
        else:
            assert set(after) <= set(before)
        ids = [r["doc_id"] for r in before]
        for r in after:
            ids.remove(r["doc_id"])
        gone.append(sorted(ids))
        before = after
    assert set(gone[0]) == {44, 45, 46, 47} and gone[1:] == [[6, 6, 40, 41], [42], []]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in before} and None in {r["doc_id"] for r in packed}


def test_an_empty_table_stays_empty(spark, root, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
