"""Every text operator on tables with nulls, empty and very long texts, repeated rows and clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

from tidelake.llm import (
    decontamination,
    grading,
    html_text,
    jobs,
    near_duplicates,
    packing,
    quality_rules,
    secrets,
    sharding,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "one two three four five six seven eight nine ten, " * 8_000
ROWS = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, LONG, "en", None),
        (None, "a text without an id", "en", "a"), (5, "the same row", "en", "a"), (5, "the same row", "en", "a"),
        (5, "the same id again", None, "a"), (6, "!!! ***", "xx", "b"), (7, "x" * 300_000, "en", "a")]
# Names that the operators use themselves, on columns that they must leave alone.
CLASHING = ("kept", "secrets", "text_key", "first_id", "class_id", "length", "shard", "virtual_slot", "size", "n_words",
            "base_failed", "overlaps", "label", "n", "made", "symbol_share", "wanted_key", "class_key")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*r, len(r[1]) if r[1] is not None else None) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "a question of the benchmark that nobody has ever copied into a document"),
                                  (2, None), (3, ""), (None, "too short")], "item_id long, text string")


def tokenizer():
    return jobs.tokenizer_file("word_bpe_49k.json")


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_one_result_row_for_each_row(odd, none, tmp_path):
    model = grading.train_grades(odd, odd.select("doc_id", (F.coalesce("doc_id", F.lit(0)) % 3).alias("grade")))
    all_ids = sorted((r[0] for r in ROWS), key=str)
    assert ids(sharding.shard_table(odd, 3, str(tmp_path / "map"))) == all_ids
    assert ids(near_duplicates.near_duplicate_table(odd)) == all_ids
    assert ids(secrets.secret_report(odd)) == all_ids
    assert ids(quality_rules.quality_table(odd)) == all_ids
    assert ids(grading.grade_documents(odd, model, 2)) == all_ids
    assert ids(packing.pack_documents(odd, tokenizer()).where("piece = 0")) == all_ids
    for empty in (sharding.shard_table(none, 3, str(tmp_path / "other")), near_duplicates.near_duplicate_table(none),
                  secrets.secret_report(none), quality_rules.quality_table(none),
                  grading.grade_documents(none, grading.train_grades(none, none.select("doc_id", F.lit(1).alias("grade"))), 2),
                  packing.pack_documents(none, tokenizer())):
        assert empty.count() == 0


def test_filters_return_the_rows_as_they_were(odd, none, items):
    whole = {tuple(r) for r in odd.collect()}
    good = quality_rules.keep_good(odd)
    assert good.columns == odd.columns and {tuple(r) for r in good.collect()} <= whole
    single = near_duplicates.drop_near_duplicates(odd)
    assert single.columns == odd.columns and {tuple(r) for r in single.collect()} == whole
    assert single.count() == len(ROWS) - 1  # of the repeated row one is left
    clean = decontamination.drop_contaminated(odd, items)
    assert clean.columns == odd.columns and clean.count() == len(ROWS)
    redacted = secrets.redact_secrets(odd)
    # Without secrets but for the run of one letter, which is no hexadecimal digit.
    assert {tuple(r) for r in redacted.collect()} == whole
    for step in (quality_rules.keep_good, near_duplicates.drop_near_duplicates, secrets.redact_secrets,
                 lambda docs: decontamination.drop_contaminated(docs, items)):
        assert step(none).count() == 0 and step(none).columns == none.columns
    assert decontamination.contaminated_documents(odd, items.where("false")).count() == 0


def test_pages_without_content(spark):
    pages = spark.createDataFrame(
        [(1, None, None), (2, "", ""), (3, "no scheme/en/", "<"), (3, "no scheme/en/", "<"), (None, "http://", "<p>a</p>"),
         (4, "http://a.example.com/en/" + "x" * 100_000, "<div>" * 20_000 + "deep")],
        "page_id long, url string, html string").withColumn("text", F.lit("own")).withColumn("host", F.lit("own"))
    texts = html_text.extract_pages(pages).collect()
    assert sorted(r["n_chars"] for r in texts) == [0, 0, 1, 1, 1, 4]
    judged = url_filter.judge_urls(pages, url_filter.starter_labels(spark)).collect()
    assert len(judged) == 6 and {r["verdict"] for r in judged if r["page_id"] in (1, 2, 3)} == {"allow"}
    assert html_text.extract_pages(pages.where("false")).count() == 0


def test_tokenizers_are_named_by_the_environment():
    assert jobs.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
