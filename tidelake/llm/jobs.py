"""The text operators as jobs over Parquet tables in one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm import (
    decontamination,
    grading,
    html_text,
    language_model,
    near_duplicates,
    packing,
    quality_rules,
    secrets,
    sharding,
    url_filter,
)
from tidelake.session import checkpoint_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    slot_maps = f"{checkpoint_root(spark)}/llm-slot-map-{uuid.uuid4().hex}"
    return sharding.shard_table(_table(spark, root, "documents"), 8, slot_maps)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(_table(spark, root, "pages"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_table(_table(spark, root, "documents"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, root, "pages"), url_filter.starter_labels(spark))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and where."""
    return decontamination.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document."""
    return secrets.secret_report(_table(spark, root, "documents"))


def grade_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade, and whether it is likely to reach the best one."""
    docs = _table(spark, root, "documents")
    model = grading.train_grades(docs, grading.ratings_from_labels(_table(spark, root, "labels")))
    return grading.grade_documents(docs, model, wanted=2)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of every document, and whether it is kept."""
    return quality_rules.quality_table(_table(spark, root, "documents"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document by a language model of six in seven of them."""
    return language_model.score_held_out(_table(spark, root, "documents"))
