"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and passes on those it
keeps, with the columns of ``documents``; the last places them in sequences.
Between stages the documents are written to the shared checkpoint folder and
read again, so a lost executor never costs more than part of one stage.

Documents with a null or empty text have too few words and go with the quality
rules.  Of rows that are equal one stays.  Null ids, languages and sources are
values like others.  No stage changes a document that it keeps, but for the
secrets that are masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm import decontamination, jobs, near_duplicates, packing, quality_rules, secrets
from tidelake.llm.staging import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality measures are usual for their language and source."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact_secrets(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)
