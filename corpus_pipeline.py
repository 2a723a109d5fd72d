"""From raw documents to token files: the steps that make a training corpus, in order.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. Its result is
stored as Parquet and read again as the next stage's ``docs``, so a lost
executor or a restart repeats one stage at most. All stages but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallyline.llm import decontamination, inputs, mixing, quality_rules, simhash, token_files
from rallyline.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    return decontamination.drop_leaks(docs, inputs.benchmark(spark, base_dir))


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as the source weights take them, repeated where a source runs for a second epoch."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix as token files; a row for each document in them."""
    return token_files.store_tokens(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", different_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``base_dir`` and return the result of the last."""
    docs = inputs.documents(spark, base_dir)
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
