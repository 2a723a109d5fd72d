"""Reading the text tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars: one row per document."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """item_id, text: the evaluation questions that training text must not contain."""
    return spark.read.parquet(f"{base_dir}/benchmark.parquet")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, quality, toxic: judgements for a part of the documents."""
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """vec_id, embedding, label: one row per vector."""
    return spark.read.parquet(f"{base_dir}/embeddings.parquet")


def conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """conv_id, turn, role, text: one row per turn."""
    return spark.read.parquet(f"{base_dir}/conversations.parquet")
