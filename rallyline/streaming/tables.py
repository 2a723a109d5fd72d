"""Merge-on-read tables fed by micro-batches.

Each micro-batch writes its rows into the partition ``batch_id=<n>`` of a
Parquet table with dynamic partition overwrite, so replaying a batch after a
failure replaces exactly what that batch wrote before, and nothing else.
Readers take, per key, the row of the greatest batch. Together with the
stream's checkpoint this gives exactly-once results without a transactional
table format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyline.operators.latest import latest_per_key

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the rows of one micro-batch."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 before: int | None = None, upto: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only batches ``< before`` or ``<= upto``); None if nothing was written."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
        df = reader.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    if upto is not None:
        df = df.where(F.col(BATCH) <= upto)
    return df


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType | None = None,
                before: int | None = None, upto: int | None = None) -> DataFrame | None:
    """The current table: per key, the row of the greatest batch."""
    df = read_batches(spark, path, schema, before, upto)
    if df is None:
        return None
    return latest_per_key(df, keys, [BATCH]).drop(BATCH)


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now and wait; progress is kept in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path`` (a folder or a glob pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(base_dir: str, name: str) -> str:
    """A pattern matching a stored table, whether it is one Parquet file or a folder of them."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"
