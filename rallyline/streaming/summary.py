"""A daily per-category summary of landed match documents, kept current as documents stream in.

The stream's state holds the latest document of every match id. Each
micro-batch then updates only the summary groups it touches: the groups of
the changed ids' new documents and of their previous documents. Those groups
are recounted from the stored per-id rows of their members and written as
one batch; a group left empty is written with a zero count and dropped by
readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.functions.text import duration_minutes, iso_date
from rallyline.session import new_run_dir
from rallyline.operators.latest import latest_per_key
from rallyline.streaming.tables import (
    BATCH,
    read_batches,
    read_latest,
    run_available,
    stream_source,
    table_glob,
    write_batch,
)

GROUP = ["category", "played_at"]


def latest_per_match(match_docs: DataFrame) -> DataFrame:
    """Per id, category, play date and duration of its latest document."""
    values = match_docs.select(
        "id", "landed_at", "source_file", "category", iso_date("played_at").alias("played_at"),
        duration_minutes("duration").alias("minutes"),
    )
    packed = F.struct("landed_at", "source_file", "category", "played_at", "minutes")
    return values.groupBy("id").agg(F.max(packed).alias("d")).select("id", "d.category", "d.played_at", "d.minutes")


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("category").isNotNull() & F.col("played_at").isNotNull())


def update_summary(updates: DataFrame, target: str, batch_id: int) -> None:
    """Store the batch's changed ids, then rewrite the summary groups they touch.

    Only rows that can matter are aggregated: the earlier values of the
    changed ids (to find the groups they leave), and the ids that ever sat in
    a touched group (to recount those groups). The shuffled work therefore
    grows with the batch, not with the history.
    """
    spark = updates.sparkSession
    per_id, summary = f"{target}/per_match", f"{target}/summary"
    write_batch(updates, per_id, batch_id)
    stored = read_batches(spark, per_id)
    if stored is None:
        return
    history = stored.where(F.col(BATCH) <= batch_id)
    changed = history.where(F.col(BATCH) == batch_id).drop(BATCH)
    earlier = history.where(F.col(BATCH) < batch_id).join(changed.select("id"), "id", "left_semi")
    previous = latest_per_key(earlier, ["id"], [BATCH]).drop(BATCH)
    touched = _valid(changed.select(*GROUP).unionByName(previous.select(*GROUP))).distinct()
    candidates = history.join(touched, GROUP, "left_semi").select("id").distinct()
    current = latest_per_key(history.join(candidates, "id", "left_semi"), ["id"], [BATCH]).drop(BATCH)
    members = current.join(touched, GROUP, "left_semi")
    recomputed = members.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("match_count"), F.avg("minutes").alias("avg_duration_minutes")
    )
    groups = touched.join(recomputed, GROUP, "left").select(
        *GROUP, F.coalesce("match_count", F.lit(0)).alias("match_count"), "avg_duration_minutes"
    )
    write_batch(groups, summary, batch_id)


def run_stream_match_summary(spark: SparkSession, source: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    stream = stream_source(spark, source, schemas.LANDED_MATCH_DOCUMENT, max_files_per_trigger)
    writer = latest_per_match(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: update_summary(df, target, batch_id)
    )
    run_available(writer, checkpoint)


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    table = read_latest(spark, f"{target}/summary", GROUP)
    if table is None:
        return spark.createDataFrame([], schemas.MATCH_SUMMARY).select(*GROUP, "match_count", "avg_duration_minutes")
    return table.where(F.col("match_count") > 0).select(*GROUP, "match_count", "avg_duration_minutes")


def stream_match_summary(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed match documents into a daily summary; returns the summary after the stream.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "stream_match_summary")
    run_stream_match_summary(spark, table_glob(base_dir, "match_docs"), f"{run}/table", f"{run}/checkpoint")
    return read_summary(spark, f"{run}/table")
