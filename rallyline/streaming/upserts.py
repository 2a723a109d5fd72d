"""Streamed upserts: the bronze match table and the bronze point table kept current by match id.

The stream keeps, in its state store, the latest document seen for every id
(an update-mode aggregate). Each micro-batch receives only the ids that
changed, with their latest document, and writes them as one batch of a
merge-on-read table. Out-of-order documents are handled by the aggregate:
an older document never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyline import schemas
from rallyline.operators.matches import side_columns
from rallyline.operators.points import POINT_COLUMNS, explode_points
from rallyline.session import new_run_dir
from rallyline.streaming.tables import read_batches, read_latest, run_available, stream_source, table_glob, write_batch

# The part of a score document the point table is rebuilt from.
STORED_DOCUMENT = T.StructType(
    [f for f in schemas.LANDED_SCORE_DOCUMENT.fields if f.name in ("id", "landed_at", "source_file", "sets")]
)

MATCH_TABLE_COLUMNS = [
    "id", "played_at", "category", "round_name", "team_1_backhand", "team_1_drive",
    "team_2_backhand", "team_2_drive", "score", "winner", "duration",
]


def latest_match_rows(match_docs: DataFrame) -> DataFrame:
    """Per id, the bronze projection of its latest document (greatest landed_at, then source_file)."""
    projected = match_docs.select(
        "id", "landed_at", "source_file", "played_at", "category", "round_name", *side_columns("players"),
        "score", "winner", "duration",
    )
    rest = [c for c in MATCH_TABLE_COLUMNS if c != "id"]
    packed = F.struct("landed_at", "source_file", *rest)
    return projected.groupBy("id").agg(F.max(packed).alias("d")).select("id", "d.*")


def run_upsert_match_rows(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Merge the match documents landing under ``source`` into the table at ``target``."""
    stream = stream_source(spark, source, schemas.LANDED_MATCH_DOCUMENT, max_files_per_trigger)
    writer = latest_match_rows(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, target, batch_id)
    )
    run_available(writer, checkpoint)


def read_match_table(spark: SparkSession, target: str) -> DataFrame:
    table = read_latest(spark, target, ["id"])
    if table is None:
        return spark.createDataFrame([], schemas.BRONZE_MATCH).select(*MATCH_TABLE_COLUMNS)
    return table.select(*MATCH_TABLE_COLUMNS)


def upsert_match_rows(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed match documents into a bronze match table keyed by id; returns the merged table.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "upsert_match_rows")
    run_upsert_match_rows(spark, table_glob(base_dir, "match_docs"), f"{run}/table", f"{run}/checkpoint")
    return read_match_table(spark, f"{run}/table")


# --- points ---------------------------------------------------------------------


def latest_usable_docs(score_docs: DataFrame) -> DataFrame:
    """Per id, its latest score document that carries ``sets``."""
    usable = score_docs.where(F.col("sets").isNotNull())
    return usable.groupBy("id").agg(F.max(F.struct("landed_at", "source_file", "sets")).alias("d")).select(
        "id", "d.landed_at", "d.source_file", "d.sets"
    )


def write_point_batch(docs: DataFrame, target: str, batch_id: int) -> None:
    """Store the changed matches' documents, then their points, then the list of changed matches.

    The points are unnested from the stored copy of the batch's documents.
    Readers use a match's points only from the latest batch listed for it,
    so a match's points switch from one document to the next all at once.
    """
    spark = docs.sparkSession
    write_batch(docs, f"{target}/documents", batch_id)
    stored = read_batches(spark, f"{target}/documents", STORED_DOCUMENT)
    if stored is None:
        return
    stored = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
    write_batch(explode_points(stored, in_order=True), f"{target}/points", batch_id)
    write_batch(stored.select(F.col("id").alias("match_id")), f"{target}/matches", batch_id)


def run_upsert_bronze_points(spark: SparkSession, source: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    stream = stream_source(spark, source, schemas.LANDED_SCORE_DOCUMENT, max_files_per_trigger)
    writer = latest_usable_docs(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_point_batch(df, target, batch_id)
    )
    run_available(writer, checkpoint)


def read_point_table(spark: SparkSession, target: str) -> DataFrame:
    listed = read_batches(spark, f"{target}/matches")
    points = read_batches(spark, f"{target}/points")
    if listed is None or points is None:
        return spark.createDataFrame([], schemas.BRONZE_POINT).select(*POINT_COLUMNS)
    current = listed.groupBy("match_id").agg(F.max("batch_id").alias("batch_id"))
    return points.join(current, ["match_id", "batch_id"], "left_semi").select(*POINT_COLUMNS)


def upsert_bronze_points(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed score documents into the bronze point table, newest document per match winning.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "upsert_bronze_points")
    run_upsert_bronze_points(spark, table_glob(base_dir, "score_docs"), f"{run}/table", f"{run}/checkpoint")
    return read_point_table(spark, f"{run}/table")
