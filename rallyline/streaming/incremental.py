"""Incremental load: newly landed match and score documents carried into bronze and silver once.

Two streams land the raw documents (match documents, and score documents
that carry sets) into landing tables, one partition per micro-batch. After
each batch, the ids it touched are loaded if they are now ready: a match
document and a usable score document have both landed, and the id is in
neither the existing bronze match table nor what this job appended before.
Each target table is checked on its own before it is appended to, and the
bronze match table, written last, marks a match as loaded; so a batch
replayed after a failure completes the load without doubling rows, and
rerunning the job over the same input adds nothing. A loaded match is
treated as final; later documents for it need a full refresh.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.operators import matches as match_ops
from rallyline.operators.documents import latest_match_docs, latest_usable_score_docs
from rallyline.operators.flags import silver_points
from rallyline.operators.points import POINT_COLUMNS, explode_points, stamp_load_time
from rallyline.plans import inputs
from rallyline.session import new_run_dir, run_timestamp
from rallyline.sources.sinks import write_append
from rallyline.streaming.tables import read_batches, run_available, stream_source, table_glob, write_batch


@dataclass
class IncrementalTargets:
    """Where one incremental pipeline keeps its landing tables, targets and stream progress."""

    root: str

    def __post_init__(self) -> None:
        self.landed_matches = f"{self.root}/landing/match_docs"
        self.landed_scores = f"{self.root}/landing/score_docs"
        self.bronze_match = f"{self.root}/bronze/fact_match"
        self.bronze_point = f"{self.root}/bronze/fact_point"
        self.silver_match = f"{self.root}/silver/fact_match"
        self.silver_point = f"{self.root}/silver/fact_point"
        self.match_checkpoint = f"{self.root}/checkpoints/match_docs"
        self.score_checkpoint = f"{self.root}/checkpoints/score_docs"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _present(ids: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """The ids (column ``key``) that ``table`` holds.

    The large table is filtered by the small id set, so the id set is the
    side that can be broadcast; the table is scanned, never shuffled.
    """
    return table.select(F.col(table_key).alias(key)).join(ids, key, "left_semi").distinct()


def _not_in(df: DataFrame, key: str, spark: SparkSession, path: str, other_key: str) -> DataFrame:
    existing = _read_or_none(spark, path)
    if existing is None:
        return df
    return df.join(_present(df.select(key).distinct(), key, existing, other_key), key, "left_anti")


def load_ready(candidates: DataFrame, already_loaded: DataFrame, t: IncrementalTargets, run_ts: dt.datetime) -> None:
    """Load the candidate ids whose documents have all landed and that no load holds yet."""
    spark = candidates.sparkSession
    landed_matches = read_batches(spark, t.landed_matches, schemas.LANDED_MATCH_DOCUMENT)
    landed_scores = read_batches(spark, t.landed_scores, schemas.LANDED_SCORE_DOCUMENT)
    if landed_matches is None or landed_scores is None:
        return
    ids = candidates.select("id").distinct()
    ids = ids.join(_present(ids, "id", landed_matches, "id"), "id", "left_semi")
    ids = ids.join(_present(ids, "id", landed_scores, "id"), "id", "left_semi")
    ids = ids.join(_present(ids, "id", already_loaded, "id"), "id", "left_anti")
    ids = _not_in(ids, "id", spark, t.bronze_match, "id").persist()
    kept = [ids]

    def points_of(docs: DataFrame, in_order: bool = False) -> DataFrame:
        return stamp_load_time(explode_points(docs, in_order=in_order), run_ts).select(*POINT_COLUMNS, "created_at")

    try:
        if ids.isEmpty():
            return
        docs = latest_match_docs(landed_matches.drop("batch_id").join(ids, "id", "left_semi"))
        scores = latest_usable_score_docs(landed_scores.drop("batch_id").join(ids, "id", "left_semi")).persist()
        bronze_matches = match_ops.project_matches(docs, run_ts).persist()
        kept += [scores, bronze_matches]
        # The bronze match table is written last: it marks a match as loaded. A
        # batch replayed after a failure part-way re-derives the missing rows,
        # and each target only receives ids it does not hold yet.
        write_append(points_of(_not_in(scores, "id", spark, t.bronze_point, "match_id"), in_order=True), t.bronze_point)
        write_append(
            _not_in(silver_points(points_of(scores), 2, run_ts), "match_id", spark, t.silver_point, "match_id"), t.silver_point
        )
        write_append(
            _not_in(match_ops.silver_matches(bronze_matches, run_ts), "id", spark, t.silver_match, "id"), t.silver_match
        )
        write_append(bronze_matches, t.bronze_match)
    finally:
        for frame in kept:
            frame.unpersist()


def run_incremental_load(
    spark: SparkSession,
    match_source: str,
    score_source: str,
    already_loaded: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    run_ts: dt.datetime | None = None,
) -> IncrementalTargets:
    """Stream both feeds over everything landed so far and load the ready matches.

    ``already_loaded`` holds the ids bronze had before this pipeline began
    (the existing bronze match table). Progress lives under ``root``, so a
    later call resumes where the previous one stopped.
    """
    t = IncrementalTargets(root)
    ts = run_ts or run_timestamp()

    def load_landed(path: str, batch_id: int) -> None:
        landed = read_batches(spark, path)
        if landed is not None:
            load_ready(landed.where(F.col("batch_id") == batch_id).select("id"), already_loaded, t, ts)

    def land_scores(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("sets").isNotNull()), t.landed_scores, batch_id)
        load_landed(t.landed_scores, batch_id)

    def land_matches(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, t.landed_matches, batch_id)
        load_landed(t.landed_matches, batch_id)

    scores = stream_source(spark, score_source, schemas.LANDED_SCORE_DOCUMENT, max_files_per_trigger)
    run_available(scores.writeStream.foreachBatch(land_scores), t.score_checkpoint)
    matches = stream_source(spark, match_source, schemas.LANDED_MATCH_DOCUMENT, max_files_per_trigger)
    run_available(matches.writeStream.foreachBatch(land_matches), t.match_checkpoint)
    return t


def loaded_matches(spark: SparkSession, t: IncrementalTargets) -> DataFrame:
    """Matches this pipeline appended to bronze: ``id, played_at``."""
    table = _read_or_none(spark, t.bronze_match)
    if table is None:
        return spark.createDataFrame([], schemas.BRONZE_MATCH).select("id", "played_at")
    return table.select("id", "played_at")


def incremental_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed feeds into bronze and silver, loading each new match once; returns the loaded ids.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    root = target or new_run_dir(spark, "incremental_load")
    t = run_incremental_load(
        spark,
        table_glob(base_dir, "match_docs"),
        table_glob(base_dir, "score_docs"),
        inputs.match_rows(spark, base_dir),
        root,
    )
    return loaded_matches(spark, t)
