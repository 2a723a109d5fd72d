"""From a folder of landed API responses to scored points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.operators import documents as docs_ops
from rallyline.operators.flags import SILVER_POINT_COLUMNS
from rallyline.plans import documents, feeds
from rallyline.session import run_timestamp
from rallyline.sources.feeds import read_response_files, read_response_lines
from rallyline.sources.sinks import write_replace


def _documents(records: DataFrame, name: str) -> DataFrame:
    """Documents with an id, landed when their response was received; responses of one moment are ordered by number."""
    number = F.lpad(F.col("file_id.number").cast("string"), 20, "0")
    landed = records.select(f"{name}.*", F.col("file_id.received_at").alias("landed_at"), number.alias("source_file"))
    return landed.where("id IS NOT NULL")


def _has_points() -> F.Column:
    return F.exists("sets", lambda s: F.exists(s["games"], lambda g: F.size(g["points"]) > 0))


def load_folder(spark: SparkSession, folder: str, target: str, run_ts: dt.datetime | None = None,
                lines: bool = False) -> DataFrame:
    """Replace the bronze and silver tables under ``target`` by what the files in ``folder`` hold; returns the silver points.

    A file is one response, or with ``lines`` one response a line.
    Those that cannot be used are listed with a reason in ``target/unusable``,
    and matches without a score in ``target/bronze/rejects``. Neither they nor
    array elements that are no documents keep other rows from being loaded. Of a
    match's score documents only the last one received counts. Without a single
    point, bronze and silver tables stay as they are, and no rows are returned.
    """
    file = F.struct("path", "received_at", F.col("file_id").alias("number")).alias("file_id")
    landed = (read_response_lines if lines else read_response_files)(spark, folder)
    files = landed.select(file, "endpoint", "body").persist()
    try:
        matches = feeds.unpack_match_responses(files.where("endpoint = 'matches'"))
        scores = feeds.live_documents(files.where("endpoint = 'live'"))
        known = F.coalesce(F.col("endpoint").isin("matches", "live", "players"), F.lit(False))
        strays = files.where(~known).select("file_id", "endpoint", F.lit("unknown_endpoint").alias("reason"))
        unusable = matches.rejects.union(scores.rejects).union(strays).select("file_id.path", "endpoint", "reason")
        write_replace(unusable, f"{target}/unusable", skip_empty=False)

        match_docs = _documents(matches.records, "record")
        latest = docs_ops.latest_usable_score_docs(_documents(scores.records, "doc"))
        if latest.where(_has_points()).join(match_docs.select("id"), "id", "left_semi").isEmpty():
            return spark.createDataFrame([], schemas.SILVER_POINT).select(*SILVER_POINT_COLUMNS)
        return documents.refresh(match_docs, latest, target, run_ts or run_timestamp())["silver_point"]
    finally:
        files.unpersist()
