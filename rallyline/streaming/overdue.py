"""Alerts for matches whose scores do not arrive in time, while both feeds stream in.

The stream's state holds two times for each match: when it became known and when
its scores came. A micro-batch judges the matches that it touches, and those
still waiting after the last one. Matches that wait are few, since each leaves
as soon as its scores come or its time is up, so no batch reads the history.

Time is the latest landing seen so far in either feed. A document can land late
and change what is known, so an alert may be withdrawn: the latest verdict on a
match counts. Each batch writes its own partition of every table; a replay
writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.session import new_run_dir
from rallyline.streaming.tables import BATCH, read_batches, read_latest, run_available, stream_source, table_glob, write_batch

LONGEST_WAIT = dt.timedelta(hours=72)
VERDICT = "id long, known_at timestamp, scores_at timestamp, due_at timestamp, overdue boolean"


def arrivals(match_docs: DataFrame, score_docs: DataFrame) -> DataFrame:
    """``id, known_at, scores_at, last_at``: first match document, first scores and last document of any kind of each match."""
    never = F.lit(None).cast("timestamp")
    known = match_docs.select("id", "landed_at", F.col("landed_at").alias("known_at"), never.alias("scores_at"))
    scores_at = F.when(F.col("sets").isNotNull(), F.col("landed_at"))
    scored = score_docs.select("id", "landed_at", never.alias("known_at"), scores_at.alias("scores_at"))
    return known.union(scored).groupBy("id").agg(
        F.min("known_at").alias("known_at"), F.min("scores_at").alias("scores_at"), F.max("landed_at").alias("last_at")
    )


def _after_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one batch wrote; none if it wrote none."""
    table = read_batches(spark, path)
    return spark.createDataFrame([], schema) if table is None else table.where(F.col(BATCH) == batch_id).drop(BATCH)


def judge_batch(changed: DataFrame, target: str, batch_id: int, longest_wait: dt.timedelta = LONGEST_WAIT) -> None:
    """Store verdicts on the ``changed`` matches and on those whose time ran out, and who still waits."""
    spark = changed.sparkSession
    changed.persist()
    try:
        earlier = _after_batch(spark, f"{target}/clock", batch_id - 1, "last_at timestamp")
        clock = changed.select("last_at").union(earlier).agg(F.max("last_at").alias("last_at"))
        write_batch(clock, f"{target}/clock", batch_id)
        now = F.timestamp_micros(F.lit(clock.select(F.unix_micros("last_at")).first()[0]).cast("long"))

        def judged(matches: DataFrame) -> DataFrame:
            timed = matches.select("id", "known_at", "scores_at", (F.col("known_at") + F.lit(longest_wait)).alias("due_at"))
            late = F.coalesce(F.col("scores_at") > F.col("due_at"), F.col("due_at") < now, F.lit(False))
            return timed.where("known_at IS NOT NULL").withColumn("overdue", late)

        touched = judged(changed)
        waiting = judged(_after_batch(spark, f"{target}/waiting", batch_id - 1, VERDICT).join(changed, "id", "left_anti"))
        write_batch(touched.union(waiting.where("overdue")), f"{target}/verdicts", batch_id)
        write_batch(touched.union(waiting).where("scores_at IS NULL AND NOT overdue"), f"{target}/waiting", batch_id)
    finally:
        changed.unpersist()


def run_overdue_scores(spark: SparkSession, match_source: str, score_source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Bring the verdicts at ``target`` up to date with the documents landing under both sources."""
    stream = arrivals(
        stream_source(spark, match_source, schemas.LANDED_MATCH_DOCUMENT, max_files_per_trigger),
        stream_source(spark, score_source, schemas.LANDED_SCORE_DOCUMENT, max_files_per_trigger),
    )
    writer = stream.writeStream.outputMode("update").foreachBatch(lambda changed, batch_id: judge_batch(changed, target, batch_id))
    run_available(writer, checkpoint)


def read_overdue(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand: when each match became known, when its scores were due, and when they came, if they did."""
    verdicts = read_latest(spark, f"{target}/verdicts", ["id"])
    if verdicts is None:
        verdicts = spark.createDataFrame([], VERDICT)
    return verdicts.where("overdue").select("id", "known_at", "due_at", "scores_at")


def stream_overdue_scores(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream match and score documents; returns an alert for each match whose scores took over three days.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "overdue_scores")
    run_overdue_scores(spark, table_glob(base_dir, "match_docs"), table_glob(base_dir, "score_docs"), f"{run}/table", f"{run}/checkpoint")
    return read_overdue(spark, f"{run}/table")
