"""Key-point alerts from live score documents, emitted as the documents land.

Each micro-batch takes the latest document per match in the batch, scores
its points with the silver rules (set scores from that document's own sets),
and emits an alert for every game, set or match point not alerted before.
Alerts are keyed by point position and kind, so a match polled many times
alerts each key point once; a replayed batch rewrites only its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.operators.evaluate import computed_once
from rallyline.operators.flags import attach_set_scores, flag_scored_points
from rallyline.operators.latest import latest_per_key
from rallyline.operators.points import points_of_games, games_of_documents
from rallyline.operators.sets import set_scores_with_rows
from rallyline.session import new_run_dir
from rallyline.streaming.tables import read_batches, run_available, stream_source, table_glob, write_batch

ALERT_KEY = ["match_id", "set_number", "game_number", "point_number", "alert"]
ALERT_COLUMNS = ALERT_KEY + ["leader", "game_score_start", "point_score_start", "landed_at"]


def key_point_alerts(docs: DataFrame, sets_to_win: int = 2) -> DataFrame:
    """Alerts for the key points in a set of score documents (one per match).

    The last point of each game tells the set scores, and games get them before
    their points are unnested: no point is sorted or moved to find them.
    """
    games = games_of_documents(docs, carry=["landed_at"]).where(F.size("points") > 0)
    last = games.select(
        "match_id", "set_number", "game_number", F.col("game_score").alias("game_score_start"),
        F.size("points").alias("point_number"), F.element_at("points", -1).alias("point_score_start"),
    )
    scored = attach_set_scores(games, set_scores_with_rows(last))
    points = points_of_games(scored, carry=["landed_at", "set_score_team_1", "set_score_team_2"])
    flagged = computed_once(flag_scored_points(points, sets_to_win)).where("is_game_point")
    kind = (
        F.when(F.col("is_match_point"), F.lit("match_point"))
        .when(F.col("is_set_point"), F.lit("set_point"))
        .otherwise(F.lit("game_point"))
    )
    return flagged.withColumn("alert", kind).select(*ALERT_COLUMNS).dropDuplicates(ALERT_KEY)


def emit_alerts(batch: DataFrame, target: str, batch_id: int) -> None:
    spark = batch.sparkSession
    usable = batch.where(F.col("sets").isNotNull())
    latest = latest_per_key(usable, ["id"], ["landed_at", "source_file"])
    alerts = key_point_alerts(latest)
    earlier = read_batches(spark, target, before=batch_id)
    if earlier is not None:
        # Probe the alert history with this batch's keys (the broadcastable side), then drop repeats.
        seen = earlier.select(*ALERT_KEY).join(alerts.select(*ALERT_KEY), ALERT_KEY, "left_semi").distinct()
        alerts = alerts.join(seen, ALERT_KEY, "left_anti")
    write_batch(alerts, target, batch_id)


def run_key_point_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    stream = stream_source(spark, source, schemas.LANDED_SCORE_DOCUMENT, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: emit_alerts(df, target, batch_id))
    run_available(writer, checkpoint)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    table = read_batches(spark, target)
    if table is None:
        empty = "match_id bigint, set_number int, game_number int, point_number int, alert string, leader int, "
        empty += "game_score_start string, point_score_start string, landed_at timestamp, batch_id bigint"
        return spark.createDataFrame([], empty)
    return table.select(*ALERT_COLUMNS, "batch_id")


def stream_key_point_alerts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed score documents and return every game, set and match point alert emitted.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "key_point_alerts")
    run_key_point_alerts(spark, table_glob(base_dir, "score_docs"), f"{run}/alerts", f"{run}/checkpoint")
    return read_alerts(spark, f"{run}/alerts")
