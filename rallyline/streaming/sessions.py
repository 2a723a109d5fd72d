"""Sessions of play, kept up to date while records of games land.

The stream's state holds the different records of every match. A micro-batch
finds the sessions of the matches that it touches anew, and stores them as one
row for each match. The latest row of a match counts, so sessions that a late
record joins disappear together. Records sent again leave the state as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.operators.sessions import SESSION, match_games, sessions_of
from rallyline.session import new_run_dir
from rallyline.streaming.tables import read_latest, run_available, stream_source, table_glob, write_batch


def run_play_sessions(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Bring the table at ``target`` up to date with the game records landing under ``source``."""
    stream = match_games(stream_source(spark, source, schemas.GAME_START, max_files_per_trigger))

    def store(games: DataFrame, batch_id: int) -> None:
        write_batch(games.select("match_id", sessions_of("games").alias("sessions")), target, batch_id)

    run_available(stream.writeStream.outputMode("update").foreachBatch(store), checkpoint)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Match, start, last game's start and number of games of every session."""
    table = read_latest(spark, target, ["match_id"])
    if table is None:
        table = spark.createDataFrame([], f"match_id long, sessions {SESSION}")
    return table.select("match_id", F.inline("sessions"))


def stream_play_sessions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the records of games into sessions of play; returns all sessions.

    With a ``target`` folder, a later run goes on where the last one stopped.
    """
    run = target or new_run_dir(spark, "play_sessions")
    run_play_sessions(spark, table_glob(base_dir, "game_starts"), f"{run}/table", f"{run}/checkpoint")
    return read_sessions(spark, f"{run}/table")
