"""Named inputs of the jobs: the landed feeds and the tables earlier loads wrote.

Every job reads its inputs through here, by table name under a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallyline import schemas
from rallyline.sources.tables import read_table


def match_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match documents as landed: one row per landed document, nested players and links."""
    return read_table(spark, base_dir, "match_docs", schemas.LANDED_MATCH_DOCUMENT)


def score_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-by-point score documents as landed: sets, games, point strings."""
    return read_table(spark, base_dir, "score_docs", schemas.LANDED_SCORE_DOCUMENT)


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw API responses: one row per landed response body."""
    return read_table(spark, base_dir, "feed_files")


def player_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player records as landed."""
    return read_table(spark, base_dir, "player_docs")


def match_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bronze match table earlier loads appended to."""
    return read_table(spark, base_dir, "match_rows")


def point_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bronze point table earlier loads appended to."""
    return read_table(spark, base_dir, "point_rows")


def game_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Court-side records of games as they begin: serving team and time of the first point."""
    return read_table(spark, base_dir, "game_starts", schemas.GAME_START)
