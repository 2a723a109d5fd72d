"""Point-level operators: unnesting score documents and concatenating batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_COLUMNS = ["match_id", "set_number", "game_number", "game_score_start", "point_number", "point_score_start"]


def explode_points(docs: DataFrame, carry: Sequence[str] = (), in_order: bool = False) -> DataFrame:
    """One row per point string of every score document.

    ``match_id`` is the document id; set and game numbers come from the
    payload; ``point_number`` is the position in the game's points array from
    1; null point strings are kept. Null or empty arrays at any level give no
    rows. ``carry`` names document columns to keep beside the point columns.
    The unnesting is a chain of generators inside one stage, with no shuffle.

    With ``in_order``, each partition's points follow by match and playing
    order. Files written this way carry tight match-id ranges in their row-group
    statistics, so later scans filtered on match id skip most of the data. A
    task sorts its documents by id, and each document's sets and games on their
    own: that takes far less memory than a sort of all its points.
    """
    return points_of_games(games_of_documents(docs, carry, in_order), carry)


def games_of_documents(docs: DataFrame, carry: Sequence[str] = (), in_order: bool = False) -> DataFrame:
    """One row per game of every score document: ``match_id, set_number``, the ``carry`` columns and the game's fields."""
    carry = list(carry)
    listed = F.sort_array if in_order else F.col
    docs = docs.sortWithinPartitions("id") if in_order else docs
    sets = docs.select(F.col("id").alias("match_id"), *carry, F.inline(listed("sets")))
    return sets.select("match_id", *carry, "set_number", F.inline(listed("games")))


def points_of_games(games: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per point string of the games that ``games_of_documents`` gives."""
    carry = list(carry)
    points = games.select(
        "match_id",
        *carry,
        "set_number",
        "game_number",
        F.col("game_score").alias("game_score_start"),
        F.posexplode("points").alias("pos", "point_score_start"),
    )
    return points.select(
        "match_id",
        *carry,
        "set_number",
        "game_number",
        "game_score_start",
        (F.col("pos") + 1).cast("int").alias("point_number"),
        "point_score_start",
    )


def stamp_load_time(df: DataFrame, run_ts) -> DataFrame:
    """Set ``created_at`` to one load time for the whole run."""
    value: Column = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast(T.TimestampType())
    return df.withColumn("created_at", value)


def union_point_batches(batches: Sequence[DataFrame], columns: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """Concatenate point batches by column name, keeping every duplicate."""
    return reduce(DataFrame.unionByName, [b.select(*columns) for b in batches])
