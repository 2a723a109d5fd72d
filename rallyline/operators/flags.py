"""Silver point table: the score before every point and its key-point flags.

Plan shape: the point table is scanned once for a per-set aggregate (map-side
combined) and once for the row-wise scoring; the per-set scores are joined
back on ``(match_id, set_number)`` with a sort-merge join. The join is the
only shuffle of point rows, and a set that holds a large share of all rows
(a re-polled match) is split across tasks from its row count instead of
landing in one task (see ``rallyline.operators.skew``). Everything else is
row-local column arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.operators.sets import set_scores_with_rows
from rallyline.operators.skew import DEFAULT_SPREAD_ROWS, spread_join

SILVER_POINT_COLUMNS = [
    "match_id",
    "set_number",
    "game_number",
    "point_number",
    "created_at",
    "set_score_team_1",
    "set_score_team_2",
    "game_score_team_1",
    "game_score_team_2",
    "point_score_team_1",
    "point_score_team_2",
    "is_tiebreak",
    "is_deuce",
    "is_game_point",
    "is_set_point",
    "is_match_point",
]


def parse_scores(points: DataFrame) -> DataFrame:
    """Add the parsed game scores (ints) and point tokens (text) of every row."""
    return points.select(
        "*",
        scoring.game_score_team("game_score_start", 1).alias("game_score_team_1"),
        scoring.game_score_team("game_score_start", 2).alias("game_score_team_2"),
        scoring.point_score_team("point_score_start", 1).alias("point_score_team_1"),
        scoring.point_score_team("point_score_start", 2).alias("point_score_team_2"),
    )


def add_tiebreak_deuce(parsed: DataFrame) -> DataFrame:
    tiebreak = scoring.is_tiebreak("game_score_team_1", "game_score_team_2")
    return parsed.withColumn("is_tiebreak", tiebreak).withColumn(
        "is_deuce", scoring.is_deuce(F.col("is_tiebreak"), "point_score_team_1", "point_score_team_2")
    )


def add_leader(flagged: DataFrame) -> DataFrame:
    """Add ``leader`` (1, 2 or 0) and the compared point values ``_v1``, ``_v2``."""
    tb = F.col("is_tiebreak")
    return (
        flagged.withColumn("_v1", scoring.point_value(tb, F.col("point_score_team_1")))
        .withColumn("_v2", scoring.point_value(tb, F.col("point_score_team_2")))
        .withColumn("leader", scoring.game_leader(F.col("_v1"), F.col("_v2")))
    )


def attach_set_scores(points: DataFrame, sets: DataFrame, spread_rows: int = DEFAULT_SPREAD_ROWS) -> DataFrame:
    """Give every point the set score at the start of its set (null set numbers match each other).

    ``sets`` holds one row per set with its number of point rows (``rows``).
    The join is a sort-merge join by choice. The per-set table grows with the
    data (one row per set), so it has no size bound that would make a
    broadcast safe; a sort-merge join spills instead of failing, and the
    row-wise scoring above it runs at full shuffle parallelism rather than in
    however few tasks the point table's files happen to give. A set with more
    than ``spread_rows`` rows (copies of a re-polled match) is split over
    several tasks.
    """
    return spread_join(
        points, sets, ["match_id", "set_number"], "rows", how="left", null_safe=["set_number"],
        spread_rows=spread_rows, spread_by=["created_at"] if "created_at" in points.columns else None,
    )


def add_key_points(df: DataFrame, sets_to_win: int = 2) -> DataFrame:
    leader, v1, v2 = F.col("leader"), F.col("_v1"), F.col("_v2")
    return (
        df.withColumn("is_game_point", scoring.is_game_point(F.col("is_tiebreak"), leader, v1, v2))
        .withColumn(
            "is_set_point",
            scoring.is_set_point(F.col("is_game_point"), leader, F.col("game_score_team_1"), F.col("game_score_team_2")),
        )
        .withColumn(
            "is_match_point",
            scoring.is_match_point(
                F.col("is_set_point"), leader, F.col("set_score_team_1"), F.col("set_score_team_2"), sets_to_win
            ),
        )
    )


def flag_points(points: DataFrame, sets_to_win: int = 2, spread_rows: int = DEFAULT_SPREAD_ROWS) -> DataFrame:
    """Every point row with set scores, parsed scores, leader and all five flags (no load time change)."""
    return flag_scored_points(attach_set_scores(points, set_scores_with_rows(points), spread_rows), sets_to_win)


def flag_scored_points(with_sets: DataFrame, sets_to_win: int = 2) -> DataFrame:
    """The same for points that have the set score already."""
    return add_key_points(add_leader(add_tiebreak_deuce(parse_scores(with_sets))), sets_to_win)


def silver_points(points: DataFrame, sets_to_win: int = 2, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bronze points to the silver point table; one output row per input row.

    ``created_at`` becomes the run time (one value for the whole run).
    """
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    flagged = flag_points(points, sets_to_win).withColumn("created_at", F.lit(ts).cast("timestamp"))
    return flagged.select(*SILVER_POINT_COLUMNS)
