"""Set-level operators: closing rows, set winners, running set scores, match results.

All of them start from one aggregate of the point table to one row per
``(match_id, set_number)``. That aggregate is combined on the map side, so
repeated loads and a single very large match collapse before the shuffle.
The later windows run over that small per-set table (a handful of rows per
match), never over the point rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyline.functions import scoring

SET_KEYS = ["match_id", "set_number"]
CLOSING_ORDER = ["game_number", "point_number", "created_at", "game_score_start", "point_score_start"]


def _closing(points: DataFrame) -> DataFrame:
    """Closing row of each set and the number of point rows the set holds, in one aggregate."""
    present = [c for c in CLOSING_ORDER if c in points.columns]
    packed = F.struct(*[F.col(c) for c in present])
    closing = points.groupBy(*SET_KEYS).agg(F.max(packed).alias("closing"), F.count(F.lit(1)).alias("rows"))
    return closing.select(*SET_KEYS, *[F.col(f"closing.{c}").alias(c) for c in present], "rows")


def set_closing_rows(points: DataFrame) -> DataFrame:
    """Each set's last recorded row: greatest game then point number, ties to the latest
    load, then the greatest game and point score text (nulls lowest)."""
    return _closing(points).drop("rows")


def _split_closing(closing: DataFrame) -> DataFrame:
    return closing.select(
        *SET_KEYS,
        "game_number",
        "point_number",
        scoring.closing_games("game_score_start", 0).alias("games_team_1"),
        scoring.closing_games("game_score_start", 1).alias("games_team_2"),
        scoring.closing_points("point_score_start", 0).alias("points_team_1"),
        scoring.closing_points("point_score_start", 1).alias("points_team_2"),
        *[c for c in ("rows",) if c in closing.columns],
    )


def set_closing_scores(points: DataFrame) -> DataFrame:
    """Closing row of each set with its game and point scores split leniently into numbers."""
    return _split_closing(set_closing_rows(points))


def _outcomes(points: DataFrame) -> DataFrame:
    scores = _split_closing(_closing(points))
    winner = scoring.set_winner(
        F.col("games_team_1"), F.col("games_team_2"), F.col("points_team_1"), F.col("points_team_2")
    )
    sets = scores.select(*SET_KEYS, winner.alias("winner"), "rows")
    before = Window.partitionBy("match_id").orderBy(F.col("set_number").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def won_before(team: int):
        won = F.when(F.col("set_number").isNotNull() & (F.col("winner") == team), 1).otherwise(0)
        return F.coalesce(F.sum(won).over(before), F.lit(0)).cast("int")

    return sets.select(
        *SET_KEYS,
        "winner",
        won_before(1).alias("set_score_team_1"),
        won_before(2).alias("set_score_team_2"),
        "rows",
    )


def set_results(points: DataFrame) -> DataFrame:
    """Winner of every set and the sets each team had won before it began.

    ``set_score_team_k`` counts sets of the same match with a smaller
    ``set_number`` won by team k: 0 in the first set, never carried across
    matches. A set with a null number is its own group; it starts at 0 and
    counts for no other set.
    """
    return _outcomes(points).drop("rows")


def set_scores_with_rows(points: DataFrame) -> DataFrame:
    """Set score at the start of every set, with the number of point rows in the set."""
    return _outcomes(points).select(*SET_KEYS, "set_score_team_1", "set_score_team_2", "rows")


def match_results(sets: DataFrame, sets_to_win: int = 2) -> DataFrame:
    """Sets won by each team and the match winner, from ``set_results`` rows.

    The winner is the team whose won sets reach ``sets_to_win`` first in set
    order, else 0. Sets with a null number are not counted.
    """
    numbered = F.col("set_number").isNotNull()
    upto = (
        Window.partitionBy("match_id")
        .orderBy(F.col("set_number").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def won_so_far(team: int):
        return F.sum(F.when(numbered & (F.col("winner") == team), 1).otherwise(0)).over(upto)

    running = sets.select(
        "match_id", "set_number", "winner", won_so_far(1).alias("won_1"), won_so_far(2).alias("won_2")
    )

    # set_results holds one row per (match_id, set_number), so plain counts are distinct counts.
    def sets_won(team: int):
        return F.count(F.when(numbered & (F.col("winner") == team), F.lit(1))).cast("int")

    def reached(team: int):
        return F.min(F.when(numbered & (F.col(f"won_{team}") >= sets_to_win), F.col("set_number")))

    per_match = running.groupBy("match_id").agg(
        F.count("set_number").cast("int").alias("set_count"),
        sets_won(1).alias("sets_team_1"),
        sets_won(2).alias("sets_team_2"),
        reached(1).alias("reach_1"),
        reached(2).alias("reach_2"),
    )
    winner = (
        F.when(F.col("reach_1").isNotNull() & (F.col("reach_2").isNull() | (F.col("reach_1") < F.col("reach_2"))), 1)
        .when(F.col("reach_2").isNotNull(), 2)
        .otherwise(0)
    )
    return per_match.select("match_id", "set_count", "sets_team_1", "sets_team_2", winner.cast("int").alias("winner"))


def first_set_winner(sets: DataFrame) -> DataFrame:
    """Winner of set 1 of each match."""
    return sets.where(F.col("set_number") == 1).select("match_id", F.col("winner").alias("first_set_winner"))


def final_scores(points: DataFrame, sets_to_win: int = 2) -> DataFrame:
    """``match_id, score, winner``: every match's result as text, such as ``6-4 3-6 7-6`` and ``team_1``.

    The feed ends with the score before the last point. So the winner of a set
    gets one game more, unless the set was not finished by it. The score is null
    if the games of any set can't be read, the winner if no team won enough
    sets. Sets without a number are left out.
    """
    games = {team: F.col(f"games_team_{team}") for team in (1, 2)}
    won = scoring.set_winner(games[1], games[2], F.col("points_team_1"), F.col("points_team_2"))

    def final(team: int) -> Column:
        more = games[team] + 1
        finished = (more == 7) | ((more >= 6) & (more - games[3 - team] >= 2))
        return F.when((F.col("winner") == team) & finished, more).otherwise(games[team]).cast("string")

    closing = set_closing_scores(points).where("set_number IS NOT NULL").withColumn("winner", won)
    line = F.concat(final(1), F.lit("-"), final(2)).alias("line")
    matches = closing.groupBy("match_id").agg(F.array_sort(F.collect_list(F.struct("set_number", "winner", line))).alias("sets"))
    return matches.select(
        "match_id",
        F.when(F.forall("sets.line", lambda x: x.isNotNull()), F.array_join("sets.line", " ")).alias("score"),
        F.concat(F.lit("team_"), scoring.match_winner("sets.winner", sets_to_win).cast("string")).alias("winner"),
    )
