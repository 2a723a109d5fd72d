"""Games from score to score: who won the points between, and which points the feed lost.

A game has few points, so its scores are put into one row and walked through in
order there. Repeated loads are combined before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.operators.evaluate import bound

GAME = ["match_id", "set_number", "game_number"]
DEUCE, ADVANTAGE = 3, 4
STEP = "struct<point_number:int,previous_score:string,point_score_start:string,won_1:int,won_2:int,lost_points:int>"
WALK = f"struct<own:struct<a:int,b:int>,text:string,passed:int,steps:array<{STEP}>>"
NO_SCORE = "struct<a:int,b:int>"
# Most texts are one of these and need not be taken apart.
USUAL_SCORES = {
    f"{one}:{other}": (a, b)
    for one, a in scoring.POINT_RANKS.items() for other, b in scoring.POINT_RANKS.items()
    if max(a, b) < ADVANTAGE or min(a, b) == DEUCE
}


def standing(text: Column, tiebreak: Column) -> Column:
    """Points of both teams (0 to 3 for 0 to 40, 4 for advantage; plain in tiebreaks), null if no game can stand so."""

    def value(token: Column) -> Column:
        return F.when(tiebreak, F.when(token.rlike(scoring.DIGITS_ONLY), token.try_cast("int"))).otherwise(scoring.point_rank(token))

    def possible(s: Column) -> Column:
        high, low = F.greatest(s["a"], s["b"]), F.least(s["a"], s["b"])
        return F.when(tiebreak, (high < 7) | (high - low < 2)).otherwise((high < ADVANTAGE) | (low == DEUCE))

    def read(tokens: Column) -> Column:
        both = F.struct(value(F.get(tokens, F.lit(0))).alias("a"), value(F.get(tokens, F.lit(1))).alias("b")).cast(NO_SCORE)
        return bound(both, lambda s: F.when(s["a"].isNotNull() & s["b"].isNotNull() & possible(s), s))

    def split(bare: Column) -> Column:
        return F.when(bare.rlike(r"^[^:\-]+[:\-][^:\-]+$"), F.split(bare, r"[:\-]"))

    scores = [x for score, (a, b) in USUAL_SCORES.items() for x in (F.lit(score), F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")).cast(NO_SCORE))]
    usual = F.when(~tiebreak, F.try_element_at(F.create_map(*scores), text))
    return F.coalesce(usual, bound(bound(F.regexp_replace(text, r"\s", ""), split), read))


def points_between(before: Column, after: Column, tiebreak: Column) -> Column:
    """The fewest points that lead from one standing to another, null if none do."""

    def upward(a: Column, b: Column) -> Column:
        return F.when((a >= before["a"]) & (b >= before["b"]), a - before["a"] + b - before["b"])

    had, has = (F.greatest(s["a"], s["b"]) == ADVANTAGE for s in (before, after))
    from_advantage = F.when(has, 2).when(after["a"] + after["b"] == 2 * DEUCE, 1)
    ordinary = F.when(had, from_advantage).when(has, upward(F.lit(DEUCE), F.lit(DEUCE)) + 1).otherwise(upward(after["a"], after["b"]))
    return F.when(before == after, 0).when(tiebreak, upward(after["a"], after["b"])).otherwise(ordinary)


def points_to_win(before: Column, winner: Column, tiebreak: Column) -> Column:
    """The fewest points with which ``winner`` (1 or 2) wins the game; at 40:40 one is enough."""
    own = F.when(winner == 1, before["a"]).otherwise(before["b"])
    other = F.when(winner == 1, before["b"]).otherwise(before["a"])
    ordinary = F.when(own == ADVANTAGE, 1).when(other == ADVANTAGE, 2).otherwise(ADVANTAGE - own)
    return F.when(tiebreak, F.greatest(F.lit(7), other + 2) - own).otherwise(ordinary)


def score_steps(points: DataFrame, winners: DataFrame) -> DataFrame:
    """One row for each readable score of a game, and for its end if it has such a score and the winner is known.

    ``points`` has one row for each position, ``winners`` the ``winner`` of games
    where it is known. A game is walked through from 0:0 to its end. ``won_1``
    and ``won_2`` are the fewest points that lead from the score before, by the
    team that won them. ``lost_points`` says how many more they are than rows
    were recorded for them. All three are null for a score that cannot follow the
    readable one before it; the walk then passes over it. ``tiebreak`` tells
    tiebreaks.
    """
    at_six_all = scoring.is_tiebreak(
        scoring.game_score_team("game_score_start", 1), scoring.game_score_team("game_score_start", 2)
    )
    # Rows are moved before they are put into arrays: without their game's other rows, arrays save nothing.
    games = points.where("set_number IS NOT NULL AND game_number IS NOT NULL").repartition(*GAME).groupBy(*GAME).agg(
        F.sort_array(F.collect_list(F.struct("point_number", "point_score_start"))).alias("rows"),
        F.bool_or(at_six_all).alias("tiebreak"),
    )
    tiebreak = F.col("tiebreak")
    read = F.transform("rows", lambda r: F.struct(
        r["point_number"].alias("number"), r["point_score_start"].alias("text"), standing(r["point_score_start"], tiebreak).alias("own")
    ))
    start = F.struct(
        F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")).alias("own"), F.lit(None).cast("string").alias("text"),
        F.lit(0).alias("passed"), F.array().alias("steps"),
    ).cast(WALK)

    def step(walk: Column, row: Column) -> Column:
        return bound(points_between(walk["own"], row["own"], tiebreak), lambda needed: moved(walk, row, needed))

    def moved(walk: Column, row: Column, needed: Column) -> Column:
        before, after = walk["own"], row["own"]
        # Behind an advantage, the other team has won all points of the shortest way.
        ahead = ~tiebreak & (before["a"] == ADVANTAGE), ~tiebreak & (before["b"] == ADVANTAGE)
        won_1 = F.when(before == after, 0).when(ahead[0], 0).when(ahead[1], needed).otherwise(after["a"] - before["a"])
        told = bound(F.when(needed.isNotNull(), won_1), lambda won: F.struct(
            row["number"], walk["text"], row["text"], won, needed - won, needed - walk["passed"]
        ).cast(STEP))
        follows = after.isNotNull() & needed.isNotNull()
        # The row of an accepted score stands for the point that was played at it.
        return F.struct(
            F.when(follows, row["own"]).otherwise(walk["own"]), F.when(follows, row["text"]).otherwise(walk["text"]),
            F.when(follows, 1).otherwise(walk["passed"] + 1), F.when(after.isNotNull(), F.array_append(walk["steps"], told)).otherwise(walk["steps"]),
        ).cast(WALK)

    walked = games.select(*GAME, "tiebreak", F.aggregate(read, start, step).alias("walk")).join(
        winners.select(*GAME, "winner"), GAME, "left"
    )
    needed = points_to_win(F.col("walk.own"), F.col("winner"), tiebreak)
    won = [F.when(F.col("winner") == team, needed).otherwise(0) for team in (1, 2)]
    nothing = F.lit(None)
    last = F.struct(nothing, F.col("walk.text"), nothing, *won, needed - F.col("walk.passed")).cast(STEP)
    ended = F.col("winner").isNotNull() & F.col("walk.text").isNotNull()
    every = F.when(ended, F.array_append("walk.steps", last)).otherwise(F.col("walk.steps"))
    return walked.select(*GAME, "tiebreak", F.inline(every))


def lost_points(points: DataFrame, winners: DataFrame) -> DataFrame:
    """The steps of ``score_steps`` between which points are missing, or whose score cannot follow (null)."""
    missing = score_steps(points, winners).where("lost_points IS NULL OR lost_points > 0")
    return missing.select(*GAME, "point_number", "previous_score", "point_score_start", "lost_points")
