"""Lost points against a search over all ways in which a game can go on."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallyline.operators.score_steps import lost_points, standing
from rallyline.plans import games, scoring
from rallyline.plans.games import game_winners

SHOWN = ["0", "15", "30", "40", "A"]


def follows(at: tuple, tiebreak: bool) -> dict:
    """What can stand after each team's next point; a number is the team that has won."""
    after = {}
    for team in (0, 1):
        own, other = at[team], at[1 - team]
        if tiebreak:
            options = [team + 1 if own + 1 >= 7 and own + 1 - other >= 2 else (own + 1, other)]
        elif (own, other) == (3, 3):
            options = [(4, 3), team + 1]  # advantage, or the game as golden point
        elif other == 4:
            options = [(3, 3)]
        else:
            options = [team + 1 if own >= 3 else (own + 1, other)]
        after[team] = [o if isinstance(o, int) else (o if team == 0 else o[::-1]) for o in options]
    return after


@lru_cache(None)
def fewest(start: tuple, end, tiebreak: bool) -> int | None:
    seen, edge, steps = {start}, [start], 0
    while edge and steps < 100:
        if end in edge:
            return steps
        edge = list({o for at in edge if not isinstance(at, int) for options in follows(at, tiebreak).values() for o in options} - seen)
        seen |= set(edge)
        steps += 1
    return None


def stands(text: str | None, tiebreak: bool) -> tuple | None:
    tokens = re.fullmatch(r"([^:\-]+)[:\-]([^:\-]+)", re.sub(r"\s", "", text or ""))
    if not tokens:
        return None
    if tiebreak:
        at = tuple(int(t) if re.fullmatch("[0-9]+", t) else None for t in tokens.groups())
    else:
        at = tuple(SHOWN.index(t) if t in SHOWN else None for t in tokens.groups())
    return at if None not in at and fewest((0, 0), at, tiebreak) is not None else None


def plain(rows: list[tuple], tiebreak: bool, winner: int | None) -> list[tuple]:
    """(point number, previous score, score, lost points) for the (point number, score) rows of one game."""
    found, at, text, passed = [], (0, 0), None, 0
    for number, score in sorted(rows):
        here = stands(score, tiebreak)
        needed = here and fewest(at, here, tiebreak)
        if here and (needed is None or needed - passed > 0):
            found.append((number, text, score, None if needed is None else needed - passed))
        if here and needed is not None:
            at, text, passed = here, score, 1
        else:
            passed += 1
    if winner and text and (missing := fewest(at, winner, tiebreak) - passed) > 0:
        found.append((None, text, None, missing))
    return found


def test_made_up_games_equal_a_search(spark):
    random = np.random.default_rng(11)
    texts = ["0:0", "15:0", "0 - 15", "15:15", "30:15", "30:30", "40:15", "40:30", "40:40", "A:40", "40:A", "A:30", "nan", "", "x:y", "5-4",
             "6-6", "8-5", "3:2", "7-6", "7:8", None, "40;30", "1-0", "2-0"]
    rows, winners, expected = [], [], []
    for game in range(400):
        tiebreak, winner = game % 4 == 0, [None, 1, 2][random.integers(3)]
        picked = [(i + 1, texts[random.integers(len(texts))]) for i in range(random.integers(1, 9))]
        rows += [(1, 1, game, "6 - 6" if tiebreak else "2 - 1", n, t) for n, t in picked]
        winners.append((1, 1, game, winner))
        expected += [(game, *found) for found in plain(picked, tiebreak, winner)]
    points = spark.createDataFrame(
        rows, "match_id long, set_number int, game_number int, game_score_start string, point_number int, point_score_start string"
    )
    known = spark.createDataFrame(winners, "match_id long, set_number int, game_number int, winner int").where("winner > 0")
    assert Counter(tuple(r)[2:] for r in lost_points(points, known).collect()) == Counter(expected)


@pytest.mark.parametrize("sample", ["tiny", "odd"])
def test_recorded_games_equal_a_search(spark, request, sample):
    base = request.getfixturevalue(sample)
    points = spark.read.parquet(f"{base}/point_rows.parquet")
    winner = {tuple(r)[:3]: r.winner for r in game_winners(points, tiebreaks=True).collect()}
    found = {}
    for r in scoring.dedup_bronze_points_of(points).where("match_id % 7 = 0 AND set_number IS NOT NULL AND game_number IS NOT NULL").collect():
        found.setdefault((r.match_id, r.set_number, r.game_number), []).append(r)
    expected = Counter()
    for game, rows in found.items():
        tiebreak = any(re.fullmatch(r"\s*6\s*-\s*6\s*", r.game_score_start or "") for r in rows)
        expected.update((*game, *x) for x in plain([(r.point_number, r.point_score_start) for r in rows], tiebreak, winner.get(game)))
    assert expected and Counter(map(tuple, games.lost_points(spark, base).where("match_id % 7 = 0").collect())) == expected


def test_points_count_for_who_must_have_won_them(spark):
    games_played = {
        1: ["0:0", "15:0", "30:30", "x", "40:40", "A:40", "40:A"],  # 1-0, 1-2, 1-1, 1-0, 0-2; team 2 wins: 0-1
        2: ["15:0", "0:0", "40:0"],  # 1-0, cannot follow, 2-0; winner unknown
        3: ["nan"],
    }
    rows = [(1, 1, n, f"{0 if n < 2 else 3} - {n - 1}", i + 1, t, None) for n, texts in games_played.items() for i, t in enumerate(texts)]
    points = spark.createDataFrame(
        rows, "match_id long, set_number int, game_number int, game_score_start string, point_number int, point_score_start string, created_at timestamp"
    )
    points = points.withColumn("game_score_start", F.when(F.col("game_number") == 2, "0 - 1").otherwise(F.col("game_score_start")))
    starts = spark.createDataFrame(
        [(1, 1, 1, 1, None, None), (1, 1, 2, 2, None, None)],
        "match_id long, set_number int, game_number int, serving_team int, started_at timestamp, landed_at timestamp",
    )
    found = {r.team: tuple(r)[2:] for r in games.statistics_of(points.union(points), starts).collect()}
    assert found == {1: (7, 10, 4), 2: (6, 3, 0)}


def test_texts_are_taken_apart_once(spark):
    assert str(standing(F.col("text"), F.col("tiebreak"))).count("regexp_replace") == 1
