"""Player histories, meetings of pairs and player ratings."""

from __future__ import annotations

import pytest

from rallyline.plans import players, players_sql, rivals, rivals_sql

from conftest import assert_same_rows


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_player_history(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(players.player_history(spark, base), players_sql.PLAYER_HISTORY_SQL, base)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_head_to_head(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(rivals.head_to_head(spark, base), rivals_sql.HEAD_TO_HEAD_SQL, base)


def test_ratings_equal_a_plain_computation(spark):
    votes = [(1, 2, 3), (2, 3, 1), (1, 3, 1), (4, 1, 2), (4, 2, 1)]
    given = {v: sum(n for voter, _, n in votes if voter == v) for v in (1, 2, 3, 4)}
    want = dict.fromkeys(given, 0.25)
    for _ in range(4):
        shared = sum(r for p, r in want.items() if not given[p])
        gain = {p: sum(want[v] * n / given[v] for v, r, n in votes if r == p) for p in want}
        want = {p: 0.15 / 4 + 0.85 * (gain[p] + shared / 4) for p in want}
    rows = rivals.rate_players(spark.createDataFrame(votes, "voter long, receiver long, n long"), rounds=4).collect()
    assert {r["player_id"]: r["rating"] for r in rows} == pytest.approx(want)
    assert rivals.rate_players(spark.createDataFrame([], "voter long, receiver long, n long")).isEmpty()


def test_player_strength_sums_to_one(spark, tiny):
    rows = rivals.player_strength(spark, tiny).collect()
    assert sum(r["rating"] for r in rows) == pytest.approx(1.0)
    assert all(r["wins"] + r["losses"] > 0 for r in rows)


def test_ratings_stay_off_the_driver(spark, monkeypatch):
    # The checkpoints are left out, so that the plan shows every round.
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda frame: frame)
    votes = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2)], "voter long, receiver long, n long")
    plan = rivals.rate_players(votes, rounds=1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2
