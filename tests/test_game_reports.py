"""Reports on single games against their reference SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rallyline.plans import games
from rallyline.plans import games_sql as sql

from conftest import assert_same_rows

CASES = [
    ("break_points", sql.BREAK_POINTS_SQL),
    ("hold_rates", sql.HOLD_RATES_SQL),
    ("win_chances", sql.WIN_CHANCES_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_report_matches_sql(spark, request, sample, name, query):
    base = request.getfixturevalue(sample)
    out = getattr(games, name)(spark, base)
    assert out.count() > 0
    assert_same_rows(out, query, base)


def test_points_are_combined_before_they_are_moved(spark, odd):
    plan = games.game_winners(spark.read.parquet(f"{odd}/point_rows.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") > 0
    assert not re.search(r"hashpartitioning\([^)]*point_number", plan)


def test_chances_count_each_point_number_once(spark):
    # Made-up rows: one long game, sent twice, with advantages on both sides of number 64.
    rows = [(1, 1, game, "0 - 0" if game == 1 else "1 - 0", number, score, at)
            for at in (1, 2) for game, number, score in ((1, 1, "A:40"), (1, 65, "A:40"), (1, 66, "40:A"), (1, 129, "A:40"), (2, 1, "0:0"))]
    points = spark.createDataFrame(
        rows, "match_id long, set_number int, game_number int, game_score_start string, point_number int, point_score_start string, at int"
    ).withColumn("created_at", F.timestamp_seconds("at"))
    assert [(r.chances_1, r.chances_2, r.winner) for r in games.game_winners(points).collect()] == [(3, 1, 1)]


def test_win_chances_counts_matches_before_it_mirrors_them(spark, sf001):
    plan = games.win_chances(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [line.strip(" +-:") for line in plan[next(n for n, line in enumerate(plan) if "Generate inline" in line) + 1:]]
    assert next(line for line in below if not line.startswith("Project")).startswith("Aggregate")
