"""Results told from recorded points, where the feed withholds them."""

from __future__ import annotations

import datetime as dt

import pytest

from rallyline.plans import matches
from rallyline.plans.results_sql import RESTORED_RESULTS_SQL

from conftest import assert_same_rows

LOADED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
POINTS = "match_id long, set_number int, game_number int, game_score_start string, point_number int, point_score_start string, created_at timestamp"


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_restored_results_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(matches.restore_results(spark, base), RESTORED_RESULTS_SQL, base)


def test_results_worked_out_by_hand(spark):
    # Made-up closing rows: the score before the last point of each set.
    closing = {
        1: ["5-4 40:15", "2-5 15:40", "6-6 6-5"],  # 6-4 2-6 7-6
        2: ["5-3 40:0", "3-2 40:0"],  # the second set was not finished, but its leader counts as its winner
        3: ["5-3 40:0", "abandoned 40:0"],
        4: ["5-5 40:0", "6-5 40:0"],  # 6-5 is no end of a set
        5: ["5-0 40:0"],
    }
    points = spark.createDataFrame(
        [(match, number, 9, last.split()[0], 5, last.split()[1], LOADED)
         for match, sets in closing.items() for number, last in enumerate(sets, 1)] * 2 + [(5, None, 1, "0-0", 1, "0:0", LOADED)],
        POINTS,
    )
    rows = [(1, "withheld", "withheld"), (2, None, "team_2"), (3, "withheld", None), (4, "", "withheld"), (5, "6-0 6-0", "team_1"), (6, None, None)]
    loaded = spark.createDataFrame([(*row, LOADED) for row in rows] * 2, "id long, score string, winner string, created_at timestamp")
    assert {tuple(r) for r in matches.restored_results(loaded, points).collect()} == {
        (1, "6-4 2-6 7-6", "team_1", True),
        (2, "6-3 3-2", "team_2", True),
        (3, None, None, False),
        (4, "", "team_1", True),
        (5, "6-0 6-0", "team_1", False),
        (6, None, None, False),
    }
