"""Player records as of the day of play."""

from __future__ import annotations

import datetime as dt

import pytest

from rallyline.plans import players
from rallyline.plans.players_sql import MATCH_DAY_PLAYERS_SQL

from conftest import assert_same_rows


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_records_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    found = players.match_day_players(spark, base)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert_same_rows(found, MATCH_DAY_PLAYERS_SQL, base)


def test_a_version_counts_from_its_first_moment(spark):
    def landed(day: int, hour: int, name: str) -> tuple:
        return 1, name, None, None, dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)

    docs = spark.createDataFrame(
        [landed(2, 0, "A"), landed(3, 1, "B"), landed(4, 0, "C")],
        "id long, name string, side string, self string, landed_at timestamp",
    ).selectExpr("*", "named_struct('pair', 'p') AS connections")
    days = spark.createDataFrame([(1, dt.date(2026, 5, d)) for d in range(1, 6)], "player_id long, played_at date")
    found = players.records_on(days, players.versions_of(docs)).collect()
    assert {r.played_at.day: r.name for r in found} == {1: None, 2: "A", 3: "A", 4: "C", 5: "C"}
