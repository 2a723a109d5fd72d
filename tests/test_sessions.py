"""Sessions of play from late, repeated and replayed records, and the durations estimated from them."""

from __future__ import annotations

import datetime as dt

import pytest

from rallyline.operators import sessions as session_rules
from rallyline.plans import durations
from rallyline.plans.durations_sql import ESTIMATED_DURATIONS_SQL, PLAY_SESSIONS_SQL
from rallyline.streaming import sessions

from conftest import assert_same_rows

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
GAMES = "match_id long, set_number int, game_number int, serving_team int, started_at timestamp, landed_at timestamp"


def game(match_id: int, number: int, minute: float | None, landed: float | None = None) -> tuple:
    """A made-up record of a game that began ``minute`` minutes after noon."""
    at = None if minute is None else NOON + dt.timedelta(minutes=minute)
    return match_id, 1, number, 1, at, NOON + dt.timedelta(minutes=landed if landed is not None else minute or 0)


def land(spark, folder, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, GAMES).coalesce(1).write.mode("append").parquet(str(folder))


def found(spark, target) -> set[tuple]:
    minutes = lambda t: (t - NOON.astimezone().replace(tzinfo=None)).total_seconds() / 60
    return {(r.match_id, minutes(r.session_start), minutes(r.last_game_start), r.game_count)
            for r in sessions.read_sessions(spark, str(target)).collect()}


def test_late_records_join_sessions_across_restarts(spark, tmp_path):
    landing, table, progress = tmp_path / "games", tmp_path / "table", tmp_path / "progress"

    def run() -> set[tuple]:
        sessions.run_play_sessions(spark, f"{landing}/*.parquet", str(table), str(progress), max_files_per_trigger=1)
        return found(spark, table)

    land(spark, landing, [game(1, 1, 0), game(1, 2, 45), game(1, 3, 91), game(2, 1, 5), game(2, 1, None)])
    first = run()
    assert first == {(1, 0, 45, 2), (1, 91, 91, 1), (2, 5, 5, 1)}
    week = 7 * 24 * 60
    land(spark, landing, [game(1, 2, 45), game(1, 1, 0, 300), game(2, 2, 10, 10 + week + 1), game(3, 1, 7, 7 + week)])
    assert run() == first | {(3, 7, 7, 1)}
    land(spark, landing, [game(1, 2, 60, 5000)])  # sent again with another start
    assert run() == {(1, 0, 91, 3), (2, 5, 5, 1), (3, 7, 7, 1)}
    assert run() == {(1, 0, 91, 3), (2, 5, 5, 1), (3, 7, 7, 1)}


def test_games_of_a_match_are_sorted_once(spark):
    assert str(session_rules.sessions_of("games")).count("array_sort") == 1


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_sessions_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(sessions.stream_play_sessions(spark, base), PLAY_SESSIONS_SQL, base)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_estimates_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(durations.estimate_missing_durations(spark, base), ESTIMATED_DURATIONS_SQL, base, digits=6)


def loaded(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "id long, duration string, created_at timestamp")


def test_estimates_lie_on_the_line(spark):
    # Played 10, 20 and 30 minutes; lasted 20, 30 and 46. The line is 6 + 1.3 * x.
    played = [game(i, n, m) for i, length in enumerate([10, 20, 30, 40]) for n, m in ((1, 0), (2, length))]
    games = spark.createDataFrame(played * 2 + [game(9, 1, 0)], GAMES)
    matches = [(0, "0:20", NOON), (0, "9:00", NOON - dt.timedelta(days=1)), (1, "0:30", NOON), (2, "0:46", NOON), (3, "?", NOON), (9, None, NOON)]
    row, = durations.estimated_durations(loaded(spark, matches), games).collect()
    assert (row.id, row.playing_minutes, round(row.estimated_minutes, 9)) == (3, 40, 58)


def test_no_line_through_one_value(spark):
    games = spark.createDataFrame([game(i, n, m) for i in range(3) for n, m in ((1, 0), (2, 10))], GAMES)
    row, = durations.estimated_durations(loaded(spark, [(0, "0:20", NOON), (1, "0:30", NOON), (2, None, NOON)]), games).collect()
    assert (row.id, row.estimated_minutes) == (2, None)
