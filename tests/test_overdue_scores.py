"""Alerts for scores that do not arrive in time, with late, repeated and replayed documents and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.streaming import overdue
from rallyline.streaming.streaming_sql import OVERDUE_SCORES_SQL

from conftest import assert_same_rows

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def land(spark, folder, schema, rows: list[dict]) -> None:
    """Made-up documents, each landed some hours after the start."""
    values = [{**dict.fromkeys(schema.fieldNames()), **r, "landed_at": START + dt.timedelta(hours=r["landed_at"])} for r in rows]
    spark.createDataFrame([tuple(v[n] for n in schema.fieldNames()) for v in values], schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_alerts_follow_both_feeds_across_restarts(spark, tmp_path):
    found = {}

    def after(matches: list[tuple], scores: list[tuple]) -> dict:
        land(spark, tmp_path / "matches", schemas.LANDED_MATCH_DOCUMENT, [{"id": i, "landed_at": h} for i, h in matches])
        land(spark, tmp_path / "scores", schemas.LANDED_SCORE_DOCUMENT, [{"id": i, "landed_at": h, "sets": s} for i, h, s in scores])
        for _ in range(2):  # the second run finds nothing new
            overdue.run_overdue_scores(spark, f"{tmp_path}/matches/*.parquet", f"{tmp_path}/scores/*.parquet", f"{tmp_path}/table",
                                       f"{tmp_path}/progress", max_files_per_trigger=1)
        rows = overdue.read_overdue(spark, f"{tmp_path}/table").select("id", *[
            ((F.unix_seconds(c) - int(START.timestamp())) / 3600).cast("int").alias(c) for c in ("known_at", "due_at", "scores_at")
        ]).collect()
        found.update(now={r.id: tuple(r)[1:] for r in rows})
        return found["now"]

    assert after([(1, 0), (2, 0), (3, 10), (4, 5)], [(2, 72, []), (9, 1, [])]) == {}
    # Match 1 is exactly due at the latest landing; documents without sets are no scores.
    assert after([(5, 60)], [(1, 70, None)]) == {}
    assert after([(5, 61)], [(4, 73, [])]) == {1: (0, 72, None)}
    # Scores of match 1 come late; time runs out for match 3, of which nothing new lands.
    assert after([(6, 90)], [(1, 80, [])]) == {1: (0, 72, 80), 3: (10, 82, None)}
    # Older documents land late: match 3 was in time after all, match 4 was known much earlier.
    assert after([(4, 0), (7, 91)], [(3, 50, [])]) == {1: (0, 72, 80), 4: (0, 72, 73)}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    columns = "id long, known_at timestamp, scores_at timestamp, last_at timestamp"
    hours = [START + dt.timedelta(hours=h) for h in (0, 100)]
    first, second = ([(1, hours[0], None, hours[0])], [(2, hours[1], None, hours[1])])
    for number, rows in ((0, first), (1, second), (1, second)):
        overdue.judge_batch(spark.createDataFrame(rows, columns), str(tmp_path), number)
    assert [r.id for r in overdue.read_overdue(spark, str(tmp_path)).collect()] == [1]
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 3


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_alerts_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(overdue.stream_overdue_scores(spark, base), OVERDUE_SCORES_SQL, base)
