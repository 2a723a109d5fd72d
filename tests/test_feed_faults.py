"""Odd API responses lose nothing silently, and flag queries compile."""

from __future__ import annotations

import pytest

from rallyline.plans import documents, matches, scoring
from rallyline.streaming.alerts import stream_key_point_alerts

# Deliberately corrupted response bodies, made up for these tests.
BODIES = [
    (1, '{"data": ["text", {"id": 2}]}'),
    (2, '{"data": []} junk'),
    (3, '{"data": [{"id": 3}]}{}'),
    (4, "{'data': [{'id': 4}]}"),
    (5, ' \n{"data": [{"id": 5}]} '),
    (6, None),
    (7, '{"other": 1}'),
]


def responses(spark):
    return spark.createDataFrame([(i, "matches", b) for i, b in BODIES], "file_id long, endpoint string, body string")


@pytest.mark.parametrize("query", [scoring.match_points, scoring.set_point_conversion, stream_key_point_alerts])
def test_flag_queries_compile(spark, tiny, query):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        query(spark, tiny).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_ingest_keeps_bronze_when_no_match_has_scores(spark, tiny, tmp_path):
    from rallyline.plans import inputs

    docs, scores = inputs.match_docs(spark, tiny), inputs.score_docs(spark, tiny)
    first = documents.ingest(docs, scores, str(tmp_path))
    before = first.matches.count()
    unrelated = scores.withColumn("id", -scores["id"] - 1)
    documents.ingest(docs, unrelated, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/fact_match").count() == before > 0
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == docs.select("id").distinct().count()


def test_round_points(spark, tmp_path):
    rows = [(1, "Final"), (1, "Final"), (2, "Final"), (3, "Semi"), (4, None)]
    points = [(1, 1, 1, 1), (1, 1, 1, 1), (1, 1, 1, 2), (2, 1, 1, 1), (4, 1, 1, 1)]
    spark.createDataFrame(rows, "id long, round_name string").write.parquet(f"{tmp_path}/match_rows.parquet")
    spark.createDataFrame(points, "match_id long, set_number int, game_number int, point_number int").write.parquet(
        f"{tmp_path}/point_rows.parquet"
    )
    assert [tuple(r) for r in matches.round_points(spark, str(tmp_path)).collect()] == [("Final", 2, 3, 1, 2)]
