"""Landed-document jobs against their reference SQL."""

from __future__ import annotations

import pytest

from rallyline.plans import documents
from rallyline.plans import documents_sql as sql

from conftest import assert_same_rows, duck

CASES = [
    ("flatten_match_docs", sql.FLATTEN_MATCH_DOCS_SQL, None),
    ("team_sides", sql.TEAM_SIDES_SQL, None),
    ("side_conflicts", sql.SIDE_CONFLICTS_SQL, None),
    ("explode_points", sql.EXPLODE_POINTS_SQL, None),
    ("latest_score_docs", sql.LATEST_SCORE_DOCS_SQL, None),
    ("missing_score_docs", sql.MISSING_SCORE_DOCS_SQL, None),
    ("orphan_score_docs", sql.ORPHAN_SCORE_DOCS_SQL, None),
    ("union_point_batches", sql.UNION_POINT_BATCHES_SQL, None),
    ("live_scoreboard", sql.LIVE_SCOREBOARD_SQL, None),
    ("doc_versions", sql.DOC_VERSIONS_SQL, None),
    ("late_arrivals", sql.LATE_ARRIVALS_SQL, None),
    ("yesterdays_matches", sql.YESTERDAYS_MATCHES_SQL, None),
    ("player_match_counts", sql.PLAYER_MATCH_COUNTS_SQL, None),
    ("pair_records", sql.PAIR_RECORDS_SQL, None),
    ("player_category_records", sql.PLAYER_CATEGORY_RECORDS_SQL, None),
]

RUN_TIME_CASES = [
    ("bronze_point_rows", sql.BRONZE_POINT_ROWS_SQL),
    ("bronze_ingest", sql.BRONZE_INGEST_SQL),
    ("full_refresh", sql.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("name,query,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_job_matches_sql(spark, request, sample, name, query, cols):
    base = request.getfixturevalue(sample)
    assert_same_rows(getattr(documents, name)(spark, base), query, base, columns=cols)


@pytest.mark.parametrize("name,query", RUN_TIME_CASES, ids=[c[0] for c in RUN_TIME_CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_loads_match_sql(spark, request, sample, name, query):
    base = request.getfixturevalue(sample)
    out = getattr(documents, name)(spark, base)
    cols = [c for c in out.columns if c != "created_at"]
    assert_same_rows(out, query, base, columns=cols)
    assert out.select("created_at").distinct().count() <= 1


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_approx_distinct_players_within_five_percent(spark, request, sample):
    base = request.getfixturevalue(sample)
    got = {r["category"]: (r["distinct_players"], r["matches"]) for r in documents.approx_distinct_players_by_category(spark, base).collect()}
    _, exact = duck(base, sql.APPROX_DISTINCT_PLAYERS_EXACT_SQL)
    want = {r[0]: (r[1], r[2]) for r in exact}
    assert got.keys() == want.keys()
    for cat, (players, matches) in want.items():
        assert got[cat][1] == matches
        assert abs(got[cat][0] - players) <= 0.05 * players
