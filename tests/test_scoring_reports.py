"""Point-table reports against their reference SQL, on a scale sample and on the dirty sample."""

from __future__ import annotations

import pytest

from rallyline.plans import scoring
from rallyline.plans import scoring_sql as sql

from conftest import assert_same_rows

CASES = [
    ("point_flag_rates", sql.POINT_FLAG_RATES_SQL),
    ("key_points_per_match", sql.KEY_POINTS_PER_MATCH_SQL),
    ("match_points", sql.MATCH_POINTS_SQL),
    ("game_leaders", sql.GAME_LEADERS_SQL),
    ("tiebreak_deuce_flags", sql.TIEBREAK_DEUCE_FLAGS_SQL),
    ("parsed_point_scores", sql.PARSED_POINT_SCORES_SQL),
    ("set_closing_scores", sql.SET_CLOSING_SCORES_SQL),
    ("set_results", sql.SET_RESULTS_SQL),
    ("match_results", sql.MATCH_RESULTS_SQL),
    ("comeback_matches", sql.COMEBACK_MATCHES_SQL),
    ("scoreline_distribution", sql.SCORELINE_DISTRIBUTION_SQL),
    ("deuce_games_per_match", sql.DEUCE_GAMES_PER_MATCH_SQL),
    ("repeated_point_scores", sql.REPEATED_POINT_SCORES_SQL),
    ("point_sequence", sql.POINT_SEQUENCE_SQL),
    ("longest_games", sql.LONGEST_GAMES_SQL),
    ("score_quality_report", sql.SCORE_QUALITY_REPORT_SQL),
    ("dedup_bronze_points", sql.DEDUP_BRONZE_POINTS_SQL),
    ("scan_point_table", sql.SCAN_POINT_TABLE_SQL),
    ("set_point_conversion", sql.SET_POINT_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_report_matches_sql(spark, request, sample, name, query):
    base = request.getfixturevalue(sample)
    assert_same_rows(getattr(scoring, name)(spark, base), query, base)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_silver_points_match_sql(spark, request, sample):
    base = request.getfixturevalue(sample)
    out = scoring.silver_points(spark, base)
    cols = [c for c in out.columns if c != "created_at"]
    assert_same_rows(out, sql.SCORED_POINTS_SQL, base, columns=cols)
    assert out.select("created_at").distinct().count() == 1


def test_quantiles_within_one_percent(spark, sf001):
    from conftest import duck

    row = scoring.points_per_match_quantiles(spark, sf001).first()
    _, ns = duck(
        sf001,
        "SELECT n FROM (SELECT match_id, count(*) n FROM (SELECT DISTINCT match_id, set_number, game_number,"
        " point_number FROM point_rows) GROUP BY match_id) ORDER BY n",
    )
    values = [r[0] for r in ns]
    assert row["matches"] == len(values)
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        ranks = [i for i, v in enumerate(values) if v == got]
        target = q * len(values)
        assert ranks and min(abs(r - target) for r in ranks + [ranks[-1] + 1]) <= 0.01 * len(values) + 1
