"""Match-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from rallyline.plans import matches
from rallyline.plans import matches_sql as sql

from conftest import assert_same_rows

CASES = [
    ("duration_minutes", sql.DURATION_MINUTES_SQL, None),
    ("match_summary", sql.MATCH_SUMMARY_SQL, None),
    ("summary_export", sql.SUMMARY_EXPORT_SQL, None),
    ("matches_in_date_range", sql.MATCHES_IN_DATE_RANGE_SQL, None),
    ("matches_missing_duration", sql.MATCHES_MISSING_DURATION_SQL, None),
    ("last_played_by_category", sql.LAST_PLAYED_BY_CATEGORY_SQL, None),
    ("dedup_match_rows", sql.DEDUP_MATCH_ROWS_SQL, None),
    ("replace_table", sql.REPLACE_TABLE_SQL, None),
    ("append_table", sql.APPEND_TABLE_SQL, None),
    ("points_per_match", sql.POINTS_PER_MATCH_SQL, None),
    ("load_totals", sql.LOAD_TOTALS_SQL, None),
    ("match_lengths", sql.MATCH_LENGTHS_SQL, None),
    ("repeated_loads", sql.REPEATED_LOADS_SQL, None),
    ("tiebreak_rate_by_category", sql.TIEBREAK_RATE_BY_CATEGORY_SQL, None),
    ("daily_flag_rates", sql.DAILY_FLAG_RATES_SQL, None),
]


@pytest.mark.parametrize("name,query,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_report_matches_sql(spark, request, sample, name, query, cols):
    base = request.getfixturevalue(sample)
    assert_same_rows(getattr(matches, name)(spark, base), query, base, columns=cols)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_silver_matches(spark, request, sample):
    base = request.getfixturevalue(sample)
    out = matches.silver_matches(spark, base)
    cols = [c for c in out.columns if c != "created_at"]
    assert_same_rows(out, sql.SILVER_MATCHES_SQL, base, columns=cols)


def test_preview_is_first_five(spark, odd):
    out = matches.preview_matches(spark, odd)
    got = [(r["id"], r["created_at"]) for r in out.collect()]
    from conftest import duck

    _, want = duck(odd, "SELECT id, created_at FROM match_rows ORDER BY id, created_at LIMIT 5")
    assert [g[0] for g in got] == [w[0] for w in want]
    assert len(got) == 5


def test_second_run_replaces_the_summary(spark, tiny, odd, tmp_path):
    stored, exported = str(tmp_path / "summary"), str(tmp_path / "export")
    for base in (odd, tiny):
        matches.match_summary(spark, base, stored)
        matches.summary_export(spark, base, exported)
    assert_same_rows(spark.read.parquet(stored), sql.MATCH_SUMMARY_SQL, tiny)
    assert spark.read.option("header", True).csv(exported).count() == spark.read.parquet(stored).count()
