"""Corrections of loaded matches, and the use of courts."""

from __future__ import annotations

import pytest
from rallyline.plans import corrections, corrections_sql, documents, documents_sql

from conftest import assert_same_rows


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_court_usage(spark, request, sample):
    base = request.getfixturevalue(sample)
    assert_same_rows(documents.court_usage(spark, base), documents_sql.COURT_USAGE_REFERENCE_SQL, base)


def test_corrections_match_sql(spark, sf001):
    assert_same_rows(corrections.apply_corrections(spark, sf001), corrections_sql.APPLY_CORRECTIONS_SQL, sf001)
