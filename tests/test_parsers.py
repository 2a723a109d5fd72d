"""Score parsers against Python's regular expressions on random odd strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rallyline.functions import scoring, text

ALPHABET = list("0145 :-A\tna6\x0b")
texts = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=9), min_size=20, max_size=60)


def _python_point(s):
    m = re.match(scoring.POINT_SCORE_PATTERN, s) if s is not None else None
    if not m:
        return (None, None)
    return tuple(None if g in ("", "nan") else g for g in m.groups())


def _python_game(s):
    m = re.match(scoring.GAME_SCORE_PATTERN, s) if s is not None else None
    if not m:
        return (None, None)
    return tuple(int(g) if int(g) < 2**31 else None for g in m.groups())


def _python_minutes(s):
    if s is None:
        return None
    parts = s.split(":")
    if len(parts) < 2:
        return None
    vals = [re.match(r"^\s*(\d+)\s*$", p) for p in parts[:2]]
    if not all(vals):
        return None
    return float(int(vals[0].group(1)) * 60 + int(vals[1].group(1)))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        scoring.point_score_team("s", 1).alias("p1"),
        scoring.point_score_team("s", 2).alias("p2"),
        scoring.game_score_team("s", 1).alias("g1"),
        scoring.game_score_team("s", 2).alias("g2"),
        text.duration_minutes("s").alias("m"),
    ).collect()
    for r in out:
        assert (r["p1"], r["p2"]) == _python_point(r["s"]), r["s"]
        assert (r["g1"], r["g2"]) == _python_game(r["s"]), r["s"]
        assert r["m"] == _python_minutes(r["s"]), r["s"]
