"""Bronze ingest and API-response parsing on small hand-built inputs.

Every document, name and body below is made up for the test; the truncated
and HTML bodies are deliberately corrupted payloads.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rallyline import schemas
from rallyline.plans import documents

T0 = dt.datetime(2026, 12, 1, 9, 0, 0)


def _match_doc(i, landed, played="2026-11-30", status="finished", team_1=None, team_2=None):
    return {
        "id": i, "self": f"/m/{i}", "name": None, "url": f"/u/{i}", "category": "men", "round": 1,
        "round_name": "Final", "index": 1, "played_at": played, "schedule_label": None, "court": "C1",
        "court_order": 1, "status": status, "score": "withheld", "winner": "withheld", "started_time": None,
        "duration": "01:30",
        "players": {"team_1": team_1, "team_2": team_2},
        "connections": None, "landed_at": landed, "source_file": f"f{i}-{landed:%d}",
    }


def _score_doc(i, landed, sets):
    return {"id": i, "self": f"/s/{i}", "channel": f"c{i}", "sets": sets, "connections": None,
            "landed_at": landed, "source_file": f"s{i}-{landed:%d}"}


def _set(number, games):
    return {"set_number": number, "games": [{"game_number": g, "game_score": s, "points": p} for g, s, p in games]}


def _player(pid, name, side):
    return {"id": pid, "self": f"/p/{pid}", "name": name, "side": side, "connections": {"pair": "/pairs/1-2"}}


def _frames(spark):
    later = T0 + dt.timedelta(days=2)
    team = [_player(1, "Ana Test", "backhand"), _player(2, "Bea Test", "drive")]
    match_docs = [
        _match_doc(1, T0, team_1=team, team_2=[]),
        _match_doc(2, T0),
        _match_doc(3, T0),
        _match_doc(4, T0, status="live"),
        _match_doc(4, later, status="finished"),
        _match_doc(6, T0),
    ]
    score_docs = [
        _score_doc(1, T0, [_set(1, [(1, "0 - 0", ["0:0", "15:0"]), (2, "1 - 0", [])])]),
        _score_doc(3, T0, None),
        _score_doc(4, T0, [_set(1, [(1, "0 - 0", ["0:0"])])]),
        _score_doc(4, later, [_set(1, [(1, "0 - 0", ["0:0", None])]), _set(2, [(1, "0 - 0", ["0:0"])])]),
        _score_doc(5, T0, [_set(1, [(1, "0 - 0", ["0:0"])])]),
        _score_doc(6, T0, []),
    ]
    return (
        spark.createDataFrame(match_docs, schemas.LANDED_MATCH_DOCUMENT),
        spark.createDataFrame(score_docs, schemas.LANDED_SCORE_DOCUMENT),
    )


def test_ingest_cases(spark, tmp_path):
    match_docs, score_docs = _frames(spark)
    result = documents.ingest(match_docs, score_docs, str(tmp_path / "bronze"), run_ts=T0)
    matches = result.matches.collect()
    assert sorted(r["id"] for r in matches) == [1, 4, 4, 6]
    first = next(r for r in matches if r["id"] == 1)
    assert (first["team_1_backhand"], first["team_1_drive"], first["team_2_backhand"]) == ("Ana Test", "Bea Test", None)
    points = sorted(
        (r["match_id"], r["set_number"], r["game_number"], r["point_number"], r["point_score_start"])
        for r in result.points.collect()
    )
    assert points == [
        (1, 1, 1, 1, "0:0"), (1, 1, 1, 2, "15:0"),
        (4, 1, 1, 1, "0:0"), (4, 1, 1, 2, None), (4, 2, 1, 1, "0:0"),
    ]
    assert sorted(r["id"] for r in result.rejects.collect()) == [2, 3]
    assert {r["created_at"] for r in result.points.collect()} == {T0}
    assert result.counts == {"point_rows": 5, "match_rows": 4}


def test_empty_feed_writes_nothing(spark, tmp_path):
    empty_matches = spark.createDataFrame([], schemas.LANDED_MATCH_DOCUMENT)
    empty_scores = spark.createDataFrame([], schemas.LANDED_SCORE_DOCUMENT)
    result = documents.ingest(empty_matches, empty_scores, str(tmp_path / "bronze"))
    assert result.matches.count() == 0 and result.points.count() == 0
    assert not (tmp_path / "bronze").exists()
    assert result.matches.columns == [f.name for f in schemas.BRONZE_MATCH.fields]
    assert result.counts == {"point_rows": 0, "match_rows": 0}


def test_incremental_ingest_appends(spark, tmp_path):
    match_docs, score_docs = _frames(spark)
    target = str(tmp_path / "bronze")
    documents.ingest(match_docs, score_docs, target, run_ts=T0)
    again = documents.ingest(match_docs.where(F.col("id") == 1), score_docs, target, incremental=True, run_ts=T0)
    assert again.matches.where(F.col("id") == 1).count() == 2


def _feed(spark, rows):
    return spark.createDataFrame(
        [(i, f"/landing/{i}.json", ep, T0, body) for i, (ep, body) in enumerate(rows)], schemas.FEED_FILE
    )


def _doc_json(i, teams=True):
    doc = {"id": i, "played_at": "2026-11-30", "category": "women", "round_name": "Semi", "status": "finished",
           "duration": "01:10", "connections": {"tournament": "/t/9"}}
    if teams:
        doc["players"] = {"team_1": [{"id": 7, "name": "Cora Test", "side": "drive"}], "team_2": None}
    return doc


BODIES = [
    ("matches", json.dumps({"data": [_doc_json(10), _doc_json(11, teams=False)], "meta": {}})),
    ("matches", json.dumps({"matches": [_doc_json(12)]})),
    ("matches", json.dumps({"data": None, "matches": [_doc_json(13)]})),
    ("matches", "  \n" + json.dumps({"data": [_doc_json(14)]}) + "\n"),
    ("matches", json.dumps({"data": [_doc_json(15)]})[:25]),
    ("matches", "<html><body>502 Bad Gateway</body></html>"),
    ("matches", json.dumps({"error": "rate limited", "retry_after": 5})),
    ("matches", None),
    ("live", json.dumps({"id": 20, "sets": [{"set_number": 1, "games": [{"game_number": 1, "game_score": "0 - 0",
                                                                          "points": ["0:0", None]}, {"game_number": 2}]},
                                              {"set_number": 2}]})),
    ("live", json.dumps({"id": 21, "self": "/s/21"})),
    ("live", json.dumps({"id": 22, "sets": None})),
    ("live", json.dumps({"id": None, "sets": []})),
    ("players", json.dumps({"data": [{"id": 7, "name": "Cora Test ", "side": "DRIVE", "connections": None}]})),
    ("players", json.dumps({"error": "rate limited"})),
]


def test_strict_ingest_names_rejects_and_writes_nothing(spark, tmp_path):
    import pytest

    match_docs, score_docs = _frames(spark)
    with pytest.raises(ValueError, match=r"\[2, 3\]"):
        documents.ingest(match_docs, score_docs, str(tmp_path / "bronze"), fail_on_rejects=True)
    assert not (tmp_path / "bronze").exists()
    ok = documents.ingest(match_docs.where(F.col("id").isin(1, 4)), score_docs, str(tmp_path / "b2"), fail_on_rejects=True)
    assert ok.counts["match_rows"] == 3
