"""Stored points lie in playing order without a sort of the points themselves. All documents are made up."""

from __future__ import annotations

import datetime as dt

from rallyline import schemas
from rallyline.operators.points import explode_points
from rallyline.plans.documents import bronze_points_from_docs
from rallyline.streaming import upserts
from rallyline.streaming.alerts import key_point_alerts

PLACE = ["match_id", "set_number", "game_number", "point_number"]


def landed(spark, *docs):
    rows = [{"id": i, "landed_at": dt.datetime(2024, 1, 1), "source_file": "f", "sets": sets} for i, sets in docs]
    return spark.createDataFrame(rows, schemas.LANDED_SCORE_DOCUMENT).coalesce(1)


def a_set(number, *games):
    return {"set_number": number, "games": [{"game_number": g, "game_score": f"{g} - 0", "points": p} for g, p in games]}


def test_documents_in_any_order_give_points_in_order(spark):
    docs = landed(
        spark,
        (2, [a_set(2, (1, ["0:0"])), a_set(1, (2, ["0:0", None, "15:0"]), (1, ["0:15"])), None, a_set(None, (1, ["40:0"]))]),
        (1, [a_set(1, (None, ["0:0"]), (3, []), (2, None)), {"set_number": 3, "games": None}]),
        (0, None),
    )
    got = [tuple(r) for r in explode_points(docs, in_order=True).select(*PLACE, "game_score_start", "point_score_start").collect()]
    assert [r[:4] for r in got] == sorted((r[:4] for r in got), key=lambda r: [-1 if x is None else x for x in r])
    want = explode_points(docs).select(*PLACE, "game_score_start", "point_score_start").collect()
    assert sorted(map(repr, got)) == sorted(repr(tuple(r)) for r in want) and len(got) == 7


def sorts_points(points) -> bool:
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    return "Sort [" in plan[: plan.index("Generate")]


def test_points_are_not_sorted_one_by_one(spark):
    docs = landed(spark, (1, [a_set(1, (1, ["0:0"]))]))
    assert not sorts_points(bronze_points_from_docs(docs.select("id"), docs, dt.datetime(2024, 1, 1)))


def test_streamed_points_are_not_sorted_one_by_one(spark, tmp_path, monkeypatch):
    written, write = {}, upserts.write_batch

    def noted(frame, path, batch_id):
        written[path.split("/")[-1]] = frame
        write(frame, path, batch_id)

    monkeypatch.setattr(upserts, "write_batch", noted)
    docs = landed(spark, (1, [a_set(1, (2, ["0:0"]), (1, ["0:0", "15:0"]))])).select("id", "landed_at", "source_file", "sets")
    upserts.write_point_batch(docs, str(tmp_path), 0)
    assert not sorts_points(written["points"])
    assert upserts.read_point_table(spark, str(tmp_path)).count() == 3


def test_alerts_find_set_scores_without_the_points(spark):
    docs = landed(spark, (1, [a_set(1, (1, ["0:0", "40:0"]))]))
    found = key_point_alerts(docs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1
    assert [(r.game_number, r.point_number, r.alert) for r in found.collect()] == [(1, 2, "game_point")]
