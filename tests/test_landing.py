"""A folder of response files, some of them unusable, loaded into bronze and silver. All bodies are made up."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from rallyline.plans.landing import load_folder


def write(folder, endpoint: str, second: int, number: int, body: str | bytes) -> None:
    place = folder / f"endpoint={endpoint}" / f"received_at={second * 1_000_000}" / f"file_id={number}"
    place.mkdir(parents=True)
    (place / "response.json").write_bytes(body if isinstance(body, bytes) else body.encode())


def score(match_id: int | None, *points: str | None) -> str:
    return json.dumps({"id": match_id, "sets": [{"set_number": 1, "games": [{"game_number": 1, "game_score": "0 - 0", "points": points}]}]})


@pytest.fixture
def folder(tmp_path):
    files = tmp_path / "files"
    write(files, "matches", 5, 1, json.dumps({"data": [{"id": 1}, 7, "x", None, {"id": None}, {"id": 2}, {"id": 3}]}, indent=1))
    write(files, "matches", 6, 2, json.dumps({"matches": [{"id": 1, "category": "men"}]}))
    write(files, "matches", 7, 3, '{"data": [{"id": 4}, {"id"')
    write(files, "matches", 7, 4, b"\xff\xfe\x00broken")
    write(files, "matches", 7, 5, "{}")
    write(files, "live", 9, 9, score(1, "0:0", "15:0"))
    write(files, "live", 9, 10, score(1, "0:0", None, "15:15"))  # as late, but a greater number
    write(files, "live", 8, 11, score(1, "0:0"))
    write(files, "live", 8, 12, score(2, "40:0"))
    write(files, "live", 8, 13, score(None, "0:0"))
    write(files, "live", 8, 14, score(99, "0:0"))
    write(files, "live", 8, 15, "<html>Not found</html>")
    write(files, "live", 8, 16, " \n")
    write(files, "weather", 8, 17, "{}")
    return files


def test_bad_files_cost_no_other_rows(spark, folder, tmp_path):
    target = tmp_path / "tables"
    points = load_folder(spark, str(folder), str(target))
    assert Counter((r.match_id, r.point_number, r.point_score_team_2) for r in points.collect()) == Counter(
        [(1, 1, "0"), (1, 2, None), (1, 3, "15"), (2, 1, "0")]
    )
    unusable = {(r.path.split("file_id=")[1].split("/")[0], r.reason) for r in spark.read.parquet(f"{target}/unusable").collect()}
    assert unusable == {("3", "not_json"), ("4", "not_json"), ("5", "missing_key"), ("15", "not_json"), ("16", "null_body"),
                        ("17", "unknown_endpoint")}
    assert [r.id for r in spark.read.parquet(f"{target}/bronze/rejects").collect()] == [3]
    assert Counter(r.id for r in spark.read.parquet(f"{target}/bronze/fact_match").collect()) == {1: 2, 2: 1}
    assert spark.read.parquet(f"{target}/silver/silver_match").count() == 3

    # A folder without points, or without any file, leaves the tables as they are.
    others, nothing = tmp_path / "others", tmp_path / "nothing"
    nothing.mkdir()
    write(others, "matches", 1, 1, json.dumps({"data": [{"id": 1}]}))
    write(others, "live", 1, 2, score(1))
    for later in (others, nothing):
        assert load_folder(spark, str(later), str(target)).count() == 0
        assert spark.read.parquet(f"{target}/silver/silver_point").count() == 4


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_folder(spark, str(tmp_path / "none"), str(tmp_path / "tables"))


def test_responses_that_share_a_file(spark, tmp_path):
    files, target = tmp_path / "files", tmp_path / "tables"
    files.mkdir()
    bodies = [("matches", json.dumps({"data": [{"id": 1}, {"id": 2}]}, indent=1)), ("live", score(1, "0:0", None)), ("live", "<html>\n</html>"),
              ("live", " \n"), ("live", None), ("live", score(1, "0:0", "15:0", "30:0"))]
    lines = [json.dumps({"path": f"r{n}", "endpoint": e, "received_at": 9, "file_id": n, "body": b}) for n, (e, b) in enumerate(bodies)]
    (files / "responses.json").write_text("\n".join([*lines[:3], '{"path": "cut o', *lines[3:]]))
    points = load_folder(spark, str(files), str(target), lines=True)
    assert sorted((r.match_id, r.point_number, r.point_score_team_1) for r in points.collect()) == [(1, 1, "0"), (1, 2, "15"), (1, 3, "30")]
    unusable = {(r.path.split("/")[-1], r.reason) for r in spark.read.parquet(f"{target}/unusable").collect()}
    assert unusable == {("r2", "not_json"), ("r3", "null_body"), ("r4", "null_body"), ("responses.json", "unknown_endpoint")}
