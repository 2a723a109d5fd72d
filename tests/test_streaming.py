"""Streamed tables: final state against batch SQL, restart from a checkpoint, and replay."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rallyline.streaming import alerts, incremental, summary, upserts
from rallyline.streaming import streaming_sql as sql

from conftest import assert_same_rows


@pytest.mark.parametrize(
    "job,query",
    [
        (upserts.upsert_match_rows, sql.UPSERT_MATCH_ROWS_SQL),
        (upserts.upsert_bronze_points, sql.UPSERT_BRONZE_POINTS_SQL),
        (summary.stream_match_summary, sql.STREAM_MATCH_SUMMARY_SQL),
        (incremental.incremental_load, sql.INCREMENTAL_LOAD_SQL),
    ],
    ids=["upsert_match_rows", "upsert_bronze_points", "stream_match_summary", "incremental_load"],
)
def test_stream_final_state(spark, odd, job, query):
    assert_same_rows(job(spark, odd), query, odd)


def _land_in_slices(spark, base, name, slices):
    """Copy a table into a landing folder as several files, oldest landings first."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = spark.read.parquet(f"{base}/{name}.parquet")
    ordered = df.withColumn("_slice", F.ntile(slices).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("landed_at", "source_file")))
    parts = []
    for i in range(1, slices + 1):
        path = f"{folder}/part-{i:03d}"
        parts.append(path)
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
    return folder, parts


def test_summary_restart_equals_one_run(spark, odd):
    landing, parts = _land_in_slices(spark, odd, "match_docs", 4)
    run = tempfile.mkdtemp(prefix="summary-run-")
    # First run sees only the first two slices, then the rest lands and the job resumes.
    summary.run_stream_match_summary(spark, f"{landing}/part-00[12]/*.parquet", f"{run}/t", f"{run}/ck")
    first = summary.read_summary(spark, f"{run}/t").count()
    assert first > 0
    summary.run_stream_match_summary(spark, f"{landing}/*/*.parquet", f"{run}/t", f"{run}/ck")
    assert_same_rows(summary.read_summary(spark, f"{run}/t"), sql.STREAM_MATCH_SUMMARY_SQL, odd)
    # A rerun with nothing new changes nothing.
    summary.run_stream_match_summary(spark, f"{landing}/*/*.parquet", f"{run}/t", f"{run}/ck")
    assert_same_rows(summary.read_summary(spark, f"{run}/t"), sql.STREAM_MATCH_SUMMARY_SQL, odd)


def test_upserts_in_small_batches(spark, odd):
    landing, _ = _land_in_slices(spark, odd, "match_docs", 5)
    run = tempfile.mkdtemp(prefix="upsert-run-")
    upserts.run_upsert_match_rows(spark, f"{landing}/*/*.parquet", f"{run}/t", f"{run}/ck", max_files_per_trigger=1)
    assert_same_rows(upserts.read_match_table(spark, f"{run}/t"), sql.UPSERT_MATCH_ROWS_SQL, odd)
    landing, _ = _land_in_slices(spark, odd, "score_docs", 5)
    upserts.run_upsert_bronze_points(spark, f"{landing}/*/*.parquet", f"{run}/p", f"{run}/ckp", max_files_per_trigger=1)
    assert_same_rows(upserts.read_point_table(spark, f"{run}/p"), sql.UPSERT_BRONZE_POINTS_SQL, odd)


def test_incremental_load_restart_and_rerun(spark, odd):
    m_landing, _ = _land_in_slices(spark, odd, "match_docs", 3)
    s_landing, _ = _land_in_slices(spark, odd, "score_docs", 3)
    root = tempfile.mkdtemp(prefix="incremental-run-")
    loaded = spark.read.parquet(f"{odd}/match_rows.parquet")
    incremental.run_incremental_load(spark, f"{m_landing}/part-001/*.parquet", f"{s_landing}/part-00[12]/*.parquet", loaded, root)
    incremental.run_incremental_load(spark, f"{m_landing}/*/*.parquet", f"{s_landing}/*/*.parquet", loaded, root,
                                     max_files_per_trigger=1)
    t = incremental.IncrementalTargets(root)
    once = incremental.loaded_matches(spark, t)
    assert once.count() == once.select("id").distinct().count()
    from conftest import duck

    _, want = duck(odd, sql.INCREMENTAL_LOAD_SQL)
    assert {r["id"] for r in once.collect()} == {w[0] for w in want}
    incremental.run_incremental_load(spark, f"{m_landing}/*/*.parquet", f"{s_landing}/*/*.parquet", loaded, root)
    assert incremental.loaded_matches(spark, t).count() == once.count()
    silver_ids = spark.read.parquet(t.silver_point).select("match_id").distinct().count()
    bronze_ids = spark.read.parquet(t.bronze_point).select("match_id").distinct().count()
    assert silver_ids == bronze_ids


def test_alerts_are_key_points_once(spark, odd):
    out = alerts.stream_key_point_alerts(spark, odd)
    keys = out.select(*alerts.ALERT_KEY)
    assert keys.count() == keys.distinct().count()
    assert set(r["alert"] for r in out.select("alert").distinct().collect()) <= {"game_point", "set_point", "match_point"}
    assert out.where(F.col("leader") == 0).count() == 0


def test_alerts_match_batch_key_points(spark, odd):
    from rallyline.operators.flags import flag_points
    from rallyline.operators.latest import latest_per_key
    from rallyline.operators.points import explode_points

    out = alerts.stream_key_point_alerts(spark, odd)
    docs = spark.read.parquet(f"{odd}/score_docs.parquet").where(F.col("sets").isNotNull())
    latest = latest_per_key(docs, ["id"], ["landed_at", "source_file"])
    points = explode_points(latest, carry=["landed_at"]).withColumn("created_at", F.col("landed_at"))
    flagged = flag_points(points).where("is_game_point")
    kind = (F.when(F.col("is_match_point"), "match_point").when(F.col("is_set_point"), "set_point")
            .otherwise("game_point"))
    want = flagged.select(*alerts.ALERT_KEY[:-1], kind.alias("alert")).distinct()
    got = out.select(*alerts.ALERT_KEY)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_over_slices_are_emitted_once(spark, odd):
    landing, _ = _land_in_slices(spark, odd, "score_docs", 4)
    run = tempfile.mkdtemp(prefix="alerts-run-")
    alerts.run_key_point_alerts(spark, f"{landing}/*/*.parquet", f"{run}/a", f"{run}/ck", max_files_per_trigger=1)
    out = alerts.read_alerts(spark, f"{run}/a")
    keys = out.select(*alerts.ALERT_KEY)
    assert keys.count() == keys.distinct().count() > 0
    assert out.select("batch_id").distinct().count() > 1


def test_summary_follows_a_match_into_another_group(spark, tmp_path):
    import datetime as dt

    from rallyline import schemas

    # Made-up documents: match 1 lands as 'men', then again as 'women'; match 2 stays 'men'.
    def doc(i, category, landed, duration):
        return {"id": i, "self": f"/m/{i}", "url": f"/u/{i}", "category": category, "played_at": "2026-11-30",
                "duration": duration, "landed_at": landed, "source_file": f"f{i}-{landed:%H}"}

    t0 = dt.datetime(2026, 12, 1, 8)
    batches = [
        [doc(1, "men", t0, "01:00"), doc(2, "men", t0, "02:00")],
        [doc(1, "women", t0 + dt.timedelta(hours=2), "01:30")],
        [doc(2, "men", t0 - dt.timedelta(hours=1), "09:00")],  # older copy arriving late: no change
    ]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.LANDED_MATCH_DOCUMENT).write.parquet(f"{landing}/part-{i}")
    run = str(tmp_path / "run")
    summary.run_stream_match_summary(spark, f"{landing}/*/*.parquet", f"{run}/t", f"{run}/ck", max_files_per_trigger=1)
    got = {(r["category"], r["match_count"], r["avg_duration_minutes"]) for r in summary.read_summary(spark, f"{run}/t").collect()}
    assert got == {("men", 1, 120.0), ("women", 1, 90.0)}


def test_jobs_survive_empty_micro_batches(spark, odd, tmp_path):
    from rallyline import schemas

    def landing_with_empty_first(name, schema):
        folder = str(tmp_path / f"landing-{name}")
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/part-000")
        spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/part-001")
        return f"{folder}/*/*.parquet"

    matches = landing_with_empty_first("match_docs", schemas.LANDED_MATCH_DOCUMENT)
    scores = landing_with_empty_first("score_docs", schemas.LANDED_SCORE_DOCUMENT)
    run = str(tmp_path / "run")
    upserts.run_upsert_match_rows(spark, matches, f"{run}/m", f"{run}/ck-m", max_files_per_trigger=1)
    assert_same_rows(upserts.read_match_table(spark, f"{run}/m"), sql.UPSERT_MATCH_ROWS_SQL, odd)
    upserts.run_upsert_bronze_points(spark, scores, f"{run}/p", f"{run}/ck-p", max_files_per_trigger=1)
    assert_same_rows(upserts.read_point_table(spark, f"{run}/p"), sql.UPSERT_BRONZE_POINTS_SQL, odd)
    loaded = spark.read.parquet(f"{odd}/match_rows.parquet")
    t = incremental.run_incremental_load(spark, matches, scores, loaded, f"{run}/inc", max_files_per_trigger=1)
    assert_same_rows(incremental.loaded_matches(spark, t), sql.INCREMENTAL_LOAD_SQL, odd)
    alerts.run_key_point_alerts(spark, scores, f"{run}/a", f"{run}/ck-a", max_files_per_trigger=1)
    assert alerts.read_alerts(spark, f"{run}/a").count() > 0


@pytest.mark.parametrize(
    "job,query",
    [
        (upserts.upsert_match_rows, sql.UPSERT_MATCH_ROWS_SQL),
        (upserts.upsert_bronze_points, sql.UPSERT_BRONZE_POINTS_SQL),
        (summary.stream_match_summary, sql.STREAM_MATCH_SUMMARY_SQL),
        (incremental.incremental_load, sql.INCREMENTAL_LOAD_SQL),
    ],
    ids=["upsert_match_rows", "upsert_bronze_points", "stream_match_summary", "incremental_load"],
)
def test_second_run_goes_on(spark, tiny, tmp_path, job, query):
    job(spark, tiny, str(tmp_path))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert_same_rows(job(spark, tiny, str(tmp_path)), query, tiny)
    assert files == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
