"""Round trips through storage: landed JSON feeds, the CSV export, replace and append."""

from __future__ import annotations

import csv
import glob

from rallyline import schemas
from rallyline.operators.points import explode_points

DOC_COLUMNS = [f.name for f in schemas.MATCH_DOCUMENT.fields]


def test_read_query_over_named_frames(spark, odd):
    from rallyline.sources.tables import read_query

    rows = spark.read.parquet(f"{odd}/match_rows.parquet")
    out = read_query(spark, "SELECT id, count(*) AS n FROM loaded GROUP BY id HAVING count(*) > 1", {"loaded": rows})
    want = rows.groupBy("id").count().where("count > 1").count()
    assert out.count() == want


def test_range_scan_keeps_every_row(spark, tmp_path):
    from rallyline.sources.tables import even_cut_points, range_predicates, scan_in_ranges

    # Made-up rows: null ids, repeats, a wide spread and a single hot id.
    rows = [(None, "a"), (None, "a"), (-5, "b"), (0, "c"), (7, "d"), (7, "d"), (1_000_000, "e")] + [(42, "h")] * 50
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "match_id long, v string").write.parquet(path)
    frame = spark.read.parquet(path)
    for n in (1, 2, 3, 8, 64):
        out = scan_in_ranges(frame, "match_id", n)
        assert out.exceptAll(frame).count() == 0 and frame.exceptAll(out).count() == 0
    assert even_cut_points(5, 6, 8) == []
    assert range_predicates("x", []) == ["1 = 1"]
    single = spark.createDataFrame([(3, "z")] * 4, "match_id long, v string")
    assert scan_in_ranges(single, "match_id", 8).count() == 4


def test_flatten_records_depths(spark):
    from rallyline.operators.documents import flatten_records

    df = spark.createDataFrame([(1, {"a": {"b": 2, "c": None}, "d": [1, 2]})], "id int, s struct<a: struct<b: int, c: string>, d: array<int>>")
    assert flatten_records(df).columns == ["id", "s_a_b", "s_a_c", "s_d"]
    assert flatten_records(df, max_level=1).columns == ["id", "s_a", "s_d"]
    assert flatten_records(df, sep=".").first()["s.a.b"] == 2
    nulls = spark.createDataFrame([(1, None)], "id int, s struct<a: struct<b: int>>")
    assert flatten_records(nulls).first()["s_a_b"] is None


def test_read_table_with_declared_schema(spark, odd):
    from rallyline import schemas
    from rallyline.sources.tables import read_table

    rows = read_table(spark, odd, "match_rows", schemas.BRONZE_MATCH)
    assert rows.schema.fieldNames() == [f.name for f in schemas.BRONZE_MATCH.fields]
    assert rows.count() == spark.read.parquet(f"{odd}/match_rows.parquet").count()


def test_range_scan_reads_the_table_once(spark, odd):
    from rallyline.sources.tables import scan_in_ranges

    frame = spark.read.parquet(f"{odd}/point_rows.parquet")
    ranged = scan_in_ranges(frame, "match_id", 4)
    assert ranged._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert ranged.rdd.getNumPartitions() == 4


def test_point_ranges_stay_small(spark, tmp_path):
    from rallyline.plans.scoring import scan_point_table

    # Made-up rows: one match holds most of them.
    points = spark.range(4000).selectExpr("IF(id < 3000, 7, id) AS match_id", "timestamp_micros(id) AS created_at")
    points.write.parquet(f"{tmp_path}/point_rows.parquet")
    ranged = scan_point_table(spark, str(tmp_path), range_rows=200)
    sizes = ranged.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 4000 and max(sizes) < 600
