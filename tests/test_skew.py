"""A set with very many rows (copies of a re-polled match) is split across tasks; results do not change."""

from __future__ import annotations

from pyspark.sql import functions as F

from rallyline.operators import flags

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "32"}


def _with_conf(spark, conf, fn):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_largest_match_spreads_over_tasks(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/point_rows.parquet")
    largest = pts.groupBy("match_id").count().orderBy(F.desc("count"), "match_id").first()
    cols = [c for c in flags.SILVER_POINT_COLUMNS if c != "created_at"]

    def tasks_holding_largest():
        spread = flags.flag_points(pts, spread_rows=500)
        rows = spread.where(F.col("match_id") == largest["match_id"])
        return rows.select(F.spark_partition_id().alias("p")).distinct().count()

    assert _with_conf(spark, NO_COALESCE, tasks_holding_largest) >= 4
    spread = flags.flag_points(pts, spread_rows=500).select(*cols)
    whole = flags.flag_points(pts, spread_rows=10**12).select(*cols)
    assert spread.count() == pts.count()
    assert spread.exceptAll(whole).count() == 0 and whole.exceptAll(spread).count() == 0


def test_null_set_numbers_spread_too(spark, odd):
    pts = spark.read.parquet(f"{odd}/point_rows.parquet")
    cols = [c for c in flags.SILVER_POINT_COLUMNS if c != "created_at"]
    spread = flags.flag_points(pts, spread_rows=50).select(*cols)
    whole = flags.flag_points(pts).select(*cols)
    assert spread.exceptAll(whole).count() == 0 and whole.exceptAll(spread).count() == 0
