"""Bring loaded matches up to date with documents that landed after their load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.operators.matches import silver_matches
from rallyline.plans import inputs
from rallyline.plans.matches import latest_match_rows
from rallyline.session import new_run_dir, run_timestamp
from rallyline.streaming import upserts

FIELDS = [c for c in upserts.MATCH_TABLE_COLUMNS if c != "id"]


def changed_values(loaded: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per match and field whose latest landed value differs from the loaded one.

    Only documents that landed after the match's load count. Values are compared
    exactly; null differs from every text.
    """
    landed = upserts.latest_match_rows(docs).alias("d")
    newer = latest_match_rows(loaded).alias("l").join(landed, "id").where("d.landed_at > l.created_at")

    def value(field: str) -> F.Column:
        names = [F.col(f"l.{field}").alias("loaded_value"), F.col(f"d.{field}").alias("landed_value")]
        return F.struct(F.lit(field).alias("field"), *names)

    changes = newer.select("id", F.inline(F.array(*[value(f) for f in FIELDS])), "d.landed_at")
    return changes.where("NOT loaded_value <=> landed_value")


def correct_matches(loaded: DataFrame, docs: DataFrame, silver: DataFrame, target: str,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Write corrected bronze and silver match tables and the list of changes under ``target``, a new folder.

    A corrected match has one row in both tables, loaded at ``run_ts``; all other
    rows stay as they are. The changes are stored first and decide what is
    corrected, so both tables agree with the list that is returned.
    """
    changed_values(loaded, docs).write.parquet(f"{target}/changes")
    changes = docs.sparkSession.read.parquet(f"{target}/changes")
    ids, ts = changes.select("id").distinct(), run_ts or run_timestamp()
    rows = upserts.latest_match_rows(docs).join(ids, "id", "left_semi")
    loaded_at = F.greatest(F.lit(ts).cast("timestamp"), "landed_at").alias("created_at")
    fixed = rows.select("id", *FIELDS, loaded_at)
    loaded.join(ids, "id", "left_anti").unionByName(fixed).write.parquet(f"{target}/bronze")
    silver.join(ids, "id", "left_anti").unionByName(silver_matches(fixed, ts)).write.parquet(f"{target}/silver")
    return changes


def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct the loaded matches from later documents; returns every changed value."""
    loaded = inputs.match_rows(spark, base_dir)
    silver = silver_matches(loaded, run_timestamp())
    return correct_matches(loaded, inputs.match_docs(spark, base_dir), silver, new_run_dir(spark, "corrections"))
