"""Jobs and reports over the bronze match table, alone or with the point table.

Where a report needs both tables, the point table is first aggregated to one
row per match (combined on the map side), and only those per-match rows are
joined with the match rows. No point row is ever shuffled for these joins,
so a match with a very large share of the points costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.functions.text import duration_minutes as minutes_of
from rallyline.functions.text import iso_date
from rallyline.operators import flags, sets
from rallyline.operators import matches as match_ops
from rallyline.operators.latest import latest_per_key
from rallyline.plans import inputs
from rallyline.plans.matches_sql import ROUND_POINTS_SQL
from rallyline.session import new_run_dir, run_timestamp
from rallyline.sources.sinks import export_csv, write_append, write_replace
from rallyline.sources.tables import read_query

AS_OF = "2027-01-01"
WITHHELD = "withheld"  # what the feed shows in place of a result
FLAG_COLUMNS = ["is_tiebreak", "is_deuce", "is_game_point", "is_set_point", "is_match_point"]


def latest_match_rows(matches: DataFrame) -> DataFrame:
    """Undo repeated appends: each id's row with the greatest load time (ties: greatest other columns)."""
    return latest_per_key(matches, ["id"], ["created_at"])


# --- silver and summary ---------------------------------------------------------


def build_silver_matches(matches: DataFrame, target: str | None = None, run_ts=None) -> DataFrame:
    silver = match_ops.silver_matches(matches, run_ts or run_timestamp())
    if target is None or not write_replace(silver, target, probe=matches):
        return silver
    return silver.sparkSession.read.parquet(target)


def silver_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze match rows to silver, stored: typed play date, duration in minutes, fresh load time."""
    return build_silver_matches(inputs.match_rows(spark, base_dir), new_run_dir(spark, "silver_matches"))


def build_match_summary(matches: DataFrame, as_of: str | dt.date = AS_OF, target: str | None = None) -> DataFrame:
    summary = match_ops.daily_summary(matches, as_of)
    if target is None or not write_replace(summary, target):
        return summary
    return summary.sparkSession.read.parquet(target)


def match_summary(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Daily summary per category, stored in place of the previous one in ``target`` (default: in a new folder)."""
    return build_match_summary(inputs.match_rows(spark, base_dir), AS_OF, target or new_run_dir(spark, "match_summary"))


def summary_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The daily summary exported as a CSV with a header and blanks for nulls; returns the exported text.

    It replaces the export in the folder ``target``; without one, it gets a new folder.
    """
    summary = match_ops.daily_summary(inputs.match_rows(spark, base_dir), AS_OF)
    return export_csv(summary, target or new_run_dir(spark, "summary_export"))


# --- row selections -------------------------------------------------------------


def duration_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded match row's duration text in minutes."""
    rows = inputs.match_rows(spark, base_dir)
    return rows.select("id", "created_at", "duration", minutes_of("duration").alias("duration_minutes"))


def matches_in_date_range(spark: SparkSession, base_dir: str, lo: str = "2026-10-01", hi: str = "2026-10-31") -> DataFrame:
    """Loaded match rows played between two dates, both inclusive."""
    return match_ops.played_between(inputs.match_rows(spark, base_dir), lo, hi)


def matches_missing_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded match rows that have no duration at all."""
    rows = inputs.match_rows(spark, base_dir)
    return rows.where(F.col("duration").isNull()).select("id", "played_at", "category", "created_at")


def last_played_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest day of play per category, compared exactly."""
    return match_ops.last_played(inputs.match_rows(spark, base_dir), ["category"])


def preview_matches(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first five loaded match rows by id, then load time (a top-k, not a full sort)."""
    return inputs.match_rows(spark, base_dir).orderBy("id", "created_at").limit(n)


def dedup_match_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest loaded row of each match."""
    return latest_match_rows(inputs.match_rows(spark, base_dir))


def restored_results(matches: DataFrame, points: DataFrame) -> DataFrame:
    """``id, score, winner, restored`` of each match; what the feed withholds is told from the recorded points."""

    def withheld(column: str) -> Column:
        return F.col(f"m.{column}").isNull() | (F.col(f"m.{column}") == WITHHELD)

    played = sets.final_scores(points).alias("p")
    joined = latest_match_rows(matches).alias("m").join(played, F.col("m.id") == F.col("p.match_id"), "left")
    texts = [F.when(withheld(c), F.col(f"p.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in ("score", "winner")]
    filled = [withheld(c) & F.col(f"p.{c}").isNotNull() for c in ("score", "winner")]
    return joined.select("m.id", *texts, (filled[0] | filled[1]).alias("restored"))


def restore_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final score and winner of every loaded match, filled in from its points where the feed withholds them."""
    return restored_results(inputs.match_rows(spark, base_dir), inputs.point_rows(spark, base_dir))


# --- stored-table round trips -------------------------------------------------


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a stored table with the match rows and read it back; an empty frame would leave it alone."""
    rows = inputs.match_rows(spark, base_dir)
    target = new_run_dir(spark, "replace_table")
    # Earlier contents: every row under another load time, so any leftover would show.
    write_replace(rows.withColumn("created_at", F.lit(run_timestamp()).cast("timestamp")), target)
    write_replace(rows.where(F.lit(False)), target)
    write_replace(rows, target)
    return spark.read.parquet(target)


def append_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the 2026 rows to a stored copy of the match rows and read the table back."""
    rows = inputs.match_rows(spark, base_dir)
    target = new_run_dir(spark, "append_table")
    write_replace(rows, target)
    write_append(rows.where(F.col("played_at").startswith("2026")), target)
    return spark.read.parquet(target)


# --- matches with their points ------------------------------------------------


def point_counts(points: DataFrame) -> DataFrame:
    """Point rows per match id, every load counted."""
    return points.groupBy("match_id").agg(F.count(F.lit(1)).alias("point_rows"))


def points_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point rows per loaded match (0 when none) and how many times the match was loaded."""
    loads = inputs.match_rows(spark, base_dir).groupBy("id").agg(F.count(F.lit(1)).alias("load_count"))
    counts = point_counts(inputs.point_rows(spark, base_dir))
    joined = loads.join(counts, loads["id"] == counts["match_id"], "left")
    return joined.select("id", F.coalesce("point_rows", F.lit(0)).alias("point_count"), "load_count")


def round_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round: matches with points, their points (copies counted once), and the fewest and most in a match."""
    views = {"match_rows": inputs.match_rows(spark, base_dir), "point_rows": inputs.point_rows(spark, base_dir)}
    return read_query(spark, ROUND_POINTS_SQL, views)


def load_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match rows, distinct matches, point rows, and point rows whose match is unknown."""
    loads = inputs.match_rows(spark, base_dir).groupBy("id").agg(F.count(F.lit(1)).alias("loads"))
    counts = point_counts(inputs.point_rows(spark, base_dir))
    joined = loads.join(counts, loads["id"] == counts["match_id"], "full_outer")
    return joined.agg(
        F.coalesce(F.sum("loads"), F.lit(0)).alias("match_rows_count"),
        F.count("loads").alias("distinct_matches"),
        F.coalesce(F.sum("point_rows"), F.lit(0)).alias("point_rows_count"),
        F.coalesce(F.sum(F.when(F.col("loads").isNull(), F.col("point_rows"))), F.lit(0)).alias("orphan_point_rows"),
    )


def match_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each match's duration against its number of recorded point positions."""
    latest = latest_match_rows(inputs.match_rows(spark, base_dir)).select(
        "id", minutes_of("duration").alias("duration_minutes")
    )
    points = inputs.point_rows(spark, base_dir)
    positions = (
        points.select("match_id", "set_number", "game_number", "point_number")
        .distinct()
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = latest.join(positions, latest["id"] == positions["match_id"], "left")
    pp = F.coalesce(F.col("n"), F.lit(0))
    dm = F.col("duration_minutes")
    per_100 = F.when(dm.isNotNull() & (dm != 0) & (pp != 0), 100 * dm / pp)
    return joined.select("id", "duration_minutes", pp.alias("point_positions"), per_100.alias("minutes_per_100_points"))


def repeated_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches that earlier appends loaded more than once, with their point rows over all loads."""
    loads = (
        inputs.match_rows(spark, base_dir)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("load_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("load_count") > 1)
    )
    counts = point_counts(inputs.point_rows(spark, base_dir))
    joined = loads.join(counts, loads["id"] == counts["match_id"], "left")
    return joined.select(
        "id", "load_count", "first_created_at", "last_created_at",
        F.coalesce("point_rows", F.lit(0)).alias("point_rows_count"),
    )


def latest_match_info(matches: DataFrame) -> DataFrame:
    """Category and day of play from each match's latest loaded row."""
    return latest_match_rows(matches).select("id", "category", iso_date("played_at").alias("played_at"))


def daily_flag_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of play: point rows and the unrounded percentage of each key-point flag."""
    flagged = flags.flag_points(inputs.point_rows(spark, base_dir), 2)
    per_match = flagged.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col(f), 1)).alias(f) for f in FLAG_COLUMNS]
    )
    info = latest_match_info(inputs.match_rows(spark, base_dir)).where(F.col("played_at").isNotNull())
    joined = per_match.join(info, per_match["match_id"] == info["id"])
    daily = joined.groupBy("played_at").agg(F.sum("n").alias("point_rows_count"), *[F.sum(f).alias(f) for f in FLAG_COLUMNS])
    names = ["tiebreak_pct", "deuce_pct", "game_point_pct", "set_point_pct", "match_point_pct"]
    return daily.select(
        "played_at",
        "point_rows_count",
        *[(100.0 * F.col(f) / F.col("point_rows_count")).alias(name) for f, name in zip(FLAG_COLUMNS, names)],
    )


def tiebreak_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of point rows played in tiebreaks, per match category."""
    parsed = flags.add_tiebreak_deuce(flags.parse_scores(inputs.point_rows(spark, base_dir)))
    per_match = parsed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_tiebreak"), 1)).alias("tb")
    )
    info = latest_match_info(inputs.match_rows(spark, base_dir)).where(F.col("category").isNotNull())
    joined = per_match.join(info, per_match["match_id"] == info["id"])
    per_cat = joined.groupBy("category").agg(F.sum("n").alias("point_rows_count"), F.sum("tb").alias("tiebreak_rows"))
    return per_cat.select(
        "category", "point_rows_count", "tiebreak_rows",
        (100.0 * F.col("tiebreak_rows") / F.col("point_rows_count")).alias("tiebreak_pct"),
    )
