"""Durations of matches that the feed gives none for, estimated from the times between games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.functions.text import duration_minutes
from rallyline.operators.sessions import playing_minutes
from rallyline.plans import inputs
from rallyline.plans.matches import latest_match_rows


def fitted_line(known: DataFrame, x: str, y: str) -> tuple[float, float] | None:
    """Intercept and slope of the line with the least squared errors; None with fewer than two different ``x``.

    Means and covariances are merged from partial ones, so the data is read once and nothing but them is moved.
    """
    fit = known.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.min(x).alias("low"), F.max(x).alias("high"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        F.var_pop(x).alias("spread"), F.covar_pop(x, y).alias("shared"),
    ).first()
    if fit.low is None or fit.low == fit.high:
        return None
    slope = fit.shared / fit.spread
    return fit.y - slope * fit.x, slope


def estimated_durations(matches: DataFrame, game_starts: DataFrame) -> DataFrame:
    """``id, playing_minutes, estimated_minutes`` for each match that has playing time but no readable duration."""
    latest = latest_match_rows(matches).select("id", duration_minutes("duration").alias("minutes"))
    played = playing_minutes(game_starts)
    both = latest.join(played, latest["id"] == played["match_id"]).select("id", "minutes", "playing_minutes")
    line = fitted_line(both, "playing_minutes", "minutes")
    estimate = F.lit(line[0]) + F.lit(line[1]) * F.col("playing_minutes") if line else F.lit(None).cast("double")
    return both.where(F.col("minutes").isNull()).select("id", "playing_minutes", estimate.alias("estimated_minutes"))


def estimate_missing_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimated duration for every loaded match that lacks one."""
    return estimated_durations(inputs.match_rows(spark, base_dir), inputs.game_starts(spark, base_dir))
