"""Jobs and reports over the bronze point table.

Each public function takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and returns the result frame. The scoring work is shared with
``rallyline.operators``; these functions only choose inputs, outputs and
storage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.functions.numeric import half_even_ratio
from rallyline.operators import flags, sets
from rallyline.operators.latest import latest_per_key
from rallyline.operators.evaluate import computed_once
from rallyline.operators.skew import spread_join
from rallyline.plans import inputs
from rallyline.session import new_run_dir, run_timestamp
from rallyline.sources.sinks import write_replace
from rallyline.sources.tables import scan_in_ranges

SETS_TO_WIN = 2
POSITION = ["match_id", "set_number", "game_number", "point_number"]
FLAG_COLUMNS = ["is_tiebreak", "is_deuce", "is_game_point", "is_set_point", "is_match_point"]


def _count_true(flag: str) -> F.Column:
    return F.count(F.when(F.col(flag), F.lit(1)))


# --- silver point table -----------------------------------------------------


def build_silver_points(points: DataFrame, target: str | None = None, sets_to_win: int = SETS_TO_WIN, run_ts=None) -> DataFrame:
    """Bronze points to silver; written to ``target`` (replacing it) unless the input is empty."""
    silver = flags.silver_points(points, sets_to_win, run_ts or run_timestamp())
    if target is None:
        return silver
    if not write_replace(silver, target, probe=points):
        return silver
    return silver.sparkSession.read.parquet(target)


def silver_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score before every point with tiebreak, deuce, game, set and match point flags, stored as silver."""
    return build_silver_points(inputs.point_rows(spark, base_dir), new_run_dir(spark, "silver_points"))


# --- key-point reports --------------------------------------------------------


def point_flag_rates_of(points: DataFrame, sets_to_win: int = SETS_TO_WIN) -> DataFrame:
    """One row: match and point counts and the rounded percentage of points carrying each flag."""
    flagged = flags.flag_points(points, sets_to_win)
    totals = flagged.agg(
        F.countDistinct("match_id").alias("match_count"),
        F.count(F.lit(1)).alias("n"),
        *[_count_true(f).alias(f) for f in FLAG_COLUMNS],
    )
    n = F.col("n")
    return totals.select(
        "match_count",
        F.coalesce(half_even_ratio(n, F.lit(1000)), F.lit(0.0)).alias("points_thousands"),
        *[
            half_even_ratio(F.col(f) * 100, n).alias(name)
            for f, name in zip(
                FLAG_COLUMNS, ["tiebreak_pct", "deuce_pct", "game_point_pct", "set_point_pct", "match_point_pct"]
            )
        ],
    )


def point_flag_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall share of tiebreak, deuce, game, set and match points, with match and point counts."""
    return point_flag_rates_of(inputs.point_rows(spark, base_dir))


def key_points_per_match_of(points: DataFrame, sets_to_win: int = SETS_TO_WIN) -> DataFrame:
    flagged = flags.flag_points(points, sets_to_win)
    return flagged.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("point_rows_count"),
        _count_true("is_tiebreak").alias("tiebreak_rows"),
        _count_true("is_deuce").alias("deuce_rows"),
        _count_true("is_game_point").alias("game_points"),
        _count_true("is_set_point").alias("set_points"),
        _count_true("is_match_point").alias("match_points"),
    )


def key_points_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: point rows, and rows that were tiebreak, deuce, game, set and match points."""
    return key_points_per_match_of(inputs.point_rows(spark, base_dir))


def match_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point row at which the game leader would win the match by winning the point."""
    flagged = flags.flag_points(inputs.point_rows(spark, base_dir), SETS_TO_WIN)
    shown = [*POSITION, "created_at", "game_score_start", "point_score_start", "leader"]
    return computed_once(flagged.select(*shown, "is_match_point")).where("is_match_point").select(*shown)


def game_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team leading the current game before each point: 1, 2, or 0 for neither."""
    parsed = flags.add_leader(flags.add_tiebreak_deuce(flags.parse_scores(inputs.point_rows(spark, base_dir))))
    return parsed.select(*POSITION, "created_at", "leader")


def tiebreak_deuce_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiebreak and deuce flag of every point row."""
    parsed = flags.add_tiebreak_deuce(flags.parse_scores(inputs.point_rows(spark, base_dir)))
    return parsed.select(*POSITION, "created_at", "is_tiebreak", "is_deuce")


def parsed_point_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game score and point score text of every point row, parsed into team values."""
    parsed = flags.parse_scores(inputs.point_rows(spark, base_dir))
    return parsed.select(
        *POSITION, "created_at", "game_score_team_1", "game_score_team_2", "point_score_team_1", "point_score_team_2"
    )


def score_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of point rows whose score text the parser cannot read."""
    parsed = flags.add_tiebreak_deuce(flags.parse_scores(inputs.point_rows(spark, base_dir)))
    p1, p2 = F.col("point_score_team_1"), F.col("point_score_team_2")
    ranked = F.array(*[F.lit(k) for k in scoring.POINT_RANKS])
    unranked = (~F.array_contains(ranked, p1)) | (~F.array_contains(ranked, p2))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count(F.when(F.col("game_score_team_1").isNull() | F.col("game_score_team_2").isNull(), 1)).alias(
            "bad_game_score"
        ),
        F.count(F.when(F.col("point_score_start").isNull(), 1)).alias("null_point_score"),
        F.count(F.when(F.col("point_score_start").isNotNull() & (p1.isNull() | p2.isNull()), 1)).alias(
            "bad_point_score"
        ),
        F.count(F.when(p1.isNotNull() & p2.isNotNull() & ~F.col("is_tiebreak") & unranked, 1)).alias(
            "unranked_point"
        ),
    )


def set_point_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match, set and team: set points held (distinct positions) and whether the team won the set.

    Copies of a point from repeated loads count once. Only teams that held at
    least one set point in the set get a row.
    """
    points = inputs.point_rows(spark, base_dir)
    flagged = flags.flag_points(points, SETS_TO_WIN).select(*POSITION, "leader", "is_set_point")
    flagged = computed_once(flagged).where("is_set_point")
    held = (
        flagged.select("match_id", "set_number", "game_number", "point_number", F.col("leader").alias("team"))
        .distinct()
        .groupBy("match_id", "set_number", "team")
        .agg(F.count(F.lit(1)).alias("set_points"))
    )
    winners = sets.set_results(points).select("match_id", "set_number", "winner")
    h, w = held.alias("h"), winners.alias("w")
    cond = (F.col("h.match_id") == F.col("w.match_id")) & F.col("h.set_number").eqNullSafe(F.col("w.set_number"))
    return h.join(w, cond, "left").select(
        "h.match_id", "h.set_number", "h.team", "h.set_points",
        F.coalesce(F.col("w.winner") == F.col("h.team"), F.lit(False)).alias("converted"),
    )


# --- sets and matches -------------------------------------------------------


def set_closing_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each set's last recorded point with its game and point score split into numbers."""
    return sets.set_closing_scores(inputs.point_rows(spark, base_dir))


def set_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner of every set and the set score each team held when it began."""
    return sets.set_results(inputs.point_rows(spark, base_dir))


def match_results_of(points: DataFrame, sets_to_win: int = SETS_TO_WIN) -> DataFrame:
    return sets.match_results(sets.set_results(points), sets_to_win)


def match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets won by each team and the inferred match winner."""
    return match_results_of(inputs.point_rows(spark, base_dir))


def comeback_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches won by the team that lost the first set."""
    set_rows = sets.set_results(inputs.point_rows(spark, base_dir))
    results = sets.match_results(set_rows, SETS_TO_WIN)
    first = sets.first_set_winner(set_rows)
    joined = results.join(first, "match_id")
    return joined.where(
        F.col("first_set_winner").isin(1, 2) & F.col("winner").isin(1, 2) & (F.col("winner") != F.col("first_set_winner"))
    ).select("match_id", "first_set_winner", F.col("winner").alias("match_winner"), "set_count")


def scoreline_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many matches ended with each set scoreline, and their share of all matches."""
    results = match_results_of(inputs.point_rows(spark, base_dir))
    lines = results.groupBy("sets_team_1", "sets_team_2").agg(F.count(F.lit(1)).alias("match_count"))
    # The grouped frame has one row per observed scoreline, a handful of rows.
    total = F.sum("match_count").over(Window.partitionBy())
    return lines.select("sets_team_1", "sets_team_2", "match_count", (F.col("match_count") / total).alias("share"))


def deuce_games_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: games played, games that reached deuce, and deuce rows."""
    flagged = flags.add_tiebreak_deuce(flags.parse_scores(inputs.point_rows(spark, base_dir)))
    games = flagged.groupBy("match_id", "set_number", "game_number").agg(_count_true("is_deuce").alias("deuce_rows"))
    return games.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.count(F.when(F.col("deuce_rows") > 0, 1)).alias("deuce_games"),
        F.sum("deuce_rows").alias("deuce_rows"),
    )


# --- point positions and repeated loads -------------------------------------


def distinct_positions(points: DataFrame) -> DataFrame:
    """One row per recorded point position; repeated loads collapse on the map side."""
    return points.select(*POSITION).distinct()


def dedup_bronze_points_of(points: DataFrame) -> DataFrame:
    return latest_per_key(points, POSITION, ["created_at", "game_score_start", "point_score_start"])


def dedup_bronze_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse repeated loads of the bronze point table to one row per point position."""
    return dedup_bronze_points_of(inputs.point_rows(spark, base_dir))


def repeated_point_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match, recorded points that merely repeat the score of the point before them in the game."""
    kept = dedup_bronze_points_of(inputs.point_rows(spark, base_dir))
    game = Window.partitionBy("match_id", "set_number", "game_number").orderBy("point_number")
    prev_number = F.lag("point_number").over(game)
    prev_score = F.lag("point_score_start").over(game)
    repeat = (
        (F.col("point_number") > 1)
        & (prev_number == F.col("point_number") - 1)
        & (prev_score == F.col("point_score_start"))
    )
    marked = kept.select("match_id", F.coalesce(repeat, F.lit(False)).alias("repeat"))
    return marked.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("positions"), F.count(F.when(F.col("repeat"), 1)).alias("repeated_points")
    )


def point_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the points of each match in playing order; copies of a point share its number.

    The ranking runs over distinct positions (one row per point, whatever
    the number of loads) and is joined back to every row, so a match loaded
    many times never puts all its copies into one window task; a position
    with very many copies is spread over several join tasks.
    """
    points = inputs.point_rows(spark, base_dir)
    order = Window.partitionBy("match_id").orderBy(
        F.col("set_number").asc_nulls_first(), F.col("game_number").asc_nulls_first(), F.col("point_number").asc_nulls_first()
    )
    positions = points.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("rows"))
    ranked = positions.withColumn("rally_index", F.dense_rank().over(order).cast("long"))
    numbered = spread_join(points, ranked, POSITION, "rows", how="inner", null_safe=POSITION[1:], spread_by=["created_at"])
    return numbered.select(*POSITION, "created_at", "rally_index")


def longest_games(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten games with the most recorded points (distinct point numbers)."""
    points = inputs.point_rows(spark, base_dir)
    per_point = distinct_positions(points)
    games = per_point.groupBy("match_id", "set_number", "game_number").agg(F.count(F.lit(1)).alias("point_count"))
    order = [
        F.col("point_count").desc(),
        F.col("match_id").asc_nulls_first(),
        F.col("set_number").asc_nulls_first(),
        F.col("game_number").asc_nulls_first(),
    ]
    best = games.orderBy(*order).limit(top)
    # The ranked frame holds at most ``top`` rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "match_id",
        "set_number",
        "game_number",
        "point_count",
    )


def points_per_match_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct recorded points per match."""
    per_match = distinct_positions(inputs.point_rows(spark, base_dir)).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_match.agg(F.count(F.lit(1)).alias("matches"), q.alias("q")).select(
        "matches",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def scan_point_table(spark: SparkSession, base_dir: str, num_ranges: int | None = None, range_rows: int = 2_000_000) -> DataFrame:
    """The whole bronze point table read as parallel ranges of match id.

    By default there are as many ranges as it takes for each to hold about
    ``range_rows`` rows. A match with more rows is split by load time.
    """
    points = inputs.point_rows(spark, base_dir)
    ranges = num_ranges or max(8, math.ceil(points.count() / range_rows))
    return scan_in_ranges(points, "match_id", ranges, then=["created_at"])
