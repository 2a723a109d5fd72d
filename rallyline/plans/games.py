"""Reports on single games: who served, who held serve, and what a score was worth.

Point rows of repeated loads collapse in map-side aggregates before anything is
shuffled; windows run over one row per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.operators import flags
from rallyline.operators import score_steps
from rallyline.operators import sets as set_ops
from rallyline.operators.evaluate import computed_once
from rallyline.operators.skew import spread_join
from rallyline.plans import inputs
from rallyline.plans.scoring import dedup_bronze_points_of

GAME = ["match_id", "set_number", "game_number"]
SCORE_TEXTS = ["game_score_start", "point_score_start"]
NUMBERS = 64  # point numbers that share a long, one bit each


def servers(game_starts: DataFrame) -> DataFrame:
    """Serving team of each game: its last landed record that names one (ties: the greater team)."""
    named = game_starts.where(F.col("serving_team").isin(1, 2))
    last = F.max(F.struct("landed_at", "serving_team"))["serving_team"]
    return named.groupBy(*GAME).agg(last.alias("serving_team"))


def _with_chances(points: DataFrame) -> DataFrame:
    """Point rows with ``leader`` and ``can_win``: the leader wins an ordinary game by winning the point."""
    led = flags.add_leader(flags.add_tiebreak_deuce(flags.parse_scores(points)))
    game_point = scoring.is_game_point(F.col("is_tiebreak"), F.col("leader"), F.col("_v1"), F.col("_v2"))
    shown = [*GAME, "point_number", "created_at", *SCORE_TEXTS]
    return led.select(*shown, "leader", (game_point & ~F.col("is_tiebreak")).alias("can_win"))


def break_points_of(points: DataFrame, game_starts: DataFrame) -> DataFrame:
    """Point rows at which the receiving team would win the game, with the serving team; repeats are kept."""
    chances = computed_once(_with_chances(points)).where("can_win").drop("can_win")
    rows = chances.groupBy(*GAME).agg(F.count(F.lit(1)).alias("rows"))
    served = spread_join(chances, servers(game_starts).join(rows, GAME), GAME, "rows", "inner", spread_by=["created_at"])
    shown = [*GAME, "point_number", "created_at", *SCORE_TEXTS, "serving_team"]
    return served.where(F.col("leader") != F.col("serving_team")).select(*shown)


def break_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point row at which the receiving team would win the game by winning the point."""
    return break_points_of(inputs.point_rows(spark, base_dir), inputs.game_starts(spark, base_dir))


def game_winners(points: DataFrame, tiebreaks: bool = False) -> DataFrame:
    """Winner of every game, where the scores tell it, and each team's chances to win it; tiebreaks only if asked for.

    The next game's score shows who won a game. For a set's last game it is the
    set's winner, if one more game completes the set. ``chances_k`` counts the
    points at which team k would have won the game.
    """

    number = F.col("point_number")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.pmod(number, F.lit(NUMBERS)), F.lit(0)))

    def places(team: int) -> F.Column:
        return F.bit_or(F.when(F.col("can_win") & (F.col("leader") == team), place)).alias(f"places_{team}")

    def chances(team: int) -> F.Column:
        return F.coalesce(F.sum(F.bit_count(f"places_{team}")), F.lit(0)).alias(f"chances_{team}")

    # One bit for each point number: copies of a point count once, and rows are combined before they are moved.
    parts = _with_chances(points).groupBy(*GAME, F.floor(number / NUMBERS).alias("part")).agg(
        F.max(F.struct("point_number", "created_at", *SCORE_TEXTS)).alias("last"), places(1), places(2)
    )
    games = parts.groupBy(*GAME).agg(F.max("last").alias("last"), chances(1), chances(2))
    game_text, point_text = F.col("last.game_score_start"), F.col("last.point_score_start")
    scored = games.select(
        *GAME, "chances_1", "chances_2",
        scoring.game_score_team(game_text, 1).alias("games_1"),
        scoring.game_score_team(game_text, 2).alias("games_2"),
        scoring.set_winner(
            scoring.closing_games(game_text, 0), scoring.closing_games(game_text, 1),
            scoring.closing_points(point_text, 0), scoring.closing_points(point_text, 1),
        ).alias("leads_set"),
    )
    order = Window.partitionBy("match_id", "set_number").orderBy(F.col("game_number").asc_nulls_first())
    following = scored.withColumn("next", F.lead(F.struct("games_1", "games_2")).over(order))

    def won(team: int) -> F.Column:
        own, other = F.col(f"games_{team}"), F.col(f"games_{3 - team}")
        went_on = (F.col(f"next.games_{team}") == own + 1) & (F.col(f"next.games_{3 - team}") == other)
        completes = (own + 1 == 7) | ((own + 1 >= 6) & (own + 1 - other >= 2))
        return F.when(F.col("next").isNotNull(), went_on).otherwise((F.col("leads_set") == team) & completes)

    ordinary = ~((F.col("games_1") == 6) & (F.col("games_2") == 6))
    winner = F.when(won(1), 1).when(won(2), 2).alias("winner")
    wanted = following if tiebreaks else following.where(ordinary)
    return wanted.select(*GAME, "chances_1", "chances_2", winner).where("winner IS NOT NULL")


def hold_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and team: service games played and won, and break points faced."""
    games = game_winners(inputs.point_rows(spark, base_dir))
    served = games.join(servers(inputs.game_starts(spark, base_dir)), GAME)
    faced = F.when(F.col("serving_team") == 1, F.col("chances_2")).otherwise(F.col("chances_1"))
    rates = served.groupBy("match_id", F.col("serving_team").alias("team")).agg(
        F.count(F.lit(1)).alias("service_games"),
        F.count_if(F.col("winner") == F.col("serving_team")).alias("games_held"),
        F.sum(faced).alias("break_points_faced"),
    )
    return rates.withColumn("hold_pct", 100.0 * F.col("games_held") / F.col("service_games"))


def lost_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place in a game where the feed lost points, with the least number of them."""
    points = inputs.point_rows(spark, base_dir)
    return score_steps.lost_points(dedup_bronze_points_of(points), game_winners(points, tiebreaks=True))


def statistics_of(points: DataFrame, game_starts: DataFrame) -> DataFrame:
    """Per match and team: points won, points played on the team's own serve, and those of them it won.

    Tiebreaks have no single server and count for ``points_won`` alone.
    """
    steps = score_steps.score_steps(dedup_bronze_points_of(points), game_winners(points, tiebreaks=True))
    won = [F.coalesce(F.sum(f"won_{team}"), F.lit(0)).alias(f"won_{team}") for team in (1, 2)]
    per_game = steps.groupBy(*GAME, "tiebreak").agg(*won).join(servers(game_starts), GAME, "left")

    def counts(team: int) -> F.Column:
        serves = (F.col("serving_team") == team) & ~F.col("tiebreak")
        own = F.col(f"won_{team}")
        return F.struct(
            F.lit(team).alias("team"), own.alias("points_won"), F.when(serves, F.col("won_1") + F.col("won_2")).otherwise(0).alias("serve_points"),
            F.when(serves, own).otherwise(0).alias("serve_points_won"),
        )

    sums = ["points_won", "serve_points", "serve_points_won"]
    both = per_game.select("match_id", F.inline(F.array(counts(1), counts(2))))
    return both.groupBy("match_id", "team").agg(*[F.sum(c).alias(c) for c in sums])


def match_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points won by each team of every match, overall and on its own serve."""
    return statistics_of(inputs.point_rows(spark, base_dir), inputs.game_starts(spark, base_dir))


def win_chances(spark: SparkSession, base_dir: str, sets_to_win: int = 2) -> DataFrame:
    """How often a team went on to win the match from each score in sets and games."""
    points = inputs.point_rows(spark, base_dir)
    texts = points.select("match_id", "set_number", "game_score_start").distinct()
    seen = texts.select(
        "match_id", "set_number",
        scoring.game_score_team("game_score_start", 1).alias("g1"),
        scoring.game_score_team("game_score_start", 2).alias("g2"),
    ).where("g1 IS NOT NULL AND g2 IS NOT NULL")
    sets = set_ops.set_results(points)
    winners = set_ops.match_results(sets, sets_to_win).where("winner > 0").select("match_id", "winner")
    before = sets.select("match_id", "set_number", F.col("set_score_team_1").alias("s1"), F.col("set_score_team_2").alias("s2"))
    same_set = (F.col("a.match_id") == F.col("b.match_id")) & F.col("a.set_number").eqNullSafe(F.col("b.set_number"))
    stood = seen.alias("a").join(before.alias("b"), same_set).select("a.match_id", "g1", "g2", "s1", "s2")
    # Matches are counted per score first; only these few counts are then told from either team's side.
    scores = stood.join(winners, "match_id").distinct().groupBy("s1", "s2", "g1", "g2", "winner").agg(F.count(F.lit(1)).alias("n"))

    def seen_by(team: int) -> F.Column:
        other = 3 - team
        return F.struct(
            F.col(f"s{team}").alias("sets_own"), F.col(f"s{other}").alias("sets_other"),
            F.col(f"g{team}").alias("games_own"), F.col(f"g{other}").alias("games_other"),
            F.col("n").alias("cases"), F.when(F.col("winner") == team, F.col("n")).otherwise(0).alias("wins"),
        )

    both = scores.select(F.inline(F.array(seen_by(1), seen_by(2))))
    totals = both.groupBy("sets_own", "sets_other", "games_own", "games_other").agg(
        F.sum("cases").alias("cases"), F.sum("wins").alias("wins")
    )
    return totals.withColumn("win_pct", 100.0 * F.col("wins") / F.col("cases"))
