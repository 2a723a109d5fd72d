"""Jobs and reports over landed match and score documents: bronze ingest, refresh, and document checks.

Per-id choices (the latest document of a match) are aggregates combined on
the map side, so a match id that lands very many times is reduced before the
shuffle. Score documents are unnested with generators inside one stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rallyline.functions.text import iso_date, utc_date
from rallyline.operators import documents as docs_ops
from rallyline.operators import matches as match_ops
from rallyline.operators.flags import silver_points as score_silver_points
from rallyline.operators.latest import latest_per_key
from rallyline.operators.skew import spread_join
from rallyline.operators.points import POINT_COLUMNS, stamp_load_time
from rallyline.operators.points import explode_points as unnest_points
from rallyline.operators.points import union_point_batches as union_points
from rallyline.plans import inputs
from rallyline.plans.documents_sql import COURT_USAGE_SQL
from rallyline.session import new_run_dir, run_timestamp
from rallyline.sources.sinks import write_table
from rallyline.sources.tables import read_query

# --- flattening and sides ---------------------------------------------------


def flatten_match_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match documents flattened to top-level columns; links become ``connections_<leaf>``."""
    return docs_ops.flatten_records(inputs.match_docs(spark, base_dir).drop("players"))


def team_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backhand and drive player of each team for every landed match document."""
    docs = inputs.match_docs(spark, base_dir)
    return docs.select("id", "landed_at", "source_file", *match_ops.side_columns("players"))


def side_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents where one array element fills both the backhand and the drive slot of a team."""
    docs = inputs.match_docs(spark, base_dir)
    per_team = []
    for team in (1, 2):
        arr = F.col("players")[f"team_{team}"]
        b = match_ops.side_index(arr, "backhand", 0)
        d = match_ops.side_index(arr, "drive", 1)
        name = match_ops.player_at(arr, b)["name"]
        per_team.append(
            docs.select("id", "landed_at", F.lit(team).alias("team"), (b == d).alias("same"), name.alias("player_name"))
        )
    both = per_team[0].unionByName(per_team[1])
    return both.where(F.col("same") & F.col("player_name").isNotNull()).select("id", "landed_at", "team", "player_name")


# --- unnesting and choosing documents ----------------------------------------


def explode_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point string of every landed score document, numbered within its game."""
    return unnest_points(inputs.score_docs(spark, base_dir), carry=["landed_at"])


def latest_score_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently landed score document of each match id, with its number of sets and copies."""
    docs = inputs.score_docs(spark, base_dir)
    set_count = F.when(F.col("sets").isNotNull(), F.size("sets"))
    picked = docs.groupBy("id").agg(
        F.max(F.struct("landed_at", "source_file", set_count.alias("set_count"))).alias("d"),
        F.count(F.lit(1)).alias("doc_count"),
    )
    return picked.select("id", "d.landed_at", "d.source_file", F.col("d.set_count").cast("int").alias("set_count"), "doc_count")


def missing_score_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches whose score document never arrived, or arrived without sets."""
    match_docs = inputs.match_docs(spark, base_dir)
    status = inputs.score_docs(spark, base_dir).groupBy("id").agg(F.max(F.col("sets").isNotNull()).alias("usable"))
    played = match_docs.groupBy("id").agg(F.max(F.struct("landed_at", "source_file", "played_at")).alias("d"))
    joined = played.join(status, "id", "left")
    return joined.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "id", F.col("d.played_at").alias("played_at"), F.col("usable").isNotNull().alias("has_any_doc")
    )


def orphan_score_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score documents whose match never appeared in the match feed."""
    score = inputs.score_docs(spark, base_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("doc_count"), F.min("landed_at").alias("first_landed_at")
    )
    known = inputs.match_docs(spark, base_dir).select("id").distinct()
    return score.join(known, "id", "left_anti")


def live_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current score of every match from its latest score document that lists sets."""
    docs = inputs.score_docs(spark, base_dir).where(F.col("sets").isNotNull() & (F.size("sets") > 0))
    last_set = F.try_element_at("sets", F.lit(-1))
    last_game = F.try_element_at(last_set["games"], F.lit(-1))
    board = docs.select(
        "id",
        "landed_at",
        "source_file",
        last_set["set_number"].alias("set_number"),
        last_game["game_number"].alias("game_number"),
        last_game["game_score"].alias("game_score"),
        F.try_element_at(last_game["points"], F.lit(-1)).alias("point_score"),
        F.size("sets").cast("int").alias("sets_listed"),
    )
    latest = latest_per_key(board, ["id"], docs_ops.LANDING_ORDER)
    return latest.select("id", "landed_at", "set_number", "game_number", "game_score", "point_score", "sets_listed")


def doc_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each match document changed between landings: copies, distinct versions, first and last status."""
    docs = inputs.match_docs(spark, base_dir)
    per_landing = docs.groupBy("id", "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("source_file", "status"))["status"].alias("status")
    )
    statuses = per_landing.groupBy("id").agg(
        F.sum("n").alias("versions"),
        F.min(F.struct("landed_at", "status"))["status"].alias("first_status"),
        F.max(F.struct("landed_at", "status"))["status"].alias("last_status"),
    )
    content = [c for c in docs.columns if c not in ("landed_at", "source_file")]
    distinct = (
        docs.select(*content).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    joined = statuses.join(distinct, "id")
    return joined.select(
        "id",
        "versions",
        "distinct_versions",
        "first_status",
        "last_status",
        (~F.col("first_status").eqNullSafe(F.col("last_status"))).alias("status_changed"),
    )


def late_arrivals(spark: SparkSession, base_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per UTC landing day: documents, late documents (more than two days after play) and the worst lag."""
    docs = inputs.match_docs(spark, base_dir)
    dated = docs.select(utc_date("landed_at").alias("landed_date"), iso_date("played_at").alias("played")).where(
        F.col("played").isNotNull()
    )
    lagged = dated.withColumn("lag", F.datediff("landed_date", "played"))
    return lagged.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_docs"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def yesterdays_matches(spark: SparkSession, base_dir: str, as_of: str = "2026-12-15") -> DataFrame:
    """Landed match documents played on the day before ``as_of``: the daily increment."""
    docs = match_ops.played_on(inputs.match_docs(spark, base_dir), match_ops.day_before(as_of))
    return docs.select("id", "played_at", "category", "status", "landed_at", "source_file")


# --- players in match documents -------------------------------------------


def _team_member_ids(team: F.Column) -> F.Column:
    ids = F.transform(F.coalesce(team, F.array()), lambda p: p["id"])
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def approx_distinct_players_by_category(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per category (HyperLogLog++), exact distinct matches."""
    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir)).where(F.col("category").isNotNull())
    ids = F.concat(_team_member_ids(F.col("players.team_1")), _team_member_ids(F.col("players.team_2")))
    per_doc = latest.select("category", "id", ids.alias("player_ids"))
    players = per_doc.select("category", F.explode("player_ids").alias("player_id"))
    approx = players.groupBy("category").agg(F.approx_count_distinct("player_id", rsd).alias("distinct_players"))
    matches = per_doc.groupBy("category").agg(F.count(F.lit(1)).alias("matches"))
    joined = matches.join(approx, "category", "left")
    return joined.select("category", F.coalesce("distinct_players", F.lit(0)).alias("distinct_players"), "matches")


def player_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches played and distinct partners of every player, from each match's latest document.

    A team array lists the players of one side (two in padel), so the
    partner rows per appearance are bounded by the team size.
    """
    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir))
    teams = latest.select(
        F.col("id").alias("match_id"),
        F.explode(F.array(_team_member_ids(F.col("players.team_1")), _team_member_ids(F.col("players.team_2")))).alias(
            "members"
        ),
    )
    appearances = teams.select("match_id", "members", F.explode("members").alias("player_id"))
    matches = appearances.select("player_id", "match_id").distinct().groupBy("player_id").agg(
        F.count(F.lit(1)).alias("match_count")
    )
    partners = (
        appearances.select("player_id", F.explode(F.array_remove("members", F.col("player_id"))).alias("partner"))
        .distinct()
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("partner_count"))
    )
    joined = matches.join(partners, "player_id", "left")
    return joined.select("player_id", "match_count", F.coalesce("partner_count", F.lit(0)).alias("partner_count"))


def pair_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair of players: matches played and sets won, from the latest match and score documents."""
    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir))
    pairs = latest.select(
        "id",
        F.try_element_at("players.team_1", F.lit(1))["connections"]["pair"].alias("pair_1"),
        F.try_element_at("players.team_2", F.lit(1))["connections"]["pair"].alias("pair_2"),
    )
    scores = docs_ops.latest_usable_score_docs(inputs.score_docs(spark, base_dir)).select(
        "id", docs_ops.set_winners_of_document(F.col("sets")).alias("w")
    )
    wins = scores.select(
        "id",
        F.size(F.filter("w", lambda x: x == 1)).alias("won_1"),
        F.size(F.filter("w", lambda x: x == 2)).alias("won_2"),
    )
    joined = pairs.join(wins, "id", "left")
    sides = joined.select("id", F.col("pair_1").alias("pair"), F.col("won_1").alias("won")).unionByName(
        joined.select("id", F.col("pair_2").alias("pair"), F.col("won_2").alias("won"))
    )
    return (
        sides.where(F.col("pair").isNotNull())
        .groupBy("pair")
        .agg(F.countDistinct("id").alias("match_count"), F.coalesce(F.sum("won"), F.lit(0)).cast("long").alias("sets_won"))
    )


def court_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many matches and minutes each court hosted per tournament day, asked as one SQL text."""
    return read_query(spark, COURT_USAGE_SQL, {"match_docs": inputs.match_docs(spark, base_dir)})


def player_category_records(spark: SparkSession, base_dir: str, sets_to_win: int = 2) -> DataFrame:
    """Per player and category: matches played, sets won and matches won, from the latest documents.

    Each match counts once per player, from its latest match document (null
    categories skipped, compared exactly). Sets are won by the rule used for
    set results, read from each set's last game and point in the latest score
    document with sets; a team wins the match when its won sets reach
    ``sets_to_win`` first in set order. Matches without a score document add
    a match and no sets.
    """
    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir)).where(F.col("category").isNotNull())
    teams = latest.select(
        "id",
        "category",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("team"), _team_member_ids(F.col("players.team_1")).alias("members")),
                F.struct(F.lit(2).alias("team"), _team_member_ids(F.col("players.team_2")).alias("members")),
            )
        ).alias("t"),
    ).select("id", "category", "t.team", F.explode("t.members").alias("player_id"))
    scores = docs_ops.latest_usable_score_docs(inputs.score_docs(spark, base_dir)).select(
        "id", docs_ops.set_winners_of_document(F.col("sets")).alias("w")
    )

    def won_sets(team: int) -> F.Column:
        return F.size(F.filter("w", lambda x: x == team))

    def reach(team: int) -> F.Column:
        wins_at = F.filter(F.transform("w", lambda x, i: F.when(x == team, i)), lambda i: i.isNotNull())
        return F.try_element_at(wins_at, F.lit(sets_to_win))

    results = scores.select(
        "id",
        won_sets(1).alias("won_1"),
        won_sets(2).alias("won_2"),
        F.when(reach(1).isNotNull() & (reach(2).isNull() | (reach(1) < reach(2))), 1)
        .when(reach(2).isNotNull(), 2)
        .otherwise(0)
        .alias("match_winner"),
    )
    joined = teams.join(results, "id", "left")
    sets_won = F.when(F.col("team") == 1, F.col("won_1")).otherwise(F.col("won_2"))
    per_match = joined.groupBy("player_id", "category", "id").agg(
        F.sum(F.coalesce(sets_won, F.lit(0))).alias("sets_won"),
        F.max(F.coalesce(F.col("match_winner") == F.col("team"), F.lit(False))).alias("won"),
    )
    return per_match.groupBy("player_id", "category").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("sets_won").cast("long").alias("sets_won"),
        F.count(F.when(F.col("won"), 1)).alias("matches_won"),
    )


# --- bronze ingest and full refresh ------------------------------------------


@dataclass
class IngestResult:
    """What one ingest run produced: bronze frames as stored, the rejected match ids, and where they live."""

    matches: DataFrame
    points: DataFrame
    rejects: DataFrame
    match_path: str
    point_path: str
    counts: dict[str, int]


def landed_matches(match_docs: DataFrame, score_docs: DataFrame) -> DataFrame:
    """``id, rows, scored``: how often each match landed, and whether it has a score document with sets."""
    usable = docs_ops.ids_with_usable_scores(score_docs).withColumn("found", F.lit(True))
    landings = match_docs.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return landings.join(usable, "id", "left").select("id", "rows", F.coalesce("found", F.lit(False)).alias("scored"))


def bronze_points_from_docs(known: DataFrame, score_docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Points of the latest score document with sets of each match in ``known`` (id); orphan documents are ignored.

    Each partition's points are in playing order.
    """
    latest = docs_ops.latest_usable_score_docs(score_docs)
    loaded = latest.join(known.select("id").distinct(), "id", "left_semi")
    return stamp_load_time(unnest_points(loaded, in_order=True), run_ts).select(*POINT_COLUMNS, "created_at")


def bronze_matches_from_docs(match_docs: DataFrame, scored: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every match document whose id is in ``scored`` (id, rows), as bronze match rows.

    Repeated landings of one id stay repeated; an id landed very many times
    is spread over several join tasks.
    """
    kept = spread_join(match_docs, scored.select("id", "rows"), ["id"], "rows", how="left_semi", spread_by=["landed_at", "source_file"])
    return match_ops.project_matches(kept, run_ts)


def ingest(
    match_docs: DataFrame,
    score_docs: DataFrame,
    target_dir: str,
    incremental: bool = False,
    run_ts: dt.datetime | None = None,
    fail_on_rejects: bool = False,
) -> IngestResult:
    """Load landed documents into the bronze point table, then the bronze match table.

    Replaces both tables by default, appends in incremental mode; input without
    a single match that has a usable score document leaves them as they are.
    The ids of matches without one are stored beside them, under ``rejects``.
    Points are written before matches, so a match row never appears without
    its points. With ``fail_on_rejects`` a match without a usable score
    document stops the load before anything is written, naming up to ten
    such ids; otherwise the ids are returned as ``rejects``.
    """
    # What is written, rejected and counted all follows from this one table of ids.
    landed = landed_matches(match_docs, score_docs).persist()
    try:
        return _ingest(match_docs, score_docs, landed, target_dir, incremental, run_ts or run_timestamp(), fail_on_rejects)
    finally:
        landed.unpersist()


def _ingest(match_docs: DataFrame, score_docs: DataFrame, landed: DataFrame, target_dir: str, incremental: bool,
            ts: dt.datetime, fail_on_rejects: bool) -> IngestResult:
    spark = match_docs.sparkSession
    scored, rejects = landed.where("scored"), landed.where("NOT scored").select("id")
    if fail_on_rejects:
        sample = [r["id"] for r in rejects.orderBy("id").limit(10).collect()]
        if sample:
            raise ValueError(f"matches without a usable score document, for example {sample}")
    points = bronze_points_from_docs(scored, score_docs, ts)
    matches = bronze_matches_from_docs(match_docs, scored, ts)
    point_path, match_path, reject_path = (f"{target_dir}/{name}" for name in ("fact_point", "fact_match", "rejects"))
    nothing = scored.isEmpty()
    # Row counts are gathered while the writes run, without another pass.
    point_count, match_count = Observation("bronze_points"), Observation("bronze_matches")
    observed_points = points.observe(point_count, F.count(F.lit(1)).alias("rows"))
    observed_matches = matches.observe(match_count, F.count(F.lit(1)).alias("rows"))
    wrote_points = not nothing and write_table(observed_points, point_path, incremental, skip_empty=False)
    wrote_matches = not nothing and write_table(observed_matches, match_path, incremental, skip_empty=False)
    if write_table(rejects, reject_path, skip_empty=landed.isEmpty()):
        rejects = spark.read.parquet(reject_path)
    return IngestResult(
        matches=spark.read.parquet(match_path) if wrote_matches else matches,
        points=spark.read.parquet(point_path) if wrote_points else points,
        rejects=rejects,
        match_path=match_path,
        point_path=point_path,
        counts={
            "point_rows": point_count.get["rows"] if wrote_points else 0,
            "match_rows": match_count.get["rows"] if wrote_matches else 0,
        },
    )


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed match and score documents into bronze; returns the stored bronze match rows."""
    result = ingest(inputs.match_docs(spark, base_dir), inputs.score_docs(spark, base_dir), new_run_dir(spark, "bronze"))
    return result.matches


def bronze_point_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bronze point table built from the landed feeds, stored and read back."""
    target = new_run_dir(spark, "bronze_points")
    score_docs = inputs.score_docs(spark, base_dir)
    points = bronze_points_from_docs(inputs.match_docs(spark, base_dir), score_docs, run_timestamp())
    if not write_table(points, target, probe=docs_ops.usable_score_docs(score_docs)):
        return points
    return spark.read.parquet(target)


def refresh(match_docs: DataFrame, score_docs: DataFrame, target_dir: str, run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Rebuild bronze and silver from all landed documents; every table is replaced."""
    ts = run_ts or run_timestamp()
    spark = match_docs.sparkSession
    bronze = ingest(match_docs, score_docs, f"{target_dir}/bronze", incremental=False, run_ts=ts)
    silver_match = match_ops.silver_matches(bronze.matches, ts)
    silver_point = score_silver_points(bronze.points, 2, ts)
    out = {"bronze_match": bronze.matches, "bronze_point": bronze.points, "rejects": bronze.rejects}
    for name, frame, source in (
        ("silver_match", silver_match, bronze.matches),
        ("silver_point", silver_point, bronze.points),
    ):
        path = f"{target_dir}/silver/{name}"
        out[name] = spark.read.parquet(path) if write_table(frame, path, probe=source) else frame
    return out


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild bronze and silver from every landed document; returns the silver point table."""
    tables = refresh(inputs.match_docs(spark, base_dir), inputs.score_docs(spark, base_dir), new_run_dir(spark, "refresh"))
    return tables["silver_point"]


def union_point_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded bronze points plus the points unnested from every landed score document, duplicates kept."""
    loaded = inputs.point_rows(spark, base_dir)
    landed = unnest_points(inputs.score_docs(spark, base_dir))
    return union_points([loaded, landed])
