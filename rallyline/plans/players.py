"""Reports over landed player records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.functions.text import iso_date, normalised_side
from rallyline.operators.documents import latest_match_docs
from rallyline.operators.names import link_names
from rallyline.plans import inputs


def player_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current record of every player: its most recently landed version (ties: greatest name, then side)."""
    docs = inputs.player_docs(spark, base_dir)
    picked = docs.groupBy("id").agg(
        F.max(F.struct("landed_at", "name", "side", "self", "connections")).alias("d"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(
        "id",
        F.col("d.self").alias("self"),
        F.col("d.name").alias("name"),
        F.col("d.side").alias("side"),
        F.col("d.connections.pair").alias("pair"),
        F.col("d.landed_at").alias("landed_at"),
        "versions",
    )


def player_side_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players whose normalised playing side changed between landed records.

    Records are first reduced to one row per (player, side), so the window
    that picks the first side runs over a few rows per player.
    """
    docs = inputs.player_docs(spark, base_dir)
    sided = docs.select("id", "landed_at", normalised_side("side").alias("side")).where(F.col("side").isNotNull())
    per_side = sided.groupBy("id", "side").agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at"))
    player = Window.partitionBy("id")
    with_first = per_side.withColumn("earliest", F.min("first_at").over(player))
    summary = with_first.groupBy("id").agg(
        F.count(F.lit(1)).alias("side_values"),
        F.max(F.when(F.col("first_at") == F.col("earliest"), F.col("side"))).alias("first_side"),
        F.max(F.struct("last_at", "side"))["side"].alias("last_side"),
    )
    return summary.where(F.col("side_values") >= 2).select("id", "first_side", "last_side", "side_values")


def versions_of(player_docs: DataFrame) -> DataFrame:
    """Every version of each player's record with the period in which it was valid.

    A record landed again unchanged adds no version; a return to earlier values does.
    """
    shown = F.struct("name", "side", "self", F.col("connections.pair").alias("pair"))
    landed = player_docs.groupBy("id", "landed_at").agg(F.max(shown).alias("d"))
    player = Window.partitionBy("id").orderBy("landed_at")
    before = F.lag("d").over(player)
    versions = landed.withColumn("new", before.isNull() | ~F.col("d").eqNullSafe(before)).where("new")
    following = F.lead("landed_at").over(player)
    return versions.select(
        "id", F.col("landed_at").alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current"),
        "d.self", "d.name", "d.side", "d.pair",
    )


def player_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each player's record with the period in which it was valid."""
    return versions_of(inputs.player_docs(spark, base_dir))


def records_on(days: DataFrame, versions: DataFrame) -> DataFrame:
    """``days`` (player_id, played_at) with the name, side, pair and valid_from on record as each day began, in UTC.

    Days and versions of a player are merged in time order, and each day takes the
    last version before it. ``days`` should be distinct: a player then has few
    rows, however many matches they played.
    """
    began = F.timestamp_micros(F.unix_date("played_at").cast("long") * 86_400_000_000)
    record = F.struct("name", "side", "pair", "valid_from")
    moments = versions.select(
        F.col("id").alias("player_id"), F.lit(None).cast("date").alias("played_at"), F.col("valid_from").alias("at"), record.alias("record")
    ).union(days.select("player_id", "played_at", began, F.lit(None).cast(versions.select(record.alias("r")).schema["r"].dataType)))
    # A version that begins at the same moment comes first, since it has no day.
    in_time = Window.partitionBy("player_id").orderBy("at", F.col("played_at").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = moments.withColumn("record", F.last("record", ignorenulls=True).over(in_time))
    return known.where("played_at IS NOT NULL").select("player_id", "played_at", "record.*")


def match_day_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The players of every match with their record as it was on the day of play."""
    latest = latest_match_docs(inputs.match_docs(spark, base_dir)).select(
        F.col("id").alias("match_id"), iso_date("played_at").alias("played_at"), "players"
    ).where("played_at IS NOT NULL")
    teams = [F.struct(F.lit(n).alias("team"), F.col(f"players.team_{n}.id").alias("ids")) for n in (1, 2)]
    entries = latest.select("match_id", "played_at", F.inline(F.array(*teams))).select(
        "match_id", "team", F.explode(F.array_distinct("ids")).alias("player_id"), "played_at"
    ).where("player_id IS NOT NULL")
    records = records_on(entries.select("player_id", "played_at").distinct(), versions_of(inputs.player_docs(spark, base_dir)))
    return entries.join(records, ["player_id", "played_at"]).select(
        "match_id", "team", "player_id", "played_at", "name", "side", "pair", "valid_from"
    )


def link_player_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player behind each name in the loaded match table, also if it is spelled slightly differently."""
    slots = F.array("team_1_backhand", "team_1_drive", "team_2_backhand", "team_2_drive")
    names = inputs.match_rows(spark, base_dir).select(F.explode(slots).alias("name"))
    return link_names(names, inputs.player_docs(spark, base_dir))
