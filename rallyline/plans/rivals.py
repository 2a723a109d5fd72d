"""Who beats whom: meetings of two pairs, and a rating of all players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.functions import scoring
from rallyline.functions.text import iso_date
from rallyline.operators import documents as docs_ops
from rallyline.plans import inputs
from rallyline.session import shared_dir

SETS_TO_WIN = 2


def match_winners(score_docs: DataFrame, sets_to_win: int = SETS_TO_WIN) -> DataFrame:
    """Team that first won ``sets_to_win`` sets in each match's latest score document; null if none did."""
    winners = docs_ops.set_winners_of_document(F.col("sets"))
    sets = docs_ops.latest_usable_score_docs(score_docs).select("id", winners.alias("w"))

    return sets.select("id", scoring.match_winner("w", sets_to_win).alias("match_winner"))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each match, how often the same two pairs met on earlier days, and who won."""

    def pair(team: int) -> Column:
        return F.try_element_at(f"players.team_{team}", F.lit(1))["connections"]["pair"].alias(f"pair_{team}")

    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir))
    matches = latest.select("id", iso_date("played_at").alias("played_at"), pair(1), pair(2)).where(
        "played_at IS NOT NULL AND pair_1 <> pair_2"
    )
    known = matches.join(match_winners(inputs.score_docs(spark, base_dir)), "id", "left")
    won_by = F.when(F.col("match_winner") == 1, F.col("pair_1")).when(F.col("match_winner") == 2, F.col("pair_2"))
    rivals = [F.least("pair_1", "pair_2"), F.greatest("pair_1", "pair_2")]
    named = known.select("*", won_by.alias("won_by"), rivals[0].alias("low"), rivals[1].alias("high"))
    earlier = (
        Window.partitionBy("low", "high").orderBy(F.unix_date("played_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    counted = named.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("meetings"),
        F.count_if(F.col("won_by") == F.col("low")).over(earlier).alias("low_wins"),
        F.count_if(F.col("won_by") == F.col("high")).over(earlier).alias("high_wins"),
        F.max("played_at").over(earlier).alias("last_meeting"),
    )
    is_low = F.col("pair_1") == F.col("low")
    return counted.select(
        "id", "played_at", "pair_1", "pair_2", "meetings",
        F.when(is_low, F.col("low_wins")).otherwise(F.col("high_wins")).alias("pair_1_wins"),
        F.when(is_low, F.col("high_wins")).otherwise(F.col("low_wins")).alias("pair_2_wins"),
        "last_meeting",
    )


def rate_players(votes: DataFrame, rounds: int = 20, passed_on: float = 0.85) -> DataFrame:
    """Ratings from votes (voter, receiver, n): a vote is worth the voter's rating over all votes the voter gave.

    Each round reads the last one's ratings from a checkpoint. Only two numbers
    reach the driver: the count of players and, per round, the rating of those
    who never lost, which is shared by all. The ratings themselves are joined
    where the votes are, not sent to all executors by way of the driver.
    """
    given = votes.groupBy(F.col("voter").alias("player_id")).agg(F.sum("n").alias("given"))
    received = votes.select(F.col("receiver").alias("player_id")).distinct()
    players = given.join(received, "player_id", "full_outer").checkpoint()
    count = players.count()
    if not count:
        return players.select("player_id", F.lit(0.0).alias("rating"))
    ratings = players.withColumn("rating", F.lit(1.0 / count))
    for _ in range(rounds):
        unbeaten = ratings.where("given IS NULL").agg(F.sum("rating")).first()[0] or 0.0
        worth = ratings.select(F.col("player_id").alias("voter"), (F.col("rating") / F.col("given")).alias("worth"))
        gains = votes.join(worth.hint("shuffle_hash"), "voter").groupBy(F.col("receiver").alias("player_id")).agg(
            F.sum(F.col("n") * F.col("worth")).alias("gain")
        )
        base = (1 - passed_on) / count + passed_on * unbeaten / count
        rating = F.lit(base) + passed_on * F.coalesce("gain", F.lit(0.0))
        ratings = players.join(gains.hint("shuffle_hash"), "player_id", "left").select("player_id", "given", rating.alias("rating")).checkpoint()
    return ratings.select("player_id", "rating")


def player_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate all players by whom they beat: a win over a strong player counts for more."""
    shared_dir(spark)  # names the checkpoint folder

    def members(team: int) -> Column:
        ids = F.transform(F.coalesce(f"players.team_{team}", F.array()), lambda p: p["id"])
        return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))

    latest = docs_ops.latest_match_docs(inputs.match_docs(spark, base_dir))
    teams = latest.select("id", members(1).alias("a"), members(2).alias("b")).join(
        match_winners(inputs.score_docs(spark, base_dir)).where("match_winner IS NOT NULL"), "id"
    )
    only_a, only_b, first_won = F.array_except("a", "b"), F.array_except("b", "a"), F.col("match_winner") == 1
    results = teams.select(
        F.when(first_won, only_a).otherwise(only_b).alias("winners"), F.when(first_won, only_b).otherwise(only_a).alias("losers")
    ).where("size(winners) > 0 AND size(losers) > 0").checkpoint()
    votes = results.select(F.explode("winners").alias("receiver"), "losers").select("receiver", F.explode("losers").alias("voter"))
    totals = votes.groupBy("voter", "receiver").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    wins = results.select(F.explode("winners").alias("player_id"), F.lit(1).alias("win"))
    losses = results.select(F.explode("losers").alias("player_id"), F.lit(0).alias("win"))
    record = wins.unionByName(losses).groupBy("player_id").agg(
        F.count_if(F.col("win") == 1).alias("wins"), F.count_if(F.col("win") == 0).alias("losses")
    )
    return record.join(rate_players(totals), "player_id")
