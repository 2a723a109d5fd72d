"""Uninterrupted stretches of play, from the times at which the games of a match began.

A match has few games, so what was recorded of it fits in one row. Its sessions
are then found within that row, without another shuffle. Records sent again
collapse before the shuffle, however often a match was sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyline.operators.evaluate import bound

LONGEST_BREAK = dt.timedelta(minutes=45)
LATEST_LANDING = dt.timedelta(days=7)
SESSION = "array<struct<session_start:timestamp,last_game_start:timestamp,game_count:bigint>>"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def match_games(game_starts: DataFrame, latest_landing: dt.timedelta = LATEST_LANDING) -> DataFrame:
    """``match_id, games``: the different records of each match that have a start and landed within ``latest_landing`` of it.

    Also works on a stream, where the rows of a match are its state.
    """
    late = F.unix_micros("landed_at") - F.unix_micros("started_at") > _micros(latest_landing)
    counted = game_starts.where(F.col("started_at").isNotNull() & ~F.coalesce(late, F.lit(False)))
    return counted.groupBy("match_id").agg(F.collect_set(F.struct("started_at", "set_number", "game_number")).alias("games"))


def sessions_of(games: Column | str, longest_break: dt.timedelta = LONGEST_BREAK) -> Column:
    """The sessions of one match, in order: start, last game's start, and number of different games.

    A game belongs to the session of the game before it if it started at most ``longest_break`` later.
    """

    def started(game: Column) -> Column:
        return F.unix_micros(game["started_at"])

    def session(own: Column) -> Column:
        games_played = F.array_distinct(F.transform(own, lambda g: F.struct(g["set_number"], g["game_number"])))
        return F.struct(
            F.get(own, F.lit(0))["started_at"].alias("session_start"),
            F.element_at(own, -1)["started_at"].alias("last_game_start"),
            F.size(games_played).cast("long").alias("game_count"),
        )

    def split(ordered: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(ordered) - 1)
        opens = F.filter(
            places, lambda i: (i == 0) | (started(F.get(ordered, i)) - started(F.get(ordered, i - 1)) > _micros(longest_break))
        )
        return bound(opens, lambda firsts: F.transform(firsts, lambda first, number: bound(
            F.slice(ordered, first + 1, F.coalesce(F.get(firsts, number + 1), F.size(ordered)) - first), session
        )))

    return bound(F.array_sort(games), split).cast(SESSION)


def playing_minutes(game_starts: DataFrame) -> DataFrame:
    """``match_id, playing_minutes``: the length of all sessions of a match; matches without any play are left out."""
    lengths = F.transform(
        sessions_of("games"), lambda s: F.unix_micros(s["last_game_start"]) - F.unix_micros(s["session_start"])
    )
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    return match_games(game_starts).select("match_id", (total / 60_000_000).alias("playing_minutes")).where("playing_minutes > 0")
