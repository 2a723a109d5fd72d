"""Finding names that are spelled slightly differently, without comparing all with all.

Two texts that are at most two edits apart become equal when at most two
characters are deleted from each. So every name is filed under all that such
deletions leave of it, and only names filed under the same key are compared.
What is left of a name is nearly as long as the name, so a common first name
never brings many players together.

A long name would have too many keys of that kind. It is cut into three pieces
instead: two edits leave one of them as it is, moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
LONG_NAME = 40


def compared(name: Column | str) -> Column:
    """A name as it is compared: in small letters, without spaces around it; null if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def _deletions(name: Column) -> Column:
    """Hashes of all that is left of ``name`` when up to two characters are deleted."""

    def less_one(text: Column) -> Column:
        # The place behind the last character deletes nothing.
        places = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    less_two = F.flatten(F.transform(F.array_distinct(less_one(name)), less_one))
    return F.array_distinct(F.transform(less_two, lambda text: F.xxhash64(text)))


def _pieces(name: Column, reach: int) -> Column:
    """Hashes of the pieces of names that are up to ``reach`` characters longer or shorter, moved by up to ``reach``."""
    around = F.sequence(F.lit(-reach), F.lit(reach)) if reach else F.array(F.lit(0))

    def piece(length: Column, number: Column, moved: Column) -> Column:
        start, end = (F.floor(length * n / (MOST_EDITS + 1)).cast("int") for n in (number, number + 1))
        return F.xxhash64(length, number, F.substr(name, start + moved + 1, end - start))

    def of_length(length: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(MOST_EDITS))
        return F.flatten(F.transform(numbers, lambda n: F.transform(around, lambda moved: piece(length, n, moved))))

    return F.array_distinct(F.flatten(F.transform(around, lambda more: of_length(F.length(name) + more))))


def similar_names(searched: DataFrame, known: DataFrame) -> DataFrame:
    """``spelling, known, distance`` for all pairs of ``searched`` (spelling) and ``known`` (known) up to two edits apart."""
    spelling, name = F.col("spelling"), F.col("known")
    asked = F.when(F.length(spelling) <= LONG_NAME, _deletions(spelling)).otherwise(_pieces(spelling, MOST_EDITS))
    # A known name near the limit is filed both ways, since a searched one may lie on either side of it.
    none = F.array().cast("array<bigint>")
    filed = F.concat(
        F.when(F.length(name) <= LONG_NAME + MOST_EDITS, _deletions(name)).otherwise(none),
        F.when(F.length(name) > LONG_NAME - MOST_EDITS, _pieces(name, 0)).otherwise(none),
    )
    candidates = searched.select("spelling", F.explode(asked).alias("key")).join(known.select("known", F.explode(filed).alias("key")), "key")
    measured = candidates.select("spelling", "known", F.levenshtein("spelling", "known", MOST_EDITS).alias("distance"))
    return measured.where("distance >= 0").distinct()


def link_names(names: DataFrame, players: DataFrame) -> DataFrame:
    """The player behind each different ``name``, given every ``id`` and ``name`` on record.

    ``distance`` is the least number of edits to any player's name, null above
    two; ``candidates`` counts the players at that distance, and ``player_id``
    is set if there is only one. Null and blank names are left out.
    """
    wanted = names.select("name", compared("name").alias("spelling")).where("spelling IS NOT NULL").distinct()
    on_record = players.select(F.col("id").alias("player_id"), compared("name").alias("known")).where("known IS NOT NULL").distinct()
    spellings, known = wanted.select("spelling").distinct(), on_record.select("known").distinct()
    equal = F.col("spelling") == F.col("known")
    exact = spellings.join(known, equal).withColumn("distance", F.lit(0))
    links = exact.unionByName(similar_names(spellings.join(known, equal, "left_anti"), known))
    fits = links.join(on_record, "known").groupBy("spelling", "distance").agg(
        F.count_distinct("player_id").alias("candidates"), F.min("player_id").alias("first")
    )
    best = fits.groupBy("spelling").agg(F.min(F.struct("distance", "candidates", "first")).alias("best"))
    return wanted.join(best, "spelling", "left").select(
        "name",
        F.when(F.col("best.candidates") == 1, F.col("best.first")).alias("player_id"),
        "best.distance",
        F.coalesce("best.candidates", F.lit(0).cast("long")).alias("candidates"),
    )
