"""Mixing sources to target weights.

Every source gets a word budget: its weight's share of the mix, capped at a
number of repeats of the source, with what the cap leaves over shared again by
weight among the others. Documents are put in a hash-random order within their
source and taken in that order until the budget is spent, over as many epochs
as it needs.

The order is cut into equal key ranges. Keys are uniform, so ranges hold about
equally many documents, also in a source that holds most of the corpus: no
task sees a whole source. Prefix sums of document sizes come from a sum per
range, a running total over the ranges of a source, and a running total inside
the one range where the budget ends. The key at which it ends then decides
about each document by itself, so no text is shuffled.

The document that crosses the end of a budget is cut there, so every source gives
exactly its target, rounded. Keys come from doc_id and text, so reruns agree and
repeated rows are taken alike; if they cross the end, each is cut to an equal part
of what is left. Null texts have no words; a source without words has nothing to
give, and its documents are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.llm import inputs
from rallyline.llm.columns import fresh_name, small_side

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 17
RANGE_BITS = 12  # 4,096 key ranges per source


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with ``target``, the words to take from each source.

    Sources in code point order, null last, take ``weights`` in turn, again and
    again. All targets add up to ``mix_share`` of all sizes, unless every
    source reaches its cap of ``most_repeats`` times its size.

    With caps c and weights w, targets are min(c, level * w). Sources fill up
    in order of c / w; the level is set by the sources that do not fill up.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weight = F.element_at(cycle, (F.row_number().over(in_turn) - 1) % len(weights) + 1)
    cap = most_repeats * F.col("source_size")
    capped = sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))

    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = (
        filling.rowsBetween(Window.unboundedPreceding, -1),
        filling.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    )
    left = mix_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    # The level if this source and all later ones stay below their caps; the first one that does sets it, and the levels of later ones are lower.
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(later)
    levels = capped.select("*", F.when(level * F.col("weight") <= F.col("cap"), level).alias("own_level"))
    common = F.max("own_level").over(everything)
    target = F.when(common.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), common * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def sized(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``source``, ``key`` (hash-random), ``size`` (words of the text) and the ``keep`` columns of each row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return docs.select(*keep, "source", _key(docs).alias("key"), size)


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(F.lit(SEED), docs["doc_id"], docs["text"])


def _range(key: Column) -> Column:
    return F.shiftright(key, 64 - RANGE_BITS)


def cuts(documents: DataFrame, **options) -> DataFrame:
    """One row per source: source_size, target, epochs, and where the last, partial epoch ends.

    A document is in the partial epoch if its range is before ``cut_range``, or
    is ``cut_range`` and its key is below ``cut_key``. Of the document with that
    key, ``cut_words`` words are. ``options`` go to ``source_targets``.
    """
    ranges = documents.groupBy("source", _range(F.col("key")).alias("range")).agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **options)
    budget, size = F.round("target").cast("long"), F.col("source_size")
    epochs = F.when(size > 0, F.floor(budget / size)).otherwise(0).cast("int")
    plans = targets.select("*", epochs.alias("epochs"), (budget - epochs * size).alias("rest")).checkpoint()

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.select("*", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).alias("r")
    p = plans.alias("p")
    ends = running.join(p, F.col("r.source").eqNullSafe(F.col("p.source"))).where(
        "before < rest and rest <= before + words"
    ).select("r.source", "range", "before", "rest")

    d, e = documents.alias("d"), ends.alias("e")
    here = F.col("d.source").eqNullSafe(F.col("e.source")) & (_range(F.col("d.key")) == F.col("e.range"))
    last = d.join(e, here).groupBy("d.source", "range", "before", "rest", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    in_range = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("words").over(in_range), F.lit(0))
    crossing = last.select("*", start.alias("start")).where("start < rest AND rest <= start + words")
    cut = crossing.select(
        "source", F.col("range").alias("cut_range"), F.col("key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words"),
    )
    return p.join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.source", "source_size", "target", "epochs", "cut_range", "cut_key", "cut_words"
    )


def _copies(key: Column) -> Column:
    """How often the mix takes the whole document with ``key``, given its source's row of ``cuts``."""
    at, end = _range(key), F.col("cut_range")
    partial = (at < end) | ((at == end) & (key < F.col("cut_key")))
    return F.col("epochs") + F.when(partial, 1).otherwise(0)


def _cut_words(key: Column) -> Column:
    """How many words the mix takes of the document with ``key`` besides."""
    return F.when(key == F.col("cut_key"), F.col("cut_words")).otherwise(0)


def _first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``."""
    word = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"
    return F.regexp_substr(text, F.concat(F.lit(f"^(?:{word}){{"), count.cast("string"), F.lit("}+")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (doc_id, text, source and any more columns) as the mix takes them: a row for each time it is taken.

    One document of a source may be there once more with only its first words.
    """
    limits = cuts(sized(docs).checkpoint(), **options)
    key, source, copies = (fresh_name(docs, n) for n in ("mix_key", "mix_source", "mix_copies"))
    limits = small_side(limits.withColumnRenamed("source", source))
    keyed = docs.withColumn(key, _key(docs))
    taken = keyed.join(limits, keyed["source"].eqNullSafe(limits[source]))
    cut = _cut_words(keyed[key])
    # A null for each whole copy, and the number of words of a cut one.
    times = F.concat(F.array_repeat(F.lit(None).cast("long"), _copies(keyed[key])), F.when(cut > 0, F.array(cut)).otherwise(F.array()))
    repeated = taken.select(*[docs[c] for c in docs.columns], F.explode(times).alias(copies))
    text = F.when(F.col(copies).isNull(), F.col("text")).otherwise(_first_words(F.col("text"), F.col(copies)))
    return repeated.withColumn("text", text).drop(copies)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and how many words of it the mix takes."""
    documents = sized(inputs.documents(spark, base_dir), keep=["doc_id"]).checkpoint()
    d, c = documents.alias("d"), small_side(cuts(documents)).alias("c")
    taken = (_copies(F.col("key")) * F.col("size") + _cut_words(F.col("key"))).alias("taken")
    return d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "doc_id", "size", "source_size", "target", taken
    )
