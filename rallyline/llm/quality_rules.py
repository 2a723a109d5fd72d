"""Quality rules whose cut-offs follow each language and source.

Every text is measured once. Two base rules hold everywhere: a text needs 50
words, and at most half of its words may lie in repeated 3-word windows. The
other rules compare a text with the texts around it. A KLL quantile sketch per
(language, source) summarises each measured share over the texts that pass the
base rules; sketches merge, so map tasks pre-aggregate and a group of any size
costs one small row per task. A text is rejected if one of its shares lies
beyond an upper fence,

    q75 + 3 * max(q75 - q25, least spread),

where the least spread keeps groups of near-identical texts from rejecting
slight deviations. The fence of a language holds for all its texts. Its
quartiles are medians over the quartiles of its sources, so a source full of
junk cannot move it. Sources with fewer than ``LEAST_SOURCE`` texts count
together as one. A group whose own fence is lower moves its fence towards that,
the further the more texts it has, half of the way at ``HALF_OWN`` texts. A
language with a single source has nothing to be compared with but itself.

Null texts count as empty (and fail the base rules). Null languages and
sources form groups of their own. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyline.llm import inputs, textbatch
from rallyline.llm.columns import fresh_name, small_side

COUNTS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LEAST_WORDS = 50
SKETCH_K = 1024
HALF_OWN = 200
LEAST_SOURCE = 20
FENCE = 3.0
QUARTILES = (0.25, 0.75)
# Share: (counted, out of, least spread)
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.02),
    "upper": ("n_upper", "word_chars", 0.03),
    "dup_lines": ("n_dup_lines", "n_lines", 0.15),
    "repeats": ("n_repeat_words", "n_words", 0.12),
}


def measure(docs: DataFrame, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default all) and a struct column ``name`` with the ``COUNTS`` of each text."""
    keep = docs.columns if keep is None else keep
    fields = [docs.schema[c] for c in keep]
    counts = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbatch.slices(batches, text):
            counted = pa.StructArray.from_arrays([pa.array(x) for x in _count(textbatch.texts(batch, text))], COUNTS)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), counted], [*keep, name])

    read = docs.select(*dict.fromkeys([*keep, text]))
    return read.mapInArrow(run, T.StructType([*fields, T.StructField(name, counts, False)]))


def _count(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text, in that order."""
    rows, ids, vocabulary = textbatch.words(texts)
    size = len(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    lines, repeated = textbatch.repeated_lines(texts)
    return [
        textbatch.per_row(rows, size),
        textbatch.per_row(rows, size, lengths[ids]),
        textbatch.character_counts(texts, SYMBOLS),
        textbatch.character_counts(texts, UPPER),
        lines,
        repeated,
        textbatch.repeated_window_words(rows, ids, len(vocabulary), size),
    ]


def base_failed(name: str) -> Column:
    """Too few words, or more than half of the words in repeated windows."""
    words, repeats = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    return (words < LEAST_WORDS) | (100 * repeats > 50 * words)


def _share(name: str, share: str) -> Column:
    counted, out_of, _ = SHARES[share]
    return F.col(f"{name}.{counted}") / F.greatest(F.col(f"{name}.{out_of}"), F.lit(1))


def fences(measured: DataFrame, name: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per (language, source): the upper fence of each share, as columns named by ``SHARES``.

    A fence is null where no text of the language passes the base rules.
    """
    sketches = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.when(~base_failed(name), 1)).alias("texts"),
        *[F.kll_sketch_agg_double(F.when(~base_failed(name), _share(name, s)), SKETCH_K).alias(s) for s in SHARES],
    )
    large = F.col("texts") >= LEAST_SOURCE
    sources = sketches.groupBy("lang", large.alias("large"), F.when(large, F.col("source")).alias("source")).agg(
        *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]
    )
    # With an even number of sources this takes the lower of the two in the middle.
    typical = sources.groupBy("lang").agg(
        *[F.percentile_approx(_quantile(F.col(s), q), 0.5).alias(f"{s}_{q}") for s in SHARES for q in QUARTILES]
    )

    def fence(share: str) -> Column:
        own = _fence(share, *[_quantile(F.col(f"s.{share}"), q) for q in QUARTILES])
        common = _fence(share, *[F.col(f"t.`{share}_{q}`") for q in QUARTILES])
        trust = F.col("s.texts") / (F.col("s.texts") + HALF_OWN)
        return (common + trust * F.least(F.coalesce(own - common, F.lit(0.0)), F.lit(0.0))).alias(share)

    return (
        sketches.alias("s")
        .join(typical.alias("t"), F.col("s.lang").eqNullSafe(F.col("t.lang")))
        .select("s.lang", "s.source", *[fence(s) for s in SHARES])
    )


def _quantile(sketch: Column, q: float) -> Column:
    """The quantile of a sketch, null if it is empty."""
    return F.kll_sketch_get_quantile_double(F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch), F.lit(q))


def _fence(share: str, low: Column, high: Column) -> Column:
    return high + FENCE * F.greatest(high - low, F.lit(SHARES[share][2]))


def judge(measured: DataFrame, limits: DataFrame, name: str, verdict: str, lang: str = "lang",
          source: str = "source") -> DataFrame:
    """``measured`` with the boolean column ``verdict``: true where the text passes every rule."""
    m, f = measured.alias("m"), small_side(limits).alias("f")
    same_group = F.col(f"m.{lang}").eqNullSafe(F.col("f.lang")) & F.col(f"m.{source}").eqNullSafe(F.col("f.source"))
    within = ~base_failed(f"m.{name}")
    for share in SHARES:
        within = within & (_share(f"m.{name}", share) <= F.coalesce(F.col(f"f.{share}"), F.lit(float("inf"))))
    return m.join(f, same_group, "left").select("m.*", within.alias(verdict))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any more columns) that pass every rule, unchanged.

    The texts are measured in two passes, once for the fences and once for the
    verdicts, so that no text is shuffled or stored.
    """
    name = fresh_name(docs, "measures")
    limits = fences(measure(docs, name, keep=["lang", "source"]), name)
    judged = judge(measure(docs, name), limits, name, verdict := fresh_name(docs, "verdict"))
    return judged.where(F.col(verdict)).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document: n_words, word_chars, ..., base_failed, kept."""
    measured = measure(inputs.documents(spark, base_dir), "measures", keep=["doc_id", "lang", "source"]).checkpoint()
    return judge(measured, fences(measured, "measures"), "measures", "kept").select(
        "doc_id", "measures.*", base_failed("measures").alias("base_failed"), "kept"
    )
