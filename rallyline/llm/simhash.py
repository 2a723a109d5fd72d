"""Near-duplicate documents by SimHash fingerprints.

Every 3-word shingle of a text votes on 64 bits with its XXH64 hash; a
fingerprint bit is set if over half of the shingles set it. Two texts are
linked if their fingerprints differ in at most three bits, and linked texts
form groups.

Copies share a fingerprint, so links are searched between distinct
fingerprints only. Cut in two halves, fingerprints at distance three agree in
one half up to one bit. Each half is therefore indexed once as it is and once
per bit left out; for a left-out bit, fingerprints that have it meet those
that lack it. An equality join on these signatures finds every pair within the
distance; the join condition verifies the distance and keeps only the first
signature that a pair shares, so each link comes out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs, textbatch
from rallyline.llm.columns import fresh_name
from rallyline.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
HALF = 32
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(textbatch.LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    past = list(accumulate(len(w) + 1 for w in words))  # where the next word starts
    count = max(1, len(words) - shingle_words + 1)
    spans = list(zip([0, *past][:count], past[-count:], strict=True))
    votes = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        hashes = b"".join([xxhash.xxh64_digest(joined[a : b - 1], SEED) for a, b in spans[at : at + BLOCK]])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``print``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbatch.slices(batches, text):
            prints = [fingerprint(t, shingle_words) for t in batch.column(text).to_pylist()]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), signed], [*keep, "print"])

    read = docs.select(*dict.fromkeys([*keep, text]))
    return read.mapInArrow(run, docs.select(*keep).schema.add("print", "long"))


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: every two fingerprints of ``prints`` (column ``print``, distinct) that differ in 1 to ``most_bits`` bits."""
    count = most_bits // 2 + 1  # so many segments that one of them differs in at most one bit
    width = -(-64 // count)
    masks = [_signed(((1 << min(width, 64 - at)) - 1) << at) for at in range(0, 64, width)]

    def segment(of: Column) -> Column:
        """The mask of segment number ``of``."""
        return F.element_at(F.array(*map(F.lit, masks)), of + 1)

    bits = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("at"))
    left_out = F.expr("shiftleft(1L, at)")
    without = F.col("print").bitwiseAND(segment(F.floor(F.col("at") / width).cast("int"))).bitwiseAND(F.bitwise_not(left_out))
    has = F.col("print").bitwiseAND(left_out) != 0
    whole = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("at")).select(
        "print", (F.col("at") + 64).alias("at"), F.col("print").bitwiseAND(segment(F.col("at"))).alias("rest")
    )
    with_bit = bits.where(has).select("print", "at", without.alias("rest")).union(whole).alias("x")
    lacking_bit = bits.where(~has).select("print", "at", without.alias("rest")).union(whole).alias("y")

    a, b, at = F.col("x.print"), F.col("y.print"), F.col("x.at")
    apart = a.bitwiseXOR(b)
    number = F.when(at < 64, F.floor(at / width)).otherwise(at - 64)
    first = F.lit(True)
    for i, mask in enumerate(masks[:-1]):
        first = first & ((number <= i) | (F.bit_count(apart.bitwiseAND(F.lit(mask))) > 1))
    same = (at == F.col("y.at")) & (F.col("x.rest") == F.col("y.rest"))
    once = (at < 64) | (a < b)
    return with_bit.join(lacking_bit, same & once & first & (F.bit_count(apart) <= most_bits)).select(a.alias("a"), b.alias("b"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``print, root``: the least fingerprint reachable from each fingerprint that has a link."""
    return connected_components(links(prints.select("print").distinct(), most_bits), "a", "b").withColumnsRenamed(
        {"node": "print"}
    )


def assign_components(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``rows`` (doc_id, print and any more columns) with ``component_id``, the smallest doc_id of the row's group.

    Texts without a word have fingerprint 0 and are linked like any other. Rows
    without a doc_id take part; a group in which no row has one gets null.
    """
    per_print = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    rooted = per_print.join(groups(per_print, most_bits), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("print", "component_id"), "print")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` (doc_id, text and any more columns) of each group of near-duplicates, unchanged.

    The row with the smallest doc_id stays; of rows that share it, the one whose
    text has the smallest hash, and of equal rows one.
    """
    key, text_key = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_text")
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = fingerprints(named, keep=["doc_id", "text_key"], shingle_words=shingle_words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    roots = rows.join(groups(rows, most_bits), "print", "left").select(
        F.coalesce("root", "print").alias("root"), "doc_id", "text_key"
    )
    kept = roots.groupBy("root").agg(first).select(
        F.col("first.doc_id").alias(key), F.col("first.text_key").alias(text_key)
    )
    same = docs["doc_id"].eqNullSafe(kept[key]) & (F.xxhash64(docs["text"]) == kept[text_key])
    return docs.join(kept, same).dropDuplicates([key, text_key]).select(*docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    rows = fingerprints(inputs.documents(spark, base_dir), keep=["doc_id"]).checkpoint()
    return assign_components(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
