"""Finding known licences in texts by canonical digests.

Two copies of a licence rarely agree letter by letter. A canonical form removes
what does not matter: case, punctuation, line breaks, titles, copyright lines and
differences between equivalent spellings. Its digest is then looked up by a
hash join among the digests of known licence texts and notices.

Looked up are the whole text, each of its paragraphs and each of its lines, so
a licence file is found as well as a notice inside an article. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs
from rallyline.llm.license_texts import TEXTS, full_texts, notices
from rallyline.operators.evaluate import computed_once

# Every known text holds one of these words, so a text without them needs no look-up.
MARKS = r"(?i)licen[cs]e|permi|redistribut|under|warrant"
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\)|©|all rights reserved)[^\n]*$"
# Lines above a text that only name a licence, such as "The 2-Clause BSD License".
TITLE_WORDS = (
    r"the|mit|isc|bsd|apache|gnu|lesser|library|affero|general|mozilla|public|new|modified|simplified|revised|original"
    r"|expat|x11|clause|licen[cs]e|version|v?[0-9]+"
)
TITLE = rf"\A(?:\s*+(?=[^\n]*licen[cs]e)[^\p{{L}}\p{{N}}\n]*+(?:(?:{TITLE_WORDS})(?![\p{{L}}\p{{N}}])[^\p{{L}}\p{{N}}\n]*+)++\n)++"
# Spellings that count as the same.
EQUIVALENT = {
    "licenc": "licens",
    r"sub[- ]licens": "sublicens",
    r"non[- ]commercial": "noncommercial",
    r"share[- ]alike": "sharealike",
    r"no[- ]derivatives": "noderivatives",
    r"organis": "organiz",
    r"merchantib": "merchantab",
    r"https?://(?:www\.)?": "",
    r"\bversion (?=[0-9])|\bv\.? ?(?=[0-9])": "",
    r"&": " and ",
}
SHORTEST_PARAGRAPH = 100


def canonical(text: Column) -> Column:
    """What is left of a text when case, punctuation, titles, copyright lines and spelling do not count."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, TITLE, "")
    for spelling, standard in EQUIVALENT.items():
        text = F.regexp_replace(text, spelling, standard)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest, license``: known texts and notices, and long paragraphs that only one licence has."""
    texts = [*TEXTS.items(), *full_texts()]
    paragraphs = [(k, p) for k, text in texts for p in re.split(r"\n\s*\n", text) if len(p) >= SHORTEST_PARAGRAPH]
    known = spark.createDataFrame([*texts, *notices(), *paragraphs], "license string, text string")
    known = known.where(canonical(F.col("text")) != "")
    by_digest = known.groupBy(_digest(F.col("text")).alias("digest"))
    return by_digest.agg(F.min("license").alias("license"), F.max("license").alias("other")).where("license = other").drop("other")


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, whole_text`` for each doc_id whose text (null: none) is or holds a known licence.

    ``whole_text`` says that the text is nothing but a licence. Rows that share
    a doc_id are reported together.
    """
    text = F.col("text")
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n"))
    marked = F.transform(parts, lambda part, i: F.struct((i == 0).alias("whole"), part.alias("part")))
    looked_up = docs.where(text.rlike(MARKS)).select(
        "doc_id", F.explode(F.filter(marked, lambda p: p["part"].rlike(MARKS))).alias("p")
    )
    digests = computed_once(looked_up.select("doc_id", "p.whole", _digest(F.col("p.part")).alias("digest")))
    # The known texts are a constant of this module, a few thousand rows.
    found = digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest")
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences found in the documents."""
    return find_licenses(inputs.documents(spark, base_dir))
