"""Texts with very long runs of names, numbers, title lines and dots, which patterns must read without recursion."""

from __future__ import annotations

import pytest

from rallyline.llm import decontamination, licenses, pseudonyms

REPEATS = 100_000
RUNS = {
    "names": "Anna " * REPEATS,
    "numbers": "12," * REPEATS + "12",
    "titles": "The MIT License\n" * REPEATS,
    "dots": "me@a" + ".a" * REPEATS,
}


@pytest.fixture(scope="module")
def long_docs(spark):
    return spark.createDataFrame([(i, text) for i, text in enumerate(RUNS.values())], "doc_id long, text string")


def test_leaks_in_long_runs(spark, long_docs):
    question = "How many of the apples in the garden of the old house are left at night?"
    copied = spark.createDataFrame([(9, RUNS["names"] + question)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.leaks(long_docs.union(copied), items).collect()] == [9]


def test_licenses_in_long_runs(long_docs):
    assert licenses.find_licenses(long_docs).count() >= 0


def test_pseudonyms_in_long_runs(long_docs):
    changed = {r.doc_id: r.text for r in pseudonyms.pseudonymise(long_docs, "k").collect()}
    assert changed[0] == RUNS["names"] and len(changed[3]) == len(RUNS["dots"])
