"""Evaluation questions in documents: short ones, headlines, and other names."""

from __future__ import annotations

from rallyline.llm import decontamination

# Invented questions.
COPIED = [
    "Who wrote the river song?",
    "Who wrote the old river song?",
    "Who wrote the very old river song?",
    "What Is The Name Of The Small River That Makes The Stone Garden Field Never Dry?",
    "Why?",
]


def found(spark, texts: list[str], questions: list[str]) -> dict:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in decontamination.leaks(docs, items).collect()}


def test_copies_are_found_at_every_place(spark):
    texts = [f"{'light ' * before}{q} Then more." for q in COPIED for before in range(3)]
    assert found(spark, [*texts, "Who wrote the song of the river?"], COPIED) == {(i, i // 3): False for i in range(len(texts))}


def test_names_may_have_another_number_of_words(spark):
    asked = "On some days when it rains Anna buys 12 apples at the market and eats 5 of them"
    texts = [asked.replace("Anna", "Mary Jones"), f"Second Exercise\n{asked.replace('Anna', 'Mary Ann Jones').replace('5', '7')}",
             f"{asked.replace('Anna', 'Mary Jones')} while Anna sings"]
    assert found(spark, texts, [asked]) == {(0, 0): True, (1, 0): True, (2, 0): True}
    back = "When it rains Mary Jones buys 12 apples at the market and then Mary Jones eats them"
    assert found(spark, [back.replace("Mary Jones", "Anna"), back.replace("Mary Jones", "Anna", 1)], [back]) == {(0, 0): True}
