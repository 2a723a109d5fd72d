"""The n-gram model against a plain dictionary version, on small rows with odd texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallyline.llm import language_model as lm

SCHEMA = "doc_id long, text string, learn boolean, score double, chunk long"


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</end>"]


class Plain:
    """Interpolated Kneser-Ney with dictionaries."""

    def __init__(self, texts: list[list[str]], order: int):
        self.order = order
        runs = [self.edged(t) for t in texts]
        self.counts = {order: Counter(tuple(r[i - order + 1 : i + 1]) for r in runs for i in range(order - 1, len(r)))}
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.after = {n: defaultdict(list) for n in self.counts}
        for n, counts in self.counts.items():
            for gram, count in counts.items():
                self.after[n][gram[:-1]].append(count)
        self.off = {n: lm.discounts(*(sum(c == i for c in counts.values()) for i in range(1, 5))) for n, counts in self.counts.items()}

    def edged(self, text: list[str]) -> list[str]:
        return ["<edge>"] * (self.order - 1) + text

    def chance(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        n, lower = len(gram), self.chance(gram[1:])
        others = self.after[n].get(gram[:-1])
        if not others:
            return lower
        off, count = self.off[n], self.counts[n][gram]
        free = sum(off[min(c, 3)] for c in others)
        return (count - off[min(count, 3)] + free * lower) / sum(others)

    def score(self, text: list[str]) -> float:
        run = self.edged(text)
        return sum(math.log10(self.chance(tuple(run[i - self.order + 1 : i + 1]))) for i in range(self.order - 1, len(run)))


def made_up(count: int) -> list[str]:
    random = np.random.default_rng(7)
    words = "The river Stone LIGHT over under house garden é À ok. never".split()
    return [" ".join(random.choice(words, random.integers(1, 40), p=np.arange(1, 13) / 78)) for _ in range(count)]


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("chunk_bytes", [400, 1 << 20])
def test_scores_equal_plain_version(spark, monkeypatch, order, chunk_bytes):
    monkeypatch.setattr(lm, "CHUNK_BYTES", chunk_bytes)
    texts = [*made_up(60), None, "", " \n\t ", "unknown words only", "the river " * 200, "the river", "the river"]
    rows = [(None if i == 5 else i % 50, t, None if i == 3 else i % 4 != 0, 0.5, 1) for i, t in enumerate(texts)]
    found = lm.score(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("learn"), order)
    learned = [tokens(t) for _, t, learn, *_ in rows if learn is not False]
    model, counts = Plain(learned, order), Counter(w for t in learned for w in t)
    total = sum(counts.values())

    def plain(row: tuple) -> tuple:
        words = tokens(row[1])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        known = sum(w in counts for w in words)
        return row[0], row[2] is not False, len(words), known, total, round(base, 6), round(model.score(words), 6)

    rounded = Counter((*r[:5], round(r[5], 6), round(r[6], 6)) for r in map(tuple, found.collect()))
    assert rounded == Counter(map(plain, rows))
    for context in [("the",), ("river",), ("never seen",)]:
        context = ("<edge>", *context)[-(order - 1):]
        assert math.isclose(sum(model.chance((*context, w)) for w in [*counts, "never seen"]), 1)


def test_rows_of_counts_are_stored_as_they_are():
    rng = np.random.default_rng(2)
    for size in (0, 1, 3 * lm.ALONE):
        for kinds in (1, 2, 7):
            columns = [(rng.pareto(1, size) * (i % 3) ** 9).astype(np.int64) for i in range(kinds)]
            again = lm.unpacked_rows(lm.packed_rows(columns))
            assert [c.tolist() for c in again] == [c.tolist() for c in columns]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False, 0.0, 1)], SCHEMA)
    row = lm.score(docs, F.col("learn")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert lm.score(docs.limit(0), F.col("learn")).count() == 0
