"""Vector codes against plain Python integers, with ties, odd rows and values beyond one limb."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def plain(rows: list[tuple]) -> dict:
    """The same codes by nested loops."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:256]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda v, p: min((apart(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(4):
        members = [[[] for _ in b] for b in books]
        for _, v, _ in kept:
            for p in range(4):
                members[p][pick(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members[p], books[p])] for p in range(4)]
    numbers = ",".join(str(x) for b in books for e in b for x in e)
    found = [(i, [pick(v, p) for p in range(4)], label) for i, v, label in kept]
    errors = [(i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label) for i, best, label in found]
    of = lambda label: sum(e for _, _, e, other in errors if other == label)
    return sorted((i, code, e, of(label), hashlib.sha256(numbers.encode()).hexdigest()) for i, code, e, label in errors)


def test_codes_equal_nested_loops(spark):
    random = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in random.normal(size=8).astype(np.float32)], int(i % 3), "x", 1) for i in random.permutation(330)]
    rows += [(r[0], r[1], None, None, None) for r in rows[:5]]  # repeated vectors with a null label
    rows += [(900, None, 1, None, None), (901, [1.0, None] * 4, 1, None, None), (902, [math.nan] * 8, 1, None, None),
             (903, [math.inf] + [0.0] * 7, None, None, None), (904, [-30000.0, 30000.0] * 4, 1, None, None)]
    short = [(905, [1.0] * 4, 1, None, None), (906, [], 1, None, None)]
    found = vector_codes.compress(spark.createDataFrame(rows + short, SCHEMA))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_usable_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA)).count() == 0


@settings(deadline=None, max_examples=50)
@given(st.lists(st.lists(st.integers(-(2**27), 2**27), min_size=5, max_size=5), min_size=2, max_size=6))
def test_products_are_exact(numbers):
    a = np.array(numbers, np.int64)
    exact = [[sum(x * y for x, y in zip(u, v)) for v in numbers] for u in numbers]
    assert vector_codes.products(a, a).tolist() == exact
    assert vector_codes.products(a * 2**3, a).tolist() == [[8 * x for x in row] for row in exact]
