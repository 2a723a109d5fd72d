"""Repair by block tables against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyline.llm import conversation_repair as cr

SPACE = " \t\n\x0b\f\r"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cost, edit names and repaired lines of the best edits of (role, text, fault), by trying all, cheapest first."""
    paths, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heappop(paths)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        steps = [("I", 3, 0, other, "") for other in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            heappush(paths, (cost + 4, audit + "D", i + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append(("K", extra, 1, role, text))
                steps += [("R", 3 + extra, 1, other, text) for other in ("user", "assistant")]
        for name, more, taken, role, text in steps:
            after = roles + role[:1]
            if role and any(SOUND.fullmatch(after + rest) for rest in ("", "a", "ua")):
                heappush(paths, (cost + more, audit + name, i + taken, after, (*lines, f"{role}:{text}")))


def plain(rows: list[tuple]) -> tuple:
    """Everything that ``repair`` reports for the rows (turn, role, text) of one conversation."""
    rows = sorted(((t is not None, t or 0, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [n for known, n, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = cheapest(turns)
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_a_full_search(spark):
    random = np.random.default_rng(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "cut", "Why? ", "", " \x0b", None, "und so"]
    talks = {i: [(None if random.random() < 0.1 else int(random.integers(0, 9)), roles[random.integers(8)], texts[random.integers(8)])
                 for _ in range(random.integers(1, 8))] for i in range(150)}
    rows = [(i, *turn, "x") for i, talk in talks.items() for turn in talk] + [(None, 1, "user", "Hm.", None)]
    found = {r[0]: tuple(r[1:]) for r in cr.repair(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string"),
        spark.createDataFrame([(0,), (777,)], "conv_id long"),
    ).collect()}
    talks[None] = [(1, "user", "Hm.")]
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", cr.NOTHING)
    assert found == {i: plain(talk) for i, talk in talks.items()}


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 8), max_size=40))
def test_blocks_equal_single_steps(symbols):
    turns = np.array(symbols, np.int64)
    assert cr.block_table().repair(turns) == one_by_one().repair(turns)


@lru_cache(None)
def one_by_one() -> cr.BlockTable:
    return cr.BlockTable(block=1)


def test_long_conversation(spark):
    talk = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}. " + "long " * 50 + ".") for i in range(1, 30_001)]
    row = cr.repair(spark.createDataFrame(talk + talk[:1] * 500, "conv_id long, turn long, role string, text string")).first()
    assert (row.duplicate, row.illegal, row.cost, row.audit) == (500, 500, 2000, "K" + "D" * 500 + "K" * 29_999)
