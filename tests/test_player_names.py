"""Names linked to players, against a comparison of every name with every player's names."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rallyline.operators.names import LONG_NAME, link_names
from rallyline.plans import players

from conftest import duck


def edits(a: str, b: str) -> int:
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(names, on_record) -> set[tuple]:
    ids = defaultdict(set)
    for player, name in on_record:
        if name and name.strip(" "):
            ids[name.strip(" ").lower()].add(player)
    rows = set()
    for name in {n for n in names if n and n.strip(" ")}:
        near = defaultdict(set)
        for known, owners in ids.items():
            if abs(len(known) - len(name.strip(" "))) <= 2:
                near[edits(name.strip(" ").lower(), known)] |= owners
        best = min(near, default=3)
        found = near[best] if best <= 2 else set()
        rows.add((name, min(found) if len(found) == 1 else None, best if found else None, len(found)))
    return rows


@pytest.mark.parametrize("sample", ["tiny", "odd"])
def test_all_links_are_found(spark, request, sample):
    base = request.getfixturevalue(sample)
    slots = ["team_1_backhand", "team_1_drive", "team_2_backhand", "team_2_drive"]
    names = {row[0] for slot in slots for row in duck(base, f"SELECT DISTINCT {slot} FROM match_rows")[1]}
    on_record = duck(base, "SELECT id, name FROM player_docs")[1]
    assert {tuple(r) for r in players.link_player_names(spark, base).collect()} == expected(names, on_record)


def test_short_long_and_shared_names(spark):
    rng = random.Random(5)

    def misspelled(name: str) -> str:
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "é", "a", "ab"]) + name[at + rng.randrange(2) :]
        return name

    # Made-up names of all lengths, around the length from which another kind of key is used too.
    lengths = [1, 2, 3, 4, 8, 15, *range(LONG_NAME - 4, LONG_NAME + 6), 300]
    known = ["".join(rng.choices("abcdeé 𝄞", k=n)) + "x" for n in lengths for _ in range(4)]
    on_record = [(i, name) for i, name in enumerate(known)] + [(0, "Ana Lima"), (1, "ana lima "), (1, "Ana Limo"), (2, None), (3, "  ")]
    names = [misspelled(name) for name in known for _ in range(4)] + ["Ana Lima", " ANA LIMA", "Ana Limu", "Ana Li", "", " ", None]
    linked = link_names(spark.createDataFrame([(n,) for n in names * 2], "name string"), spark.createDataFrame(on_record, "id long, name string"))
    rows = [tuple(r) for r in linked.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(names, on_record)
