"""Repairing the structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn can be kept, given another role, or
deleted, and an empty turn can be inserted; the cheapest edits that give a sound
conversation are looked for. Blank and repeated turns must go, and truncated
ones cost extra unless they go.

For each place in a conversation there is a vector of costs: what it takes to
repair the rest, given which role came last before it. Less their minimum, few
different vectors exist, so the step from the vector behind a block of turns to
the one before it is tabulated once for every vector and every possible block of
``BLOCK`` turns. Long conversations are read block by block, from the end, by
looking up these steps. To trace the edits from the start, each block is
expanded backward into the vectors inside it. They tell at every turn which
edits still lead to the least cost, so ties are settled by name at once.

Faults are judged by DataFrame expressions. Equal turns travel as one row with a
count. The turns of a conversation then pass through one task in order, since
its digest has to be computed in order. That task holds a byte for each turn and
keeps texts beyond some megabytes in a temporary file.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 20
BLANK = r"\A[\x20\x09-\x0D]*+\z"
OPEN_END = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*+\z"
SPOOLED_BYTES = 4 << 20

# What came last: nothing, a system, a user or an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
ROLES = {"u": "user", "a": "assistant"}
# A turn as the repair sees it: one that must go, or its role's initial ("-" for others) and whether it is truncated.
GONE = 0
SYMBOLS = {(role, cut): 1 + 2 * i + cut for i, role in enumerate("sua-") for cut in (0, 1)}
KINDS = {symbol: kind for kind, symbol in SYMBOLS.items()}


def edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Name, cost and next state of every edit that takes a turn, in ASCII order of names."""
    yield "D", DELETE, state
    if symbol != GONE:
        role, cut = KINDS[symbol]
        if role in FOLLOWS[state]:
            yield "K", TRUNCATED * cut, FOLLOWS[state][role]
        for other in FOLLOWS[state].keys() & ROLES.keys():
            yield "R", REROLE + TRUNCATED * cut, FOLLOWS[state][other]


def inserted(state: int) -> int:
    """The state behind an inserted turn: each state lets one of the two roles follow."""
    return FOLLOWS[state]["a" if state == AFTER_USER else "u"]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may also be inserted first; two inserts lead back to where further ones add nothing."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[inserted(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, NEVER, NEVER, 0])


def before(symbol: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, given those behind it."""
    return _with_inserts([min(cost + costs[then] for _, cost, then in edits(symbol, state)) for state in range(4)])


class BlockTable:
    """The normalised cost vectors, and for each of them and each block of turns the step to the vector before the block."""

    def __init__(self, block: int = BLOCK):
        symbols = range(len(SYMBOLS) + 1)
        self.block = block
        self.vectors: list[tuple[int, ...]] = [tuple(c - min(END) for c in END)]
        number, steps = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows while it is read, until no new vector turns up
            for symbol in symbols:
                costs = before(symbol, vector)
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in number:
                    number[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                steps.append((number[reduced], least))
        one = np.array(steps, np.int64).reshape(len(self.vectors), len(symbols), 2)
        self.weights = len(symbols) ** np.arange(block - 1, -1, -1)
        self.next = np.zeros((len(self.vectors), len(symbols) ** block), np.int64)
        self.added = np.zeros_like(self.next)
        blocks = np.array(list(product(symbols, repeat=block)))
        for start in range(len(self.vectors)):
            at = np.full(len(blocks), start)
            for place in range(block - 1, -1, -1):
                step = one[at, blocks[:, place]]
                at, self.added[start] = step[:, 0], self.added[start] + step[:, 1]
            self.next[start] = at

    def repair(self, turns: np.ndarray) -> tuple[int, str]:
        """The least cost and the names of the edits, in order; of equally cheap ones the ASCII-least."""
        whole = len(turns) - len(turns) % self.block
        codes = (turns[:whole].reshape(-1, self.block) @ self.weights).tolist()
        behind, cost, at = [], min(END), 0
        # The last turns that fill no block are stepped through one by one.
        rest = self._expand(turns[whole:].tolist(), 0)
        if len(rest) > 1:
            least = min(rest[0])
            cost += least
            at = self.vectors.index(tuple(c - least for c in rest[0]))
        for code in reversed(codes):
            behind.append(at)
            cost += int(self.added[at, code])
            at = int(self.next[at, code])
        total, state, names = cost + self.vectors[at][START], START, []
        for i, end in enumerate(reversed(behind)):
            symbols = turns[i * self.block : (i + 1) * self.block].tolist()
            state = self._trace(symbols, self._expand(symbols, end), state, names)
        state = self._trace(turns[whole:].tolist(), rest, state, names)
        while state not in (START, AFTER_ASSISTANT):
            names.append("I")
            state = inserted(state)
        return total, "".join(names)

    def _expand(self, symbols: list[int], end: int) -> list[tuple[int, ...]]:
        """The costs before each of the turns and behind the last one."""
        costs = [self.vectors[end]]
        for symbol in reversed(symbols):
            costs.append(before(symbol, costs[-1]))
        return costs[::-1]

    @staticmethod
    def _trace(symbols: list[int], costs: list[tuple[int, ...]], state: int, names: list[str]) -> int:
        """Add the first of the cheapest edits for each turn to ``names``; returns the state behind them."""
        for symbol, here, then in zip(symbols, costs, costs[1:]):
            left, taken = here[state], False
            while not taken:
                options = [(name, cost + then[to], to, True) for name, cost, to in edits(symbol, state)]
                options.append(("I", INSERT + here[inserted(state)], inserted(state), False))
                name, _, state, taken = min(o for o in options if o[1] == left)
                names.append(name)
                left = here[state]
        return state


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    """One table per Python worker."""
    return BlockTable()


def judged(turns: DataFrame) -> DataFrame:
    """Equal turns as one row: conv_id, turn, role, text, ``copies`` and the first one's ``fault`` (null: none).

    Further copies are repeated turns, unless they are blank.
    """
    own = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = filled.groupBy(*own).agg(F.count("*").alias("copies"))
    text_key = F.sha2("text", 256)
    # Equal turns are one row by now, so a group has as many rows as a text has turn numbers.
    firsts = rows.groupBy("conv_id", "role", text_key.alias("text_key")).agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    )
    r, f = rows.alias("r"), firsts.alias("f")
    same = F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("r.role") == F.col("f.role")) & (
        F.sha2("r.text", 256) == F.col("f.text_key")
    )
    fault = (
        F.when(F.col("r.text").rlike(BLANK), "blank")
        .when(~F.col("r.turn").eqNullSafe(F.col("f.first.turn")), "duplicate")
        .when(F.col("r.text").rlike(OPEN_END), "truncated")
    )
    return r.join(f, same).select("r.*", fault.alias("fault"))


RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
NOTHING = hashlib.sha256(b"").hexdigest()


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults, repair cost and edits.

    Turns are ordered by number, null first, then by role and text. ``gaps`` are
    missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` count turns
    by their first fault, ``illegal`` counts neighbours whose roles do not follow
    each other. ``audit`` has an initial for each edit: Keep, Rerole, Delete,
    Insert. ``repaired_sha256`` is the digest of the repaired turns, a line
    ``role:text`` for each. A null role or text counts as a space, and rows without
    a conv_id are a conversation. ``conversations`` may name more of them
    (conv_id); those without turns get zeros and the digest of an empty text.
    """
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    numbers = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps")
    )
    order = ["conv_id", "turn", "role", "text"]
    placed = judged(turns).repartition("conv_id").sortWithinPartitions(*order)
    schema = turns.select("conv_id").schema
    for field in RESULT.split(", "):
        schema = schema.add(*field.split())
    repaired = placed.select(*order, "copies", "fault").mapInArrow(_repair_all, schema)
    k, n, r = known.distinct().alias("k"), numbers.alias("n"), repaired.alias("r")
    joined = k.join(n, F.col("k.conv_id").eqNullSafe(F.col("n.conv_id")), "left").join(
        r, F.col("k.conv_id").eqNullSafe(F.col("r.conv_id")), "left"
    )
    defaults = {"audit": "", "repaired_sha256": NOTHING}
    return joined.select("k.conv_id", *[
        F.coalesce(c, F.lit(defaults.get(c, 0))).alias(c) for c in ["gaps", *(f.split()[0] for f in RESULT.split(", "))]
    ])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(f.split()[0] for f in RESULT.split(", "))]
    found = []
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        found.append((conv_id, *_repair_one(rows)))
        if len(found) == 1000:
            yield _batch(found, names)
            found = []
    if found:
        yield _batch(found, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c) for c in zip(*rows)]
    columns[0] = columns[0].cast(pa.int64())  # also if all are null
    return pa.RecordBatch.from_arrays(columns, names)


def _repair_one(rows: Iterator[tuple]) -> tuple:
    """What ``RESULT`` lists, for the turns of one conversation in order."""
    symbols, count, illegal, last = bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    with tempfile.SpooledTemporaryFile(max_size=SPOOLED_BYTES) as texts:
        for _, _, role, text, copies, fault in rows:
            first = role[:1]
            illegal += last is not None and last + first not in ("su", "ua", "au")
            illegal += copies - 1  # no role follows itself
            last = first
            again = "blank" if fault == "blank" else "duplicate"
            if fault:
                count[fault] += 1
            count[again] += copies - 1
            gone = fault in ("blank", "duplicate")
            symbols.append(GONE if gone else SYMBOLS[first if first in ("s", "u", "a") else "-", int(fault == "truncated")])
            symbols.extend(bytes(copies - 1))
            if not gone:  # only these can be part of the result
                for part in (role, text):
                    coded = part.encode()
                    texts.write(len(coded).to_bytes(8, "little") + coded)
        cost, audit = block_table().repair(np.frombuffer(symbols, np.uint8).astype(np.int64))
        texts.seek(0)
        return *count.values(), illegal, cost, audit, _digest(symbols, audit, texts)


def _digest(symbols: bytearray, audit: str, texts) -> str:
    """SHA-256 of the repaired turns."""

    def read() -> bytes:
        return texts.read(int.from_bytes(texts.read(8), "little"))

    digest, state, turns, line_break = hashlib.sha256(), START, iter(symbols), b""
    for edit in audit:
        role, text = b"", b""
        if edit != "I" and next(turns) != GONE:
            role, text = read(), read()
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWS[state][role[:1].decode()]
        else:
            state = inserted(state)
            role = ROLES["a" if state == AFTER_ASSISTANT else "u"].encode()
        digest.update(line_break + role + b":" + text)
        line_break = b"\n"
    return digest.hexdigest()
