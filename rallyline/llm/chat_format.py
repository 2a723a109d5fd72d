"""Conversations as token ids for training, with a mask over what the model should say.

Every turn is encoded by itself, and the marks around it are reserved ids above
the vocabulary. Marks are thus never the result of encoding text, and text can
not become a mark. In the readable form of the same template marks are strings,
so control strings inside a text are escaped, in a way that can be undone.

    <s> [SYSTEM] text </s> [USER] text </s> [ASSISTANT] text </s> [ROLE] name [TEXT] text </s>

The mask covers the assistant's texts and the mark that ends them. It is the
running sum of +1 where such a part starts and -1 behind its end.

A row of the result holds one conversation, or ``MOST_TOKENS`` of it; a longer
one goes on in the next ``part``. Memory therefore follows the longest turn, not
the longest conversation.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rallyline.session import new_run_dir

MARKS = ["<s>", "</s>", "[SYSTEM]", "[USER]", "[ASSISTANT]", "[ROLE]", "[TEXT]", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
START, END, SYSTEM, USER, ASSISTANT, ROLE, TEXT = range(7)  # the others are only escaped
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
# A control string, with the backslashes of earlier escapes behind its first character.
CONTROL = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKS))
# How the vocabulary's authors split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern can't match very long white space in one piece.
LONG_SPACE = re.compile(r"(\s{1000})")
MOST_TOKENS = 1 << 20
SCHEMA = "conv_id long, part int, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """``text`` with a backslash more inside each control string, so that none is left."""
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


class Template:
    """Encodes and reads turns with a file of byte-pair ranks; the marks follow its last id."""

    def __init__(self, ranks: str):
        import tiktoken

        with open(ranks, "rb") as file:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.first = max(merges.values()) + 1

    def ids(self, text: str) -> list[int]:
        """The ids of ``text``, escaped. White space of over 1,000 characters is encoded in pieces."""
        return [i for piece in LONG_SPACE.split(escape(text)) for i in self.encoding.encode_ordinary(piece)]

    def turn(self, role: str, text: str) -> tuple[np.ndarray, int]:
        """The ids of one turn, and how many of them, at its end, the model should learn to say."""
        own = [*self.ids(text), self.first + END]
        if role in ROLES:
            head = [self.first + ROLES[role]]
        else:
            head = [self.first + ROLE, *self.ids(role), self.first + TEXT]
        return np.array(head + own, np.int32), len(own) if role == "assistant" else 0

    def text(self, ids: np.ndarray) -> str:
        """The text of ids between marks, as it was before escaping."""
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode("utf-8"))

    def rendered(self, ids: np.ndarray) -> str:
        """The readable form of ids, marks included."""
        cuts = np.flatnonzero(ids >= self.first)
        pieces = [self.encoding.decode_bytes(x[x < self.first].tolist()).decode("utf-8") for x in np.split(ids, cuts)]
        return pieces[0] + "".join(MARKS[ids[c] - self.first] + p for c, p in zip(cuts, pieces[1:], strict=True))


@lru_cache(maxsize=2)
def template(ranks: str) -> Template:
    """One template per Python worker and file."""
    return Template(ranks)


def mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True from each start up to its end, by a running sum of changes."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def format_conversations(turns: DataFrame, ranks: str, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Rows (``SCHEMA``) of the conversations in ``turns`` (conv_id, turn, role, text), each in the order of its turns.

    ``ranks`` is the path of a file of byte-pair ranks, the same on every
    executor. Null texts and roles count as empty. Turns that share a number
    follow by role and text; rows without a conv_id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form, current, part, held = template(ranks), (), 0, []
        for conv, role, text in _rows(batches, "conv_id", "role", "text"):
            if held and ((conv,) != current or sum(len(ids) for ids, _ in held) >= most_tokens):
                yield _training_row(current[0], part, held)
                part, held = part + 1, []
            if (conv,) != current:
                current, part, held = (conv,), 0, [(np.array([form.first + START], np.int32), 0)]
            held.append(form.turn(role or "", text or ""))
        if held:
            yield _training_row(current[0], part, held)

    order = ["conv_id", "turn", "role", "text"]
    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _training_row(conv: int | None, part: int, turns: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
    ids = np.concatenate([ids for ids, _ in turns])
    ends = np.cumsum([len(ids) for ids, _ in turns])
    learned = np.array([n for _, n in turns])
    columns = [[conv], [part], [ids], [mask(ends - learned, ends, len(ids))]]
    types = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], SCHEMA_NAMES)


SCHEMA_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
)


class _Reader:
    """Digests of one conversation, fed with its rows in order."""

    def __init__(self, form: Template):
        self.form, self.turns, self.loss = form, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.tokens = 0

    def read(self, ids: np.ndarray, learned: np.ndarray) -> None:
        form = self.form
        self.chars, self.tokens = self.chars + len(form.rendered(ids)), self.tokens + len(ids)
        marks = np.flatnonzero(ids >= form.first)
        names = {form.first + mark: role for role, mark in ROLES.items()}
        role = ""
        for at, end in zip(marks, [*marks[1:], len(ids)], strict=True):
            kind, text = int(ids[at]), form.text(ids[at + 1 : end])
            if kind == form.first + ROLE:
                role = text
            elif kind in names or kind == form.first + TEXT:
                self.n_turns += 1
                self.turns.update(f"{names.get(kind, role)}\n{text}\n".encode())
        # Each stretch under the mask is a text of its own.
        edges = np.flatnonzero(np.diff(np.r_[False, learned, False]))
        for start, end in edges.reshape(-1, 2):
            said = ids[start:end]
            for piece in np.split(said, np.flatnonzero(said >= form.first)):
                text = form.text(piece[piece < form.first])
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self, conv: int | None) -> pa.RecordBatch:
        found = [conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.tokens]
        types = [pa.int64() if "long" in field else pa.string() for field in DIGESTS.split(", ")]
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(found, types, strict=True)], names)


def read_back(formatted: DataFrame, ranks: str) -> DataFrame:
    """What the formatted rows say, per conversation: number of turns, digests of all turns and of the text to learn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form, current, reader = template(ranks), (), None
        for batch in batches:
            for i, conv in enumerate(batch.column("conv_id").to_pylist()):
                if (conv,) != current:
                    if reader:
                        yield reader.row(current[0])
                    current, reader = (conv,), _Reader(form)
                ids, learned = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("input_ids", "loss_mask"))
                reader.read(ids, learned)
        if reader:
            yield reader.row(current[0])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, DIGESTS)


def store_and_read(turns: DataFrame) -> DataFrame:
    """Format ``turns``, store the result in a new shared folder, and describe what was stored."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_run_dir(turns.sparkSession, "chat")
    format_conversations(turns, ranks).write.parquet(folder)
    return read_back(turns.sparkSession.read.parquet(folder), ranks)
