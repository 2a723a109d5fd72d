"""Arrow and numpy helpers for tasks that look at every word of a text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Spark hands texts to these helpers in Arrow
batches; every helper works on a slice of some megabytes, so memory does not
follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
TEXT = pa.large_string()
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in pieces whose ``column`` holds about ``max_bytes``; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column as large strings with null as the empty text."""
    return pc.fill_null(batch.column(column).cast(TEXT), "")


def pieces(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row number and vocabulary number of each list element, and the vocabulary of distinct elements."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = pc.list_flatten(lists).dictionary_encode()
    return np.repeat(np.arange(len(lists)), lengths), coded.indices.to_numpy(), coded.dictionary


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row number and vocabulary number of each word, in order, and the vocabulary."""
    rows, ids, vocabulary = pieces(pc.ascii_split_whitespace(column))
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if blank >= 0:  # what the split leaves before a leading or after a trailing space
        keep = ids != blank
        rows, ids = rows[keep], ids[keep]
    return rows, ids, vocabulary


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``weights`` (or the number of entries) for each row number below ``count``."""
    return np.bincount(rows, weights=weights, minlength=count).astype(np.int64)


def repeated_window_words(rows: np.ndarray, ids: np.ndarray, vocabulary_size: int, count: int) -> np.ndarray:
    """For each row, the words that lie in a 3-word window found at least twice in that row."""
    if len(ids) < 3:
        return np.zeros(count, np.int64)
    inside = np.flatnonzero(rows[:-2] == rows[2:])
    size = np.int64(max(vocabulary_size, 1))
    pairs = _renumbered(ids[inside].astype(np.int64) * size + ids[inside + 1])
    triples = _renumbered(pairs * size + ids[inside + 2])
    own = _renumbered(rows[inside].astype(np.int64) * np.int64(len(inside) + 1) + triples)
    again = inside[np.bincount(own, minlength=1)[own] > 1]
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[again + shift] = True
    return per_row(rows[covered], count)


def _renumbered(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers from 0 upward, so that products of them stay within 64 bits."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def character_counts(column: pa.Array, characters: str) -> np.ndarray:
    """For each text, how many of its characters are among the ASCII ``characters``."""
    wanted = np.zeros(256, np.int8)
    wanted[list(characters.encode("ascii"))] = 1
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(len(column), np.int64)
    found = wanted[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
    return np.diff(np.r_[0, np.cumsum(found, dtype=np.int64)][offsets - offsets[0]])


def repeated_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word, and how many of those equal an earlier line of the text."""
    rows, ids, vocabulary = pieces(pc.split_pattern(column, "\n"))
    worded = (pc.binary_length(pc.ascii_trim_whitespace(vocabulary)).to_numpy() > 0)[ids]
    rows, ids = rows[worded], ids[worded].astype(np.int64)
    size = np.int64(max(len(vocabulary), 1))
    different = np.unique(rows * size + ids) // size
    lines = per_row(rows, len(column))
    return lines, lines - per_row(different, len(column))
