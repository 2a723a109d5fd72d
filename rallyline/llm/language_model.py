"""Scoring texts with an n-gram model that is learned from the corpus itself.

The model is an interpolated Kneser-Ney model with three discounts for each
order. Words are runs of characters other than white space, in small letters;
every text is closed by an end token.

N-grams are known by hashes, which get longer with the corpus, so that about one
look-up in a million meets another n-gram's hash. Texts are gathered into chunks of some
megabytes, and each chunk asks once for every different n-gram in it. What
chunks send is therefore already combined, and no common word or passage makes a
task larger than others. The hash range is cut into slices. A task merges what
all chunks send to a slice into a sorted array of hashes with their counts,
stores it in a file, maps that into memory, and looks up the n-grams of each
chunk. A chunk gets back the counts of exactly its own n-grams and scores its
texts with them. The whole model is never in one place, so it may grow with the
corpus: nothing is pruned or sampled.

Orders are counted from the longest down. Shorter n-grams are not judged by how
often they occur but by how many different words stand before them. So each
different n-gram has to be reported to its shorter ones exactly once. The slice
appoints one of the chunks that hold the n-gram to do that.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs, textbatch

ORDER = 3
CHUNK_BYTES = 4 << 20
CHUNKS_PER_SLICE = 2
ALONE = 4096  # so many numbers make it worth compressing each byte of them by itself
PIECE = struct.Struct("<Q?")
SPARE_BITS = 18  # of a hash, beyond what it takes to number the bytes of all texts
EDGE, END = 0, 1  # numbers of the tokens before and behind each text; words follow
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)  # where too few n-grams were counted to estimate them
# What a slice knows about an n-gram: how often it counts; how many n-grams that continue it have count 1, 2, and 3 or
# more; what the counts beyond 3 come to beyond 3; its plain occurrences.
FIELDS = ("count", "ones", "twos", "more", "beyond", "seen")
TOTALS = ("different", "n1", "n2", "n3", "n4", "sum", "words")


@dataclass(frozen=True)
class Layout:
    """The longest n-grams' number of words, and how the n-grams' hashes are spread over slices."""

    order: int
    slices: int
    key_bits: int

    def bounds(self) -> np.ndarray:
        """The first hash of each slice, and one past the last."""
        return np.array([(i << self.key_bits) // self.slices for i in range(self.slices + 1)], np.int64)


def packed(columns: list[np.ndarray]) -> bytes:
    """Non-negative integers of equally long columns, compressed.

    Equal bytes of all numbers of a column come together, and bytes that are zero everywhere are left out. Of many
    numbers, each byte is compressed by itself, or left as it is if that is shorter, as for the low bytes of hashes.
    """
    planes: list[bytes] = []
    for column in columns:
        width = max(1, -(-int(column.max(initial=0)).bit_length() // 8))
        whole = np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8)
        planes += [bytes([width]), *(whole[:, i].tobytes() for i in range(width))]
    size = len(columns[0])
    out = [size.to_bytes(8, "little")]
    for piece in planes if size >= ALONE else [b"".join(planes)]:
        short = zstandard.compress(piece, 3)
        plain = len(short) >= len(piece)
        out += [PIECE.pack(len(piece) if plain else len(short), plain), piece if plain else short]
    return b"".join(out)


def unpacked(data: bytes) -> list[np.ndarray]:
    """What ``packed`` was given; columns of small numbers take few bytes, so cast what you calculate with."""
    size, pieces, at = int.from_bytes(data[:8], "little"), [], 8
    while at < len(data):
        length, plain = PIECE.unpack_from(data, at)
        at += PIECE.size + length
        pieces.append(data[at - length : at] if plain else zstandard.decompress(data[at - length : at]))
    planes, columns, at = np.frombuffer(b"".join(pieces), np.uint8), [], 0
    while at < len(planes):
        width = int(planes[at])
        kind = np.dtype(f"<u{1 << (width - 1).bit_length()}")
        column = np.zeros((size, kind.itemsize), np.uint8)
        column[:, :width] = planes[at + 1 : at + 1 + size * width].reshape(width, size).T
        columns.append(column.view(kind).ravel())
        at += 1 + size * width
    return columns


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(-1 - int(numbers.max(initial=0))))


def packed_rows(columns: list[np.ndarray]) -> bytes:
    """The same for columns whose small numbers go together: each different row is stored once, and known by a number.

    Frequent rows get small numbers. What a number has beyond its lowest bits is stored apart.
    """
    if len(columns) == 1 or len(columns[0]) < ALONE:
        return bytes([0]) + packed(columns)
    bits = 63 // len(columns)
    joint = sum((c.astype(np.int64) & ((1 << bits) - 1)) << (bits * i) for i, c in enumerate(columns))
    coded = pa.array(joint).dictionary_encode()
    number = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(number), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    rows = packed([coded.dictionary.to_numpy()[order]])
    return bytes([bits]) + len(rows).to_bytes(4, "little") + rows + packed([rank[number], *(c.astype(np.int64) >> bits for c in columns)])


def unpacked_rows(data: bytes) -> list[np.ndarray]:
    """What ``packed_rows`` was given, again in as few bytes as the numbers need."""
    bits = data[0]
    if not bits:
        return unpacked(data[1:])
    end = 5 + int.from_bytes(data[1:5], "little")
    rows, (number, *beyond) = unpacked(data[5:end])[0].astype(np.int64), unpacked(data[end:])
    columns = []
    for i, high in enumerate(beyond):
        column = _small((rows >> (bits * i)) & ((1 << bits) - 1))[number]
        columns.append(_small(column + (high.astype(np.int64) << bits)) if high.any() else column)
    return columns


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, another one for every number."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def chunks(docs: DataFrame, learn: Column, hash_bits: int, keep: str = "doc_id") -> DataFrame:
    """Texts as word numbers: ``chunk``, the ``keep`` value, ``learn`` and number of words of each text, and all words.

    ``hashes`` holds ``hash_bits`` bits of the hash of each of the chunk's different words, in small letters.
    """
    kind = docs.schema[keep].dataType.simpleString()

    def listed(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in textbatch.slices(batches, "text", CHUNK_BYTES):
            owners, words, vocabulary = textbatch.words(textbatch.texts(rows, "text"))
            hashes = [xxhash.xxh64_intdigest(w.lower()) >> (64 - hash_bits) for w in vocabulary.cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), listed(rows.column(0)), listed(rows.column(1)),
                 listed(pa.array(textbatch.per_row(owners, rows.num_rows))),
                 pa.array([packed([np.array(hashes, np.int64)])]), pa.array([packed([words])])],
                ["chunk", "ids", "learn", "sizes", "hashes", "words"],
            )
            number += 1

    read = docs.select(F.col(keep), F.coalesce(learn, F.lit(True)).alias("learn"), "text")
    return read.mapInArrow(
        run, f"chunk long, ids array<{kind}>, learn array<boolean>, sizes array<long>, hashes binary, words binary"
    )


class Chunk:
    """The tokens of a chunk, with one edge token less than the order before each text, and their n-grams."""

    def __init__(self, row: dict, layout: Layout):
        order = layout.order
        sizes = np.array(row["sizes"], np.int64)
        lengths = sizes + order  # with the edges and the end
        starts = np.cumsum(lengths) - lengths
        self.text = np.repeat(np.arange(len(sizes)), lengths)
        place = np.arange(len(self.text)) - starts[self.text]
        tokens = np.full(len(self.text), EDGE)
        tokens[place == lengths[self.text] - 1] = END
        self.said = place >= order - 1  # all but the edges
        tokens[self.said & (tokens != END)] = unpacked(row["words"])[0].astype(np.int64) + 2
        self.placed = place >= order - 2  # the last edge is a context, too
        self.learned = np.array(row["learn"], bool)[self.text]
        known = np.concatenate([np.array([EDGE, END], np.uint64), unpacked(row["hashes"])[0].astype(np.uint64)])
        self.last = _mixed(known)[tokens]
        self.order, self.key_bits = order, layout.key_bits

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the different n-grams in order, and for each token the number of the n-gram that it ends."""
        hashes = self.last
        for _ in range(length - 1):
            hashes = _mixed(np.concatenate([[np.uint64(0)], hashes[:-1]]) * np.uint64(3) + self.last)
        ends = np.flatnonzero(self.said if length == self.order else self.placed)
        keys, which = np.unique(hashes[ends] >> np.uint64(64 - self.key_bits), return_inverse=True)
        number = np.full(len(hashes), -1)
        number[ends] = which
        return keys.astype(np.int64), number


def _reports(chunk: Chunk, length: int, answers: dict[int, list[np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The chunk's different n-grams of one length, and what it adds to their ``FIELDS``."""
    keys, number = chunk.grams(length)
    seen = np.bincount(number[chunk.said & chunk.learned], minlength=len(keys))
    if length == chunk.order:
        return keys, [seen]
    longer = chunk.grams(length + 1)[1]
    ends = np.flatnonzero(chunk.said)
    ends = ends[np.unique(longer[ends], return_index=True)[1]]  # one place for each longer n-gram
    count, appointed = (answers[length + 1][i][longer[ends]].astype(np.int64) for i in (0, -1))
    ends, count = ends[appointed > 0], count[appointed > 0]
    before = number[ends - 1]

    def continued(weights: np.ndarray) -> np.ndarray:
        return np.bincount(before, weights, len(keys)).astype(np.int64)

    return keys, [np.bincount(number[ends], minlength=len(keys)), continued(count == 1), continued(count == 2),
                  continued(count > 2), continued(np.maximum(count - 3, 0)), seen if length == 1 else np.zeros_like(seen)]


def ask(parts: DataFrame, length: int, layout: Layout) -> DataFrame:
    """``slice, chunk, keys, added``: what each chunk (with the answers for longer n-grams) sends to each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            keys, added = _reports(Chunk(row, layout), length, _answers(row))
            cuts = np.searchsorted(keys, layout.bounds())
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[number], cuts[number + 1])
                yield pa.RecordBatch.from_pylist([{
                    "slice": number, "chunk": row["chunk"], "keys": packed([np.diff(keys[own], prepend=0)]),
                    "added": packed_rows([a[own] for a in added]),
                }], schema=REQUEST)

    return parts.mapInArrow(run, "slice int, chunk long, keys binary, added binary")


REQUEST = pa.schema([("slice", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("added", pa.binary())])


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def answer(asked: DataFrame, length: int) -> DataFrame:
    """``chunk, length, slice, found`` for each request, and the ``TOTALS`` of the slice in one row of each slice.

    ``found`` has the merged ``FIELDS`` (for the longest n-grams their count alone) and whether the chunk is appointed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for number, requests in groupby(rows, key=lambda row: row["slice"]):
            requests = list(requests)
            keys = [np.cumsum(unpacked(r["keys"])[0], dtype=np.int64) for r in requests]
            added = _joined([unpacked_rows(r.pop("added")) for r in requests])
            every = np.concatenate(keys)
            order_of = np.argsort(every, kind="stable")
            firsts = np.flatnonzero(np.diff(every[order_of], prepend=-1))
            merged = [_small(np.add.reduceat(column[order_of], firsts, dtype=np.int64)) for column in added]
            # The first chunk that has learned an n-gram is appointed.
            learned = order_of[added[0][order_of] > 0]
            appointed = np.zeros(len(every), np.uint8)
            appointed[learned[np.flatnonzero(np.diff(every[learned], prepend=-1))]] = 1
            table, facts = _mapped(every[order_of][firsts]), [_mapped(column) for column in merged]
            at, totals = 0, _totals(merged, length)
            for request, own in zip(requests, keys):
                places = np.searchsorted(table, own)
                found = [fact[places] for fact in facts]
                yield pa.RecordBatch.from_pylist([{
                    "chunk": request["chunk"], "length": length, "slice": number,
                    "found": packed_rows([*found, appointed[at : at + len(own)]]), **totals,
                }], schema=ANSWER)
                at, totals = at + len(own), dict.fromkeys(TOTALS, 0)

    placed = asked.repartition("slice").sortWithinPartitions("slice", "chunk")
    return placed.mapInArrow(run, "chunk long, length int, slice int, found binary, " + ", ".join(f"{t} long" for t in TOTALS))


ANSWER = pa.schema([("chunk", pa.int64()), ("length", pa.int32()), ("slice", pa.int32()), ("found", pa.binary()),
                    *((t, pa.int64()) for t in TOTALS)])


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same numbers, in a file that is mapped into memory and vanishes after its last use."""
    with TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _totals(merged: list[np.ndarray], length: int) -> dict[str, int]:
    count = merged[0]
    few = np.bincount(np.minimum(count, 5), minlength=6)
    words = merged[FIELDS.index("seen")].sum() if length == 1 else 0
    return dict(zip(TOTALS, map(int, [(count > 0).sum(), *few[1:5], count.sum(), words])))


def _with_answers(parts: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """Each chunk with the ``answers`` to it for one or more lengths."""
    for number, found in enumerate(answers):
        own = found.groupBy("chunk").agg(F.collect_list(F.struct("length", "slice", "found")).alias(f"answers{number}"))
        parts = parts.join(own, "chunk")
    return parts


def _joined(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Each column of all parts in a row."""
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _answers(row: dict) -> dict[int, list[np.ndarray]]:
    """For each length the found numbers of the chunk's n-grams in order of keys."""
    found: dict[int, list[list[np.ndarray]]] = {}
    given = [a for name, listed in row.items() if name.startswith("answers") for a in listed]
    for a in sorted(given, key=lambda a: (a["length"], a["slice"])):
        found.setdefault(a["length"], []).append(unpacked_rows(a["found"]))
    return {length: _joined(parts) for length, parts in found.items()}


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more, given how many n-grams have count 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, *FALLBACK_DISCOUNTS])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(d if 0 < d < i else FALLBACK_DISCOUNTS[i - 1] for i, d in enumerate(found, 1))])


def _probabilities(chunk: Chunk, answers: dict[int, list[np.ndarray]], totals: dict[int, dict]) -> tuple[np.ndarray, np.ndarray]:
    """For every token but the edges its probability, and how often its word was learned."""
    ends, before = np.flatnonzero(chunk.said), None
    for length in range(1, chunk.order + 1):
        t, found, number = totals[length], answers[length], chunk.grams(length)[1]
        off = discounts(t["n1"], t["n2"], t["n3"], t["n4"])
        count = found[0][number[ends]].astype(np.int64)
        kept = np.maximum(count - off[np.minimum(count, 3)], 0.0)
        if length == 1:
            # Words that were never learned share what the discounts free like one more word.
            kinds = np.array([t["n1"], t["n2"], t["different"] - t["n1"] - t["n2"]])
            total = max(t["sum"], 1)
            free = off[1:] @ kinds / total if t["sum"] else 1.0
            chance = kept / total + free / (t["different"] + 1)
            seen = found[FIELDS.index("seen")][number[ends]].astype(np.int64)
        else:
            context, (*kinds, beyond) = before[ends - 1], answers[length - 1][1:5]
            followed, free = beyond[context].astype(np.int64), np.zeros(len(ends))
            for times, kind in enumerate(kinds, 1):
                followed += times * kind[context].astype(np.int64)
                free += off[times] * kind[context]
            free[followed == 0] = 1.0
            chance = (kept + free * chance) / np.maximum(followed, 1)
        before = number
    return chance, seen


def score(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, text), scored by a model learned from the rows for which ``learn`` is true.

    ``n_tokens`` counts the words and the end, ``n_known`` those the model has
    learned, ``train_tokens`` all it has learned from. ``score`` is the text's
    log10 probability; 10^(-score / n_tokens) is its perplexity. ``base_score``
    is the same for single words with one added to every count. Null texts
    count as empty, null ``learn`` as true, and repeated rows each count. With
    nothing to learn from, every token has probability 1.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, -(-size // (CHUNK_BYTES * CHUNKS_PER_SLICE)))
    layout = Layout(order, slices, min(63, size.bit_length() + SPARE_BITS))
    # Chunks and answers are moved once. A checkpoint would forget where they are, and every join would move them again.
    parts = chunks(docs, learn, layout.key_bits).repartition(layout.slices, "chunk").persist()
    answers, totals = {}, {}
    for length in range(order, 0, -1):
        asking = parts if length == order else _with_answers(parts, [answers[length + 1]])
        answers[length] = answer(ask(asking, length, layout), length).repartition(layout.slices, "chunk").persist()
        sums = answers[length].agg(*[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in TOTALS]).first()
        totals[length] = sums.asDict()
    learned, different = totals[1]["words"], totals[1]["different"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            chunk = Chunk(row, layout)
            chance, seen = _probabilities(chunk, _answers(row), totals)
            text, texts = chunk.text[chunk.said], len(row["ids"])
            base = np.log10((seen + 1) / (learned + different + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["learn"]), pa.array(np.bincount(text, minlength=texts)),
                 pa.array(np.bincount(text, seen > 0, texts).astype(np.int64)), pa.array(np.full(texts, learned)),
                 pa.array(np.bincount(text, base, texts)), pa.array(np.bincount(text, np.log10(chance), texts))],
                ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return _with_answers(parts, list(answers.values())).mapInArrow(
        run, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability; a seventh of them, chosen by id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score(inputs.documents(spark, base_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
