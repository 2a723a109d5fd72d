"""Short codes for vectors: product quantisation in exact integer arithmetic.

Vectors are turned into integers and cut into equal parts. Each part position
has a codebook of up to 256 entries, learned by rounds of assigning every part
to its nearest entry and moving every entry to the mean of its parts. A code is
one byte for each part.

Nearest entries are found by matrix products, which are fast in floating point
but exact only below 2^53. Integers are therefore split into limbs of so few
bits that no sum of products of two limbs reaches 2^53. The products of the
limbs are put together as 64-bit integers. Distances are thus exact, ties go to
the lower entry, and results do not depend on machines, batches or partitions.

Each round reads the vectors once where they are. Tasks send on only sums and
counts for each codebook entry, so what is shuffled and what the driver holds
is bounded by the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyline.llm import inputs
from rallyline.llm.columns import small_side

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
EXACT_BITS = 53
MOST = 1 << 26  # with parts of up to 128 components, all squared distances stay within 64 bits
BATCH_ROWS = 4096


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds neither null nor non-finite nor overly large components.

    Components of 2^16 or more count as overly large: their distances would exceed 64 bits.
    """
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(MOST / SCALE), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & fine)


def integers(column: pa.Array) -> np.ndarray:
    """floor(SCALE * x) for the components of vectors of one length, a row for each vector."""
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact products ``a @ b.T`` of integer matrices, by floating-point products of limbs."""
    bits = (EXACT_BITS - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    b_limbs = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(b_limbs):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as sum of limb[i] << (bits * i); all limbs are below 2^bits in size, the last one has the sign."""
    limbs, largest = [], int(np.abs(values).max(initial=0))
    while largest >> bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
        largest = int(np.abs(values).max(initial=0))
    return [*limbs, values.astype(np.float64)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of its nearest entry, the first of several, and the squared distance."""
    # The part's own square is the same for all entries.
    apart = (entries * entries).sum(axis=1) - 2 * products(parts, entries)
    chosen = apart.argmin(axis=1)
    return chosen, apart[np.arange(len(parts)), chosen] + (parts * parts).sum(axis=1)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The vectors by part position: parts x vectors x components."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, key: str = "vec_id",
                    vector: str = "embedding") -> np.ndarray:
    """The parts of the ``entries`` vectors with the smallest keys: parts x entries x components.

    Equal keys are ordered by their vectors, and null keys come last.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    found = integers(first.column(0).combine_chunks())
    if found.shape[1] % parts:
        raise ValueError(f"vectors of {found.shape[1]} components cannot be cut into {parts} equal parts")
    return _cut(found, parts).copy()


def improve(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> np.ndarray:
    """The codebooks after one round: every entry is the mean, rounded down, of its parts; unused ones stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for rows in _slices(batches):
            for p, part in enumerate(_cut(integers(rows.column(0)), parts)):
                chosen = nearest(part, codebooks[p])[0] + p * entries
                order = np.argsort(chosen, kind="stable")
                used, starts = np.unique(chosen[order], return_index=True)
                sums[used] += np.add.reduceat(part[order], starts, axis=0)
                counts += np.bincount(chosen, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["entry", "place", "total", "parts"]
        )

    sent = vectors.select(vector).mapInArrow(run, "entry long, place long, total long, parts long")
    moved = sent.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toArrow()
    entry, place, total, count = (c.to_numpy() for c in moved.columns)
    better = codebooks.reshape(-1, width).copy()
    better[entry, place] = total // count
    return better.reshape(codebooks.shape)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, key: str = "vec_id",
          vector: str = "embedding") -> np.ndarray:
    """Codebooks for usable ``vectors`` of one length: parts x entries x components."""
    codebooks = first_codebooks(vectors, parts, entries, key, vector)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improve(vectors, codebooks, vector)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The ``keep`` columns, ``code`` (a byte for each part) and ``error`` (squared distance to what the code stands for)."""
    parts = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            found = [nearest(part, codebooks[p]) for p, part in enumerate(_cut(integers(rows.column(0)), parts))]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], packed.cast(pa.binary()), pa.array(error)], [*keep, "code", "error"]
            )

    schema = vectors.select(*keep).schema.add("code", "binary").add("error", "long")
    return vectors.select(F.col(vector), *keep).mapInArrow(run, schema)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the usable rows of vec_id, embedding and label.

    ``code`` is hexadecimal. ``label_error`` is the error summed over the rows
    with the same label; null is a label, too. Repeated rows each count and get
    a row. Vectors of another length than the most common one, which must be a
    multiple of ``PARTS``, are left out.
    """
    kept = usable(vectors)
    length = kept.agg(F.mode(F.size("embedding"), True)).first()[0]
    kept = kept.where(F.size("embedding") == F.lit(length).cast("int"))
    codebooks = train(kept)
    coded = encode(kept, codebooks, keep=["vec_id", "label"]).checkpoint()
    per_label = small_side(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(per_label, coded["label"].eqNullSafe(per_label["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every usable embedding, with its error and that of its label."""
    return compress(inputs.embeddings(spark, base_dir))
