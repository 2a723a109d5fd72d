"""A quality score for texts, learned from labelled ones.

Random Fourier features turn a text's statistics into a vector whose inner
products approximate a Gaussian kernel. Ridge regression on these features
needs only sums over the rows, which every partition adds up by itself; the
sums meet in a tree of small merges. Isotonic regression over binned raw scores
then makes the score a probability of the label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rallyline.llm import inputs, textbatch

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = 10
FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3  # per row
BINS = 1000
MERGED_AT_ONCE = 16
SEED = 5
PREDICT_FROM = 0.3


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text; zeros for a text without words."""
    rows, ids, vocabulary = textbatch.words(texts)
    size = len(texts)
    words = textbatch.per_row(rows, size)
    chars = textbatch.per_row(rows, size, pc.utf8_length(vocabulary).to_numpy()[ids])
    different = textbatch.per_row(np.unique(rows * np.int64(len(vocabulary) + 1) + ids) // (len(vocabulary) + 1), size)
    lines, repeated_lines = textbatch.repeated_lines(texts)
    repeats = textbatch.repeated_window_words(rows, ids, len(vocabulary), size)
    symbols, upper, digits, stops = (
        textbatch.character_counts(texts, c) for c in ("#*$%&|<>{}[]=_~^", UPPER, "0123456789", ".,;:!?")
    )
    per_word, per_char, per_line = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.column_stack(
        [
            np.log1p(words), chars / per_word, different / per_word, repeats / per_word, repeated_lines / per_line,
            np.log1p(words / per_line), symbols / per_char, upper / per_char, digits / per_char, stops / per_word,
        ]
    )


def described(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``statistics``, an array of numbers, of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbatch.slices(batches, text):
            found = statistics(textbatch.texts(batch, text))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), _lists(found)], [*keep, "statistics"])

    schema = docs.select(*keep).schema.add("statistics", T.ArrayType(T.DoubleType()))
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def _lists(table: np.ndarray) -> pa.Array:
    offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))


def _table(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@dataclass
class Model:
    """What scoring needs: scale of the statistics, ridge weights, and the calibration of each score bin."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (table.shape[1], FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((table - self.mean) / self.spread @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(table))])

    def bins(self, table: np.ndarray) -> np.ndarray:
        """The bin of each row's raw score."""
        return (np.clip(self.features(table) @ self.weights, 0, 1) * (BINS - 1)).round().astype(np.int64)

    def scores(self, table: np.ndarray) -> np.ndarray:
        return self.calibration[self.bins(table)]


def summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The total over all ``rows`` (statistics, label) of what ``sums`` gives for a batch; None without rows.

    Partitions add up their batches. Then up to ``MERGED_AT_ONCE`` totals are
    added in one task, again and again, until as few are left for the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _total(sums(_table(b.column(0)), b.column(1).to_numpy().astype(float)) for b in batches if b.num_rows)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _total(np.frombuffer(x.as_py()) for b in batches for x in b.column(0))

    totals = rows.select("statistics", "label").mapInArrow(partial, "total binary")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while parts > MERGED_AT_ONCE:
        parts = -(-parts // MERGED_AT_ONCE)
        totals = totals.repartition(parts).mapInArrow(merged, "total binary")
    found = [np.frombuffer(bytes(r[0])) for r in totals.collect()]
    return sum(found[1:], found[0]) if found else None


def _total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = part.ravel().copy() if total is None else total + part.ravel()
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def fit(rows: DataFrame) -> Model | None:
    """Learn from ``rows`` (statistics, and label 0 or 1); None if there are none."""
    moments = summed(rows, lambda x, y: np.stack([np.full(x.shape[1], len(x), float), x.sum(0), (x * x).sum(0)]))
    if moments is None:
        return None
    count, total, squares = moments.reshape(3, -1)
    mean = total / count
    spread = np.sqrt(np.maximum(squares / count - mean**2, 0)) + 1e-6
    model = Model(mean, spread, np.zeros(FEATURES + 1), np.zeros(BINS))

    def equations(table: np.ndarray, label: np.ndarray) -> np.ndarray:
        z = model.features(table)
        return z.T @ np.column_stack([z, label])

    left = summed(rows, equations).reshape(FEATURES + 1, -1)
    model.weights = np.linalg.solve(left[:, :-1] + RIDGE * count[0] * np.eye(FEATURES + 1), left[:, -1])
    binned = summed(rows, lambda x, y: np.stack([np.bincount(model.bins(x), w, BINS) for w in (None, y)]).astype(float))
    model.calibration = isotonic(*binned.reshape(2, BINS))
    return model


def isotonic(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rising sequence closest to totals / weights by weighted squares; bins without weight take their left neighbour's value."""
    blocks: list[list[float]] = []  # weight, total, bins
    for weight, total in zip(weights, totals, strict=True):
        blocks.append([weight, total, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.repeat([t / w if w else 0.0 for w, t, _ in blocks], [int(n) for _, _, n in blocks])


def score(rows: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score``, the likelihood of label 1 from 0 to 1; 0.5 for every row without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            table = _table(b.column("statistics")) if b.num_rows else np.zeros((0, STATISTICS))
            found = np.full(len(table), 0.5) if model is None else model.scores(table)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), pa.array(found)], [*keep, "score"])

    return rows.mapInArrow(run, rows.select(*keep).schema.add("score", "double"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out fifth.

    A document is held out if the CRC-32 of its doc_id's digits is divisible by five.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = described(inputs.documents(spark, base_dir), keep=["doc_id"]).withColumn("held_out", held_out).checkpoint()
    labels = inputs.labels(spark, base_dir).where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = fit(rows.where(~F.col("held_out")).join(labels, "doc_id").select("statistics", "label").checkpoint())
    return score(rows, model, keep=["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= PREDICT_FROM).cast("int")
    )
