"""Token-id files with random access to single documents.

A file is a row of zstandard frames, one per document, in ascending doc_id
order. It ends with a seek table: for every document its id, the place and size
of its frame, its number of ids and the CRC-32 of those ids. A reader loads the
table from the end of the file and decompresses only the documents it wants.
Each frame also carries zstandard's own checksum.

The seek table is a skippable zstandard frame, and frames are separated by
empty skippable frames, so ``zstd -d`` turns a whole file into the plain ids of
all its documents. Ids are little-endian, two bytes each if the vocabulary fits
and four otherwise.

Spark's text writer stores the frames, with the empty frame as its line
separator. Files therefore appear under Spark's own commit protocol on any file
system it can write to: a repeated or speculative task leaves no second copy.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyline.llm import encoders, inputs, textbatch
from rallyline.session import new_run_dir

SEPARATOR = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"  # an empty skippable frame
TABLE_MAGIC = b"\x5e\x2a\x4d\x18"  # a skippable frame of another number: the seek table
ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("size", "<u4"), ("tokens", "<u8"), ("crc32", "<u4")]
)
FOOTER = struct.Struct("<QIB3s")  # documents, file number, bytes per id, mark
MARK = b"tok"
END_ID = 1
TEXT_BYTES_PER_FILE = 64 << 20
LEVEL = 3


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      text_bytes_per_file: int = TEXT_BYTES_PER_FILE) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids, each document closed by ``end_id``, to ``folder``.

    ``tokenizer`` is the path of a tokenizers file as ``WordEncoder`` expects it, the
    same on every executor. A null text counts as empty and gives ``end_id``
    alone. Rows without a doc_id come first; rows that share one are ordered by
    a hash of their text. An empty table gives a folder without documents.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-total // text_bytes_per_file))
    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(files, *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _frames(batches, encoders.word_encoder(tokenizer), end_id, TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])

    frames = ranged.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    options = {"lineSep": SEPARATOR.decode("ascii"), "compression": "none", "maxRecordsPerFile": 0}
    frames.write.options(**options).text(folder)


def _frames(batches: Iterable[pa.RecordBatch], encoder: encoders.WordEncoder, end_id: int,
            number: int) -> Iterator[list[bytes]]:
    """The frames of one file, a list for each slice of documents, and last the seek table."""
    width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, write_content_size=True)
    entries, at = [], 0
    for batch in textbatch.slices(batches, "text"):
        ids, counts = encoder.encode(textbatch.texts(batch, "text"))
        frames, table = [], np.zeros(len(counts), ENTRY)
        for i, (end, count) in enumerate(zip(np.cumsum(counts), counts, strict=True)):
            own = np.append(ids[end - count : end], np.uint32(end_id))
            frames.append(compressor.compress(own.astype(f"<u{width}").tobytes()))
            table[i] = (0, 0, at, len(frames[-1]), len(own), crc32(own.astype("<u4").tobytes()))
            at += len(frames[-1]) + len(SEPARATOR)
        named = batch.column("doc_id")
        table["has_id"] = named.is_valid().to_numpy(zero_copy_only=False)
        table["doc_id"] = named.fill_null(0).to_numpy(zero_copy_only=False)
        entries.append(table)
        yield frames
    if entries:
        body = np.concatenate(entries).tobytes() + FOOTER.pack(sum(map(len, entries)), number, width, MARK)
        yield [TABLE_MAGIC + struct.pack("<I", len(body)) + body]


class TokenFile:
    """Random access to one token file: any object that can ``seek`` and ``read``."""

    def __init__(self, file: BinaryIO):
        self.file = file
        tail = FOOTER.size + len(SEPARATOR)
        file.seek(-tail, os.SEEK_END)
        count, self.number, self.width, mark = FOOTER.unpack(file.read(FOOTER.size))
        if mark != MARK:
            raise ValueError("not a token file, or cut short")
        file.seek(-tail - count * ENTRY.itemsize, os.SEEK_END)
        self.table = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` of the seek table, checked; no other frame is read."""
        entry = self.table[position]
        self.file.seek(int(entry["offset"]))
        plain = zstandard.ZstdDecompressor().decompress(self.file.read(int(entry["size"])))
        ids = np.frombuffer(plain, f"<u{self.width}").astype("<u4")
        if len(ids) != entry["tokens"] or crc32(ids.tobytes()) != entry["crc32"]:
            raise ValueError(f"document {position} does not match its checksum")
        return ids

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document named ``doc_id``; ids ascend, so a binary search finds them."""
        named = np.flatnonzero(self.table["has_id"])
        first, last = (np.searchsorted(self.table["doc_id"][named], doc_id, side) for side in ("left", "right"))
        return [self.ids(int(i)) for i in named[first:last]]


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files in ``folder``, decompressed and checked.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as 32-bit little-endian numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if len(content.as_buffer() or b""):
                    yield _digests(TokenFile(pa.BufferReader(content.as_buffer())))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    schema = "doc_id long, file int, before long, n_tokens long, ids_crc32 long"
    found = files.mapInArrow(run, schema).checkpoint()
    # One row per file.
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("before")).alias("start")
    return found.join(offsets, "file").select("doc_id", start, "n_tokens", "ids_crc32")


def _digests(file: TokenFile) -> pa.RecordBatch:
    sums = [crc32(file.ids(i).tobytes()) for i in range(len(file.table))]
    tokens = file.table["tokens"].astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(file.table["doc_id"], mask=file.table["has_id"] == 0),
            pa.array(np.full(len(tokens), file.number, np.int32)),
            pa.array(np.cumsum(tokens) - tokens),
            pa.array(tokens),
            pa.array(sums, pa.int64()),
        ],
        ["doc_id", "file", "before", "n_tokens", "ids_crc32"],
    )


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and return their ``token_table``."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, default_tokenizer())
    return token_table(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document as token ids, read the files back and describe each document's ids."""
    return store_tokens(inputs.documents(spark, base_dir))
