"""Token-id files in directly addressable codes: any id is read without decoding a block.

An id is split into bytes. The first level holds the lowest byte of every id, and a bit
tells whether the id goes on; the next level holds the second byte of those that do, and
so on. A rank directory over each level's bits finds an id's place in the next level.

A file is a run of segments, each followed by a line break. A segment is, in little-endian
numbers: ``DACIDS1\\n``, its length in bytes, documents, ids, levels (4 x u64); the doc_ids
(i64); the ids before each document, and in all (u64); then for each level its size (u64),
bytes, continuation bits and the ranks before every 512 bits (u64), each padded to 8 bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesentry.llm.helpers import importable_on_workers
from tradesentry.llm.words import blocks, tokenizer_file, word_ids

MAGIC = b"DACIDS1\n"
STRIDE = 512
#: Segments in a file. Spark reads a file whole, so files must stay far below 2 GiB.
SEGMENTS = 64
#: Stands for a null doc_id, which sorts first.
NO_ID = -(2**63)


def padded(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return data + bytes(-len(data) % 8)


def encode_segment(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    parts, rest, levels = [doc_ids.astype("<i8").tobytes(), starts.astype("<u8").tobytes()], ids, 0
    while levels == 0 or len(rest):
        goes_on = rest > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        blocks_of_bits = np.add.reduceat(goes_on, np.arange(0, len(rest), STRIDE), dtype=np.int64) if len(rest) else np.zeros(0, np.int64)
        ranks = np.concatenate([[0], np.cumsum(blocks_of_bits)])
        parts += [np.array([len(rest)], "<u8").tobytes(), padded(rest.astype(np.uint8))]
        parts += [padded(bits), ranks.astype("<u8").tobytes()]
        rest, levels = rest[goes_on] >> 8, levels + 1
    body = b"".join(parts)
    head = np.array([len(MAGIC) + 32 + len(body), len(doc_ids), len(ids), levels], "<u8")
    return MAGIC + head.tobytes() + body


class Segment:
    """Random access to one segment's ids, straight from its bytes."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        if bytes(data[at : at + 8]) != MAGIC:
            raise ValueError("not a token-id segment")
        size, documents, self.n_ids, levels = np.frombuffer(data, "<u8", 4, at + 8).tolist()
        self.end, at = at + size, at + 40
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.starts = np.frombuffer(data, "<u8", documents + 1, at + 8 * documents).astype(np.int64)
        at += 16 * documents + 8
        self.levels = []
        for _ in range(levels):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            at += 8 + n + -n % 8
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bits) + -len(bits) % 8
            ranks = np.frombuffer(data, "<u8", -(-n // STRIDE) + 1, at)
            at += 8 * len(ranks)
            self.levels.append((chunks, bits, ranks))

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bits[i // 8] >> (i % 8) & 1:
                return value
            block = i // STRIDE
            before = np.unpackbits(bits[block * STRIDE // 8 : i // 8 + 1], bitorder="little")
            i = int(ranks[block]) + int(before[: i - block * STRIDE].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        value = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            deeper, value = value, chunks.astype("<u4")
            goes_on = np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)
            value[goes_on] |= deeper << 8
        return value


def write_token_ids(
    docs: DataFrame, folder: str, end_id: int, tokenizer_folder: str | None = None
) -> None:
    """Write the token ids of all whole texts to new files in ``folder``, in ascending doc_id order.

    Each document's ids are followed by ``end_id``; a null text counts as empty, a null
    doc_id comes first. File names ascend with the doc_ids. Spark commits the files, so a
    lost executor leaves no partial ones.
    """
    importable_on_workers(docs.sparkSession)
    file = tokenizer_file(tokenizer_folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(file)
        for block in (part for batch in batches for part in blocks(batch, "text")):
            ids, starts = words.encode(block.column(1))
            ids = np.insert(ids, starts[1:], end_id)
            doc_ids = block.column(0).to_numpy(zero_copy_only=False)
            data = encode_segment(doc_ids, starts + np.arange(len(starts)), ids)
            yield pa.record_batch({"segment": pa.array([data], pa.binary())})

    (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id")
        .mapInArrow(encode, "segment binary")
        .select(F.col("segment").cast("string"))
        .write.option("maxRecordsPerFile", SEGMENTS)
        .text(folder)
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(folder)
        .select("path", "content")
    )


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read files of ``write_token_ids`` back: (file, doc_id, start, n_tokens, ids).

    ``start`` counts the ids of the documents before in the same file; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    importable_on_workers(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, segment, before in segments(batches):
            ends = pa.py_buffer((segment.starts * 4).astype(np.int32))
            n = len(segment.doc_ids)
            yield pa.record_batch(
                {
                    "file": pa.array([path] * n, pa.string()),
                    "doc_id": pa.array(segment.doc_ids, mask=segment.doc_ids == NO_ID),
                    "start": pa.array(segment.starts[:-1] + before),
                    "n_tokens": pa.array(np.diff(segment.starts)),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), n, [None, ends, pa.py_buffer(segment.ids())]
                    ),
                }
            )

    return token_id_files(spark, folder).mapInArrow(
        decode, "file string, doc_id long, start long, n_tokens long, ids binary"
    )


def with_global_starts(rows: DataFrame, folder: str) -> DataFrame:
    """Count each file's ``start`` on from the files before it.

    The heads of the segments say how many ids a file holds; one small row per file is sorted.
    Drop ``ids`` from the rows first where they are not needed, as rows may be shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, segment, _ in segments(batches):
            yield pa.record_batch({"file": pa.array([path]), "total": pa.array([segment.n_ids])})

    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = token_id_files(rows.sparkSession, folder).mapInArrow(count, "file string, total long")
    totals = counts.groupBy("file").agg(F.sum("total").alias("total"))
    bases = totals.select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))
    return rows.join(bases, "file").withColumn("start", F.col("start") + F.col("base")).drop("base", "file")


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Segment, int]]:
    """Each file's segments in order, with the path and the number of ids before in that file."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            data, at, before = memoryview(content.as_buffer()), 0, 0
            while at < len(data):
                segment = Segment(data, at)
                yield path.as_py(), segment, before
                at, before = segment.end + 1, before + segment.n_ids
