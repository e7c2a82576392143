"""Pack token sequences of a fixed size from documents by best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesentry.llm.helpers import importable_on_workers, written
from tradesentry.llm.words import blocks, ragged, tokenizer_file, word_ids

#: Bytes of text that a worker encodes together.
BLOCK = 2_000_000


def token_pieces(
    docs: DataFrame,
    size: int,
    end_id: int,
    tokenizer_folder: str | None = None,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Token ids of every whole text, ended by ``end_id``, in pieces of at most ``size`` ids.

    Returns (doc_id, piece, start, length, ids) and the ``carried`` columns of ``docs``:
    ``start`` counts the document's ids before the piece, ``ids`` holds little-endian unsigned
    32-bit numbers. A null or empty text is one piece with the end id alone.
    """
    importable_on_workers(docs.sparkSession)
    file = tokenizer_file(tokenizer_folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(file).encode
        for block in (part for batch in batches for part in blocks(batch, "text", BLOCK)):
            ids, starts = encode(block.column(1))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            totals = np.diff(starts) + 1
            pieces = -(-totals // size)
            document = np.repeat(np.arange(len(totals)), pieces)
            number = ragged(np.zeros_like(pieces), pieces)
            lengths = np.minimum(size, totals[document] - number * size)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
            of_documents = block.drop_columns("text").take(pa.array(document))
            yield pa.record_batch(
                {
                    **dict(zip(of_documents.schema.names, of_documents.columns, strict=True)),
                    "piece": pa.array(number, pa.int32()),
                    "start": pa.array(number * size, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(number), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
                    ),
                }
            )

    rows = docs.select("doc_id", "text", *carried)
    schema = StructType([f for f in rows.schema if f.name != "text"])
    schema = schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces into sequences of at most ``capacity`` by best-fit decreasing.

    ``pieces`` has an integer ``length`` from 1 to ``capacity`` and any other columns, which
    stay. Adds ``sequence_id`` and ``offset``, the place in the sequence, without gaps, in place
    of columns of these names. Rows may repeat; an empty table gives no rows.

    Pieces of equal length are interchangeable, so the plan needs only how many there are of
    each length: at most ``capacity`` counts reach the driver, whatever the table's size. The
    plan says which ranks of a length go to which sequences, and Spark ranks the pieces.
    """
    own = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    number = F.monotonically_increasing_id()
    numbered = written(
        pieces.select(F.col("length").cast("long"), F.struct(*own).alias("row"), number.alias("number")), "pieces"
    )
    task = F.shiftright("number", 33).alias("task")
    here = numbered.groupBy("length", task).count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = here.select(
        "length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    counts = {row[0]: row[1] for row in here.groupBy("length").sum("count").collect()}
    names = ["of", "first", "last", "bin", "per_bin", "place"]
    columns = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(-1, len(names)).T
    # From an Arrow table, as Spark starts Python workers, which stay, for a list of rows.
    plan = pieces.sparkSession.createDataFrame(pa.table([pa.array(c) for c in columns], names))
    in_task = Window.partitionBy("length", "task").orderBy("number")
    nth = F.col("rank") - F.col("first")
    return (
        numbered.withColumn("task", task)
        .withColumn("nth", F.row_number().over(in_task) - 1)
        .join(bases, ["length", "task"])
        .withColumn("rank", F.col("base") + F.col("nth"))
        .join(F.broadcast(plan), F.expr("length = of and rank >= first and rank < last"))
        .select(
            "row.*",
            (F.col("bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
            (F.col("place") + nth % F.col("per_bin") * F.col("length")).alias("offset"),
        )
    )


class OpenRoom:
    """A segment tree over remaining capacities that finds the tightest one in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += by
            node //= 2

    def tightest(self, least: int) -> int | None:
        """The smallest remaining capacity of at least ``least`` that some bin has."""
        node = least + self.leaves
        if not self.used[node]:
            while node > 1 and (node % 2 or not self.used[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Assign pieces, longest first, each to the open bin that it leaves the least room in.

    Bins with the same content are handled together. Returns rows (length, first rank, rank
    after the last, first bin, pieces per bin, place of the first piece in each bin).
    """
    room, stacks = OpenRoom(capacity), defaultdict(list)
    plan, bins = [], 0

    def keep(left: int, first: int, number: int) -> None:
        if left and number:
            stacks[left].append((first, number))
            room.change(left, 1)

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            left = room.tightest(length)
            if left is None:
                needed = -(-(count - rank) // (capacity // length))
                keep(capacity, bins, needed)
                bins += needed
                continue
            first, number = stacks[left].pop()
            room.change(left, -1)
            each = min(left // length, count - rank)
            filled = min(number, (count - rank) // each)
            plan.append((length, rank, rank + filled * each, first, each, capacity - left))
            rank += filled * each
            keep(left - each * length, first, filled)
            keep(left, first + filled, number - filled)
    return plan
