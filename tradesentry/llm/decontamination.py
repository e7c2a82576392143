"""Find benchmark passages in documents by winnowing, and count the words that they cover."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.helpers import importable_on_workers, key_filter, written
from tradesentry.llm.words import alphanumeric_words, blocks, ragged

#: A passage counts from so many words in a row, and grams of so many words are hashed.
WINDOW, GRAM = 10, 5
MARKS = "struct<hash: long, size: int, position: long, place: int, around: string>"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document lies in passages of benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    A passage is any ten words in a row of an item, or the whole of a shorter item. Returns
    (doc_id, n_words, n_hit, items), one row per input row: all words, the words inside any
    occurrence of a passage, and the ids of the items with such passages as sorted strings.
    Items of equal id are one item, and a null id counts as an empty one. Null and empty texts
    have no words; an empty table gives no rows, an empty benchmark no hits.

    Of every six neighbouring grams the one with the least hash is kept, on both sides, so any
    ten shared words share a kept gram. Kept grams are joined by hash. Each carries the words
    around it, and the hit is extended in both directions over equal words.
    """
    spark = docs.sparkSession
    importable_on_workers(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    marks = written(
        items.mapInArrow(item_marks, f"item string, mark {MARKS}")
        .select("item", "mark.*")
        .drop("position")
        .distinct(),
        "benchmark-marks",
    )
    short = [-r.size for r in marks.where("size < 0").select("size").distinct().collect()]
    possible = key_filter(marks, "hash")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for block in (part for batch in batches for part in blocks(batch, "text")):
            starts, words = alphanumeric_words(block.column(1))
            found = [kept_grams(starts, words), *(all_grams(starts, words, n) for n in short)]
            found = [(size, at[hit], hashes[hit]) for size, at, hashes in found for hit in [possible(hashes)]]
            owners, listed = described(starts, words, found)
            yield pa.record_batch(
                {
                    "row": pa.array(np.arange(row, row + len(block))),
                    "doc_id": block.column(0),
                    "n_words": pa.array(np.diff(starts)),
                    "marks": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(owners, np.arange(len(block) + 1)), pa.int32()), listed
                    ),
                }
            )
            row += len(block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = written(
        docs.select("doc_id", "text").mapInArrow(
            scan, f"row long, doc_id {kind}, n_words long, marks array<{MARKS}>"
        ),
        "document-marks",
    )
    pairs = (
        scanned.select("row", F.explode("marks").alias("mark"))
        .select("row", "mark.*")
        .join(marks.withColumnsRenamed({"place": "item_place", "around": "item_around"}), ["hash", "size"])
    )
    hits = written(
        pairs.select("row", "item", "size", "position", "place", "around", "item_place", "item_around")
        .mapInArrow(extend, "row long, item string, start long, stop long")
        .distinct(),
        "benchmark-hits",
    )
    covered = (
        hits.select("row", F.explode(F.sequence("start", F.col("stop") - 1)).alias("word"))
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_hit"))
    )
    named = hits.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return scanned.join(covered.join(named, "row"), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def gram_hashes(words: pa.DictionaryArray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row, across texts too."""
    from xxhash import xxh64_intdigest

    each = np.fromiter(map(xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    each = each[words.indices.to_numpy(zero_copy_only=False)]
    total = np.full(max(len(each) - size + 1, 0), size, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + each[i : i + len(total)]
    return (total ^ (total >> np.uint64(32))).view(np.int64)


def kept_grams(starts: np.ndarray, words: pa.DictionaryArray) -> tuple[int, np.ndarray, np.ndarray]:
    """(gram size, positions, hashes) of the last least hash among the grams of every window."""
    hashes = gram_hashes(words, GRAM)
    n = max(len(words) - WINDOW + 1, 0)
    least, at = hashes[:n].copy(), np.arange(n)
    for i in range(1, WINDOW - GRAM + 1):
        new = hashes[i : i + n]
        lower = new <= least
        least[lower], at[lower] = new[lower], np.flatnonzero(lower) + i
    at = np.unique(at[ragged(starts[:-1], np.maximum(np.diff(starts) - WINDOW + 1, 0))])
    return GRAM, at, hashes[at]


def all_grams(starts: np.ndarray, words: pa.DictionaryArray, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    at = ragged(starts[:-1], np.maximum(np.diff(starts) - size + 1, 0))
    return -size, at, gram_hashes(words, size)[at]


def described(starts: np.ndarray, words: pa.DictionaryArray, found: list) -> tuple[np.ndarray, pa.Array]:
    """The text number and the mark of each gram: its place, and the words that a passage can reach.

    Of grams that stand for a whole short item, the size is negative and nothing is around.
    """
    sizes = np.concatenate([np.full(len(at), size) for size, at, _ in found])
    at = np.concatenate([at for _, at, _ in found])
    hashes = np.concatenate([hashes for _, _, hashes in found])
    owners = np.searchsorted(starts, at, side="right") - 1
    order = np.argsort(owners, kind="stable")
    sizes, at, hashes, owners = sizes[order], at[order], hashes[order], owners[order]
    reach = np.where(sizes > 0, WINDOW - sizes, 0)
    first = np.maximum(at - reach, starts[owners])
    last = np.minimum(at + np.abs(sizes) + reach, starts[owners + 1])
    offsets = np.concatenate([[0], np.cumsum(last - first)])
    used = words.take(pa.array(ragged(first, last - first))).dictionary_decode().cast(pa.string())
    around = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), used)
    return owners, pa.StructArray.from_arrays(
        [
            pa.array(hashes),
            pa.array(sizes, pa.int32()),
            pa.array(at - starts[owners]),
            pa.array(at - first, pa.int32()),
            pc.binary_join(around, " "),
        ],
        ["hash", "size", "position", "place", "around"],
    )


def item_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept grams of benchmark items; an item shorter than a window is one gram."""
    for block in (part for batch in batches for part in blocks(batch, "text")):
        starts, words = alphanumeric_words(block.column(1))
        lengths = np.diff(starts)
        found = [kept_grams(starts, words)]
        for size in np.unique(lengths[(lengths > 0) & (lengths < WINDOW)]).tolist():
            at = starts[:-1][lengths == size]
            found.append((-size, at, gram_hashes(words, size)[at]))
        owners, marks = described(starts, words, found)
        yield pa.record_batch({"item": block.column(0).take(pa.array(owners)), "mark": marks})


def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words around two grams of equal hash; keep stretches as long as a passage."""
    for batch in batches:
        rows, names, starts, stops = [], [], [], []
        for row, item, size, position, i, ours, j, theirs in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            ours, theirs = ours.split(" "), theirs.split(" ")
            stop = 0
            while i + stop < len(ours) and j + stop < len(theirs) and ours[i + stop] == theirs[j + stop]:
                stop += 1
            if stop < abs(size):
                continue
            start = 0
            while start < min(i, j) and ours[i - start - 1] == theirs[j - start - 1]:
                start += 1
            if start + stop >= (WINDOW if size > 0 else -size):
                rows.append(row)
                names.append(item)
                starts.append(position - start)
                stops.append(position + stop)
        yield pa.record_batch(
            {
                "row": pa.array(rows, pa.int64()),
                "item": pa.array(names, pa.string()),
                "start": pa.array(starts, pa.int64()),
                "stop": pa.array(stops, pa.int64()),
            }
        )
