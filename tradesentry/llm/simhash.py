"""SimHash near-duplicates by tiled exact comparison of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.helpers import (
    connected_components,
    importable_on_workers,
    map_runs,
    pairwise_groups,
    written,
)

#: Fingerprints of one bucket that a task compares at once; larger buckets are split.
GROUP = 16_384
TILE = 256
SEED = 42


def fingerprint(text: str | None, size: int) -> int:
    """The majority of the bits of the hashes of all ``size``-word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``radius`` of 64 bits.

    Returns (doc_id, fingerprint, component_id), one row per input row: the fingerprint as a
    signed 64-bit number, and the smallest doc_id that links reach, the document's own
    included. Texts without words (null ones too) have fingerprint 0 and are linked like any
    other. A document with a null doc_id joins a group, but never names it.

    Documents with equal fingerprints are linked by grouping. Different fingerprints within
    the radius agree in two of ``radius + 2`` bit blocks, so only those of a bucket (two blocks
    and their values) are compared: all of them, in tiles. No pair within the radius is missed.
    Two blocks hold 24 bits or more at a radius of 3, so buckets stay small in a large corpus.
    """
    importable_on_workers(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch(
                {"doc_id": batch.column(0), "fingerprint": pa.array(marks.view(np.int64))}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = written(
        docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long"),
        "fingerprints",
    )
    distinct = written(
        signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints"
    )
    labels = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    members = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within the radius of each other into components."""
    bucket = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                for number, mask in enumerate(block_pairs(radius + 2))
            )
        )
    )
    dealt = pairwise_groups(
        distinct.withColumn("bucket", bucket), "bucket", "fingerprint", GROUP
    ).select("bucket", "low", "high", "fingerprint")

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        if group.num_rows < 2:
            return None
        a, b = spanning_links(group["fingerprint"].to_numpy().view(np.uint64), radius)
        return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return map_runs(dealt, ["bucket", "low", "high"], compare, "a long, b long")


def block_pairs(blocks: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of each two of the blocks that 64 bits are cut into."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [2**end - 2**start for start, end in zip(edges, edges[1:], strict=False)]
    return [(a | b) - ((a | b) >> 63 << 64) for a, b in combinations(masks, 2)]


def spanning_links(marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links enough to connect all marks that chains of pairs within the radius connect.

    Marks are sorted by population count and compared tile by tile. Counts of two marks
    differ by no more than their bits do, so tiles too far apart in it are skipped. Of a
    tile's pairs only those are kept that join two groups, never all pairs of a group.
    """
    counts = np.bitwise_count(marks).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    marks, counts = marks[order], counts[order]
    labels = np.arange(len(marks))
    ends: list[tuple[int, int]] = []
    for i in range(0, len(marks), TILE):
        reach = np.searchsorted(counts, counts[min(i + TILE, len(marks)) - 1] + radius, "right")
        for j in range(i, reach, TILE):
            different = marks[i : i + TILE, None] ^ marks[None, j : min(j + TILE, reach)]
            a, b = np.nonzero(np.bitwise_count(different) <= radius)
            a, b = a + i, b + j
            while (apart := labels[a] != labels[b]).any():
                a, b = a[apart], b[apart]
                hub = a[0]
                near = b[a == hub]
                joined, first = np.unique(labels[near], return_index=True)
                ends += [(hub, k) for k in near[first].tolist()]
                labels[np.isin(labels, joined)] = labels[hub]
    pairs = np.array(ends, np.int64).reshape(-1, 2)
    return marks[pairs[:, 0]], marks[pairs[:, 1]]
