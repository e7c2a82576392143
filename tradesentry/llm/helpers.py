"""Helpers that several corpus operators share: written intermediate tables, keyed groups, components."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.session import scratch_table

#: Makes Spark delete a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The setting for how many bytes of rows a Python worker gets at once, and its value for written frames.
BATCH, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20
FILTER_BITS = 2**26
#: The characters that separate words.
SPACES = " \t\n\x0b\f\r"


def importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    Cuts the lineage: what follows reads files that outlive lost executors, and
    several readers do not compute the frame again. The shuffle files behind the
    frame are of no more use then, so Spark frees the executors' disks of them. Python
    workers get whole texts in small batches, as each batch is held on both sides.
    """
    spark = df.sparkSession
    path = scratch_table(spark, name)
    before = {name: spark.conf.get(name) for name in (CLEANUP, BATCH)}
    spark.conf.set(CLEANUP, "true")
    spark.conf.set(BATCH, BATCH_BYTES)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def crc_mod(key: str, divisor: int) -> Column:
    """CRC-32 of a key written as text, modulo ``divisor``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def key_filter(rows: DataFrame, key: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test for Python workers that tells which 64-bit keys may be among ``rows``.

    It holds one bit for each of 2**26 residues, 8 MB at most however many rows there are, so
    with very many keys it lets more pass. What it rejects is not among the rows.
    """
    number = F.pmod(key, F.lit(FILTER_BITS)) + 1
    found = (
        rows.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
        .orderBy("bucket")
        .collect()
    )
    buckets = np.array([row.bucket - 1 for row in found], np.int64)
    bits = np.frombuffer(b"".join(row.bits for row in found), np.uint8).reshape(len(found), 4096)
    held = rows.sparkSession.sparkContext.broadcast((buckets, bits))

    def possible(keys: np.ndarray) -> np.ndarray:
        buckets, bits = held.value
        if not len(buckets):
            return np.zeros(len(keys), bool)
        bucket, bit = np.divmod(keys % FILTER_BITS, 8 * bits.shape[1])
        slot = np.minimum(np.searchsorted(buckets, bucket), len(buckets) - 1)
        byte = bits[slot, bit // 8] >> (bit % 8).astype(np.uint8)
        return (buckets[slot] == bucket) & (byte & 1).astype(bool)

    return possible


def pairwise_groups(rows: DataFrame, key: str, identity: str, limit: int) -> DataFrame:
    """Deal the rows of each key to groups of about ``limit`` rows in which every pair still meets.

    A key of at most ``limit`` rows stays one group. A larger one is split by a hash of
    ``identity`` into parts, and each two parts form a group. Adds ``home`` (the row's own
    part), ``low`` and ``high`` (the two parts of the group). Pairs of one part belong to
    the group where ``low = high``; any other pair to the group of its two parts. So each
    pair has one group, and no task has to hold a hot key.
    """
    hot = (
        rows.groupBy(key)
        .count()
        .where(F.col("count") > limit)
        .select(key, F.ceil(F.col("count") * 2 / limit).cast("int").alias("parts"))
    )
    parts = F.coalesce(F.col("parts"), F.lit(1))
    return (
        rows.join(hot, key, "left")
        .withColumn("home", F.pmod(F.xxhash64(identity), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("home", "other"))
        .withColumn("high", F.greatest("home", "other"))
        .drop("parts", "other")
    )


def map_runs(
    df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each key, for many small groups.

    Like a grouped map, but a task passes over its sorted rows in Arrow batches and cuts
    them where the keys change, which costs far less per group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = run_starts([batch.column(batch.schema.get_field_index(k)) for k in keys])
            if rest and any(
                rest[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys
            ):
                yield from (out for out in [work(pa.Table.from_batches(rest))] if out)
                rest = []
            for start, end in zip(starts, [*starts[1:], None], strict=True):
                if end is None:
                    rest.append(batch.slice(start))
                else:
                    table = pa.Table.from_batches([*rest, batch.slice(start, end - start)])
                    rest = []
                    yield from (out for out in [work(table)] if out)
        if rest:
            yield from (out for out in [work(pa.Table.from_batches(rest))] if out)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def run_starts(columns: list[pa.Array]) -> list[int]:
    """Row numbers at which any of the sorted, null-free integer columns changes, 0 included."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[0] = True
    for column in columns:
        values = column.to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed).tolist()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach: (node, component), for nodes with a link.

    ``links`` has two integer columns ``a`` and ``b``. Each round hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until each component is a
    star around its smallest id. Rounds grow with the logarithm of the longest path, and
    every round's links are written to the shared folder.
    """
    up, down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = written(links.where("a <> b").select(up, down).distinct(), "links")
    seen = None
    while seen != (seen := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()):
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        )
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), "low")
        pairs = written(smaller.union(least).toDF("a", "b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
