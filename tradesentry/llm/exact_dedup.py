"""Exact deduplication with a streaming job whose keyed state lives on disk and never expires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesentry.llm.helpers import SPACES, whole_text, written
from tradesentry.session import STATE_CONF, scratch_table

#: Bits of the map that tells which digests were met more than once.
HIT_BITS = 2**28


def without_spaces() -> Column:
    """What two texts must share to be equal: the text without white space."""
    return F.translate(whole_text(), SPACES, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, carried: tuple[str, ...] = ()
) -> DataFrame:
    """For every document, which document stays of those with the same text.

    Texts are equal when identical without white space; null counts as empty. The row with
    the most code points stays, then the smallest ``doc_id`` (null last), then any one row.

    Returns (doc_id, keep_id, group_size, kept, digest), one row per input row, dropped
    rows too, and the ``carried`` columns of ``docs``. Others are ignored; an empty table
    gives no rows.

    The documents' digests arrive as a stream. Its keyed state holds, per digest, the
    stable id of the row that stays, where its content lies, and the number of rows. Where
    a digest met a stored one, the full bytes of the texts are compared; texts that merely
    share a digest are then told apart by the texts themselves.
    """
    spark = docs.sparkSession
    inbox = scratch_table(spark, "dedup-arrivals")
    arrivals = described(docs, digest, carried)
    arrivals.drop("body").write.parquet(inbox)
    arrivals = spark.read.schema(arrivals.drop("body").schema).parquet(inbox)
    state = keyed_state(spark, inbox, arrivals.schema)
    clashes = written(digest_clashes(docs, state, digest), "dedup-clashes")
    if clashes.isEmpty():
        return decisions(arrivals, state, ["digest"], carried)
    bodies = written(described(docs, digest, carried).join(clashes, "digest", "left_semi"), "dedup-bodies")
    by_body = bodies.groupBy("digest", "body").agg(best_row(), F.count("*").alias("group_size"))
    return decisions(arrivals.join(clashes, "digest", "left_anti"), state, ["digest"], carried).union(
        decisions(bodies, by_body, ["digest", "body"], carried)
    )


def described(
    docs: DataFrame, digest: Callable[[Column], Column], carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: its digest, stable id, content locator and, as ``body``, what is compared."""
    return docs.select(
        F.length(whole_text()).alias("points"),
        "doc_id",
        F.input_file_name().alias("file"),
        F.monotonically_increasing_id().alias("row"),
        without_spaces().alias("body"),
        *carried,
    ).withColumn("digest", digest(F.col("body")))


def digest_clashes(
    docs: DataFrame, state: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Digests that texts with different bytes share: the full check of every hit.

    Texts without a hit are left out before the shuffle by a bitmap of the digests with one,
    32 MB at most however many there are, and copies combine before it.
    """
    number = F.pmod(F.xxhash64("digest"), F.lit(HIT_BITS)) + 1
    place = F.bitmap_bit_position(number)
    hits = (
        state.where("group_size > 1")
        .groupBy(F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(place).alias("bits"))
    )
    byte = F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))
    is_hit = F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    return (
        described(docs, digest)
        .select("digest", "body")
        .join(F.broadcast(hits), (F.bitmap_bucket_number(number) == F.col("bucket")) & is_hit, "left_semi")
        .groupBy("digest")
        .agg(F.min("body").alias("first"), F.max("body").alias("last"))
        .where("first <> last")
        .select("digest")
    )


def decisions(
    rows: DataFrame, groups: DataFrame, keys: list[str], carried: tuple[str, ...]
) -> DataFrame:
    return rows.join(groups, keys).select(
        "doc_id",
        F.bitwise_not("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.bitwise_not("keep.row")).alias("kept"),
        "digest",
        *carried,
    )


def best_row() -> Column:
    """The row that stays, as the greatest of a group; inverted ids put the smallest first."""
    return F.max(
        F.struct(
            "points",
            F.bitwise_not("doc_id").alias("id"),
            F.bitwise_not("row").alias("row"),
            "file",
        )
    ).alias("keep")


def keyed_state(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Run the arrivals through the stream; return its state as (digest, keep, group_size).

    The state has no watermark, so a text is recognised however long ago it was first seen.
    """
    streaming = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for name, value in {**STATE_CONF, partitions: spark.conf.get(partitions)}.items():
        streaming.conf.set(name, value)
    checkpoint = scratch_table(spark, "dedup-state")
    (
        streaming.readStream.schema(schema)
        .parquet(inbox)
        .groupBy("digest")
        .agg(best_row(), F.count("*").alias("group_size"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", "value.*").toDF("digest", "keep", "group_size")
