"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. Ids may be null or repeated: the first stage
numbers the rows, and the others tell them apart by that number. Other columns stay until the
documents are packed, whatever their names; only ``row_number`` and ``copy`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.llm import mixing
from tradesentry.llm.exact_dedup import exact_duplicates
from tradesentry.llm.helpers import written
from tradesentry.llm.language_id import RESULTS, UNKNOWN, has_letter, identify, train
from tradesentry.llm.packing import pack, token_pieces
from tradesentry.llm.queries import REPEATS, SEQUENCE, documents, source_targets
from tradesentry.llm.simhash import simhash_groups

#: The columns with the row's number, and with the number of a document's copy in the mix.
ROW, COPY = "row_number", "copy"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters.

    Without any labelled document no language is learned, and the texts alone decide.
    """
    model = train(docs)
    if model.languages:
        given = {name: f"given_{name}" for name in RESULTS if name in docs.columns}
        known = identify(docs.withColumnsRenamed(given), model).where(F.col("lang_pred") != UNKNOWN)
        known = known.drop(*RESULTS).withColumnsRenamed({b: a for a, b in given.items()})
    else:
        known = docs.where(has_letter())
    return known.select(*docs.columns).withColumn(
        ROW, F.monotonically_increasing_id()
    )


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(written(dropped.select(ROW), "dropped"), ROW, "left_anti").select(
        *docs.columns
    )


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return without(docs, exact_duplicates(docs, carried=(ROW,)).where(~F.col("kept")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (null last) of each group of near copies."""
    groups = simhash_groups(docs.select(F.col(ROW).alias("doc_id"), "text"))
    members = written(
        docs.select(ROW, "doc_id").join(groups.select(F.col("doc_id").alias(ROW), "component_id"), ROW),
        "near-copies",
    )
    smallest = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(smallest.alias("kept")).select(f"kept.{ROW}")
    return without(docs, members.join(kept, ROW, "left_anti"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the mix of sources asks: not at all, once or twice.

    Where each source's last pass ends says that for every document, so no text is shuffled.
    """
    sized = mixing.sized_documents(docs, F.array("source"), carried=(ROW,))
    patterns = mixing.pattern_sizes(sized)
    targets = source_targets(mixing.source_sizes(patterns))
    ends = F.broadcast(mixing.last_places(mixing.mix(sized, patterns, targets, REPEATS), ROW))
    placed = docs.drop(COPY).select(
        F.struct(*[name for name in docs.columns if name != COPY]).alias("document"),
        F.array("source").alias("own"),
        mixing.place(mixing.word_count(), ROW).alias("place"),
    )
    repeats = F.when(F.col("place") <= F.col("last"), F.col("most")).otherwise(F.col("least")).cast("int")
    return (
        placed.join(ends, F.col("own") == F.col("sources"))
        .select("document", repeats.alias("repeats"))
        .where("repeats > 0")
        .select("document.*", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias(COPY))
    )


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token ids in sequences of a fixed size.

    A sequence is the ``ids`` (little-endian unsigned 32-bit numbers) of its pieces in order of
    ``offset``. ``row_number`` and ``copy`` tell documents and their repeats apart.
    """
    return pack(token_pieces(docs, SEQUENCE, end_id=0, carried=(ROW, COPY)), SEQUENCE)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
