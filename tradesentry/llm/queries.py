"""Ready corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.llm import mixing
from tradesentry.llm.alignment import align_tokens
from tradesentry.llm.decontamination import benchmark_overlap
from tradesentry.llm.exact_dedup import exact_duplicates
from tradesentry.llm.helpers import crc_mod
from tradesentry.llm.language_id import identify, train
from tradesentry.llm.main_text import extract_main_text
from tradesentry.llm.packing import pack, token_pieces
from tradesentry.llm.ranked_search import search
from tradesentry.llm.secret_scan import BASE_KINDS, find_secrets
from tradesentry.llm.simhash import simhash_groups
from tradesentry.llm.suffix_tree import score_texts
from tradesentry.llm.token_codes import read_token_ids, with_global_starts, write_token_ids
from tradesentry.llm.vector_graph import exact_link_counts, vector_groups
from tradesentry.session import scratch_table

SEQUENCE = 2048
#: Relative weights of the sources in code point order, repeated; the whole mix in relation
#: to all words; and how often a source may be repeated at most.
WEIGHTS, MIX, REPEATS = (5, 2, 1), 1.5, 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates(documents(spark, folder)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every text under a model that has not seen a seventh of them."""
    return score_texts(documents(spark, folder), held_out=crc_mod("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of a fixed size."""
    pieces = token_pieces(documents(spark, folder), SEQUENCE, end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to files and list, from these, where each document's ids are."""
    files = scratch_table(spark, "token-ids")
    write_token_ids(documents(spark, folder), files, end_id=1)
    rows = read_token_ids(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_global_starts(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are close."""
    return simhash_groups(documents(spark, folder), shingle=3, radius=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take of each source: shares by weight of one and a half times all words."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: WEIGHTS[i % len(WEIGHTS)] for i, source in enumerate(order)}
    return mixing.capped_shares(sizes, weights, MIX * sum(sizes.values()), REPEATS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sized = mixing.sized_documents(documents(spark, folder), F.array("source"))
    patterns = mixing.pattern_sizes(sized)
    sizes = mixing.source_sizes(patterns)
    targets = source_targets(sizes)
    by_source = spark.createDataFrame(
        [(source, size, float(targets[source])) for source, size in sizes.items()],
        "source string, source_size long, target double",
    )
    return (
        mixing.mix(sized, patterns, targets, REPEATS)
        .join(F.broadcast(by_source), F.col("sources")[0].eqNullSafe(F.col("source")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("repeats")).alias("taken"),
        )
    )


def corpus_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken and repeated per source and language when the documents are mixed."""
    sized = mixing.sized_documents(documents(spark, folder), F.array("source"), carried=("lang",))
    patterns = mixing.pattern_sizes(sized)
    mixed = mixing.mix(sized, patterns, source_targets(mixing.source_sizes(patterns)), REPEATS)
    return mixing.mix_report(mixed, F.col("sources")[0].alias("source"), "lang")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, by a model that has not seen a third of them."""
    docs = documents(spark, folder)
    held_out = crc_mod("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a high cosine; ``exact_links`` audits the index for every 50th id."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return (
        vector_groups(embeddings, threshold=0.98)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        .join(exact_link_counts(embeddings, threshold=0.98, every=50), "vec_id", "left")
    )


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every text holds secrets: counts by kind, all spans, and a digest of the fixed kinds."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
        )

    fixed = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = (
        (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    )
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *counts,
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of whose."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_overlap(documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(documents(spark, folder), benchmark, k=50)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups."""
    digest = F.sha2(F.col("groups").cast("binary"), 256)
    return align_tokens(documents(spark, folder)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(digest).alias("groups_sha256"),
    )
