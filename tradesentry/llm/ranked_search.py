"""Ranked lexical search: best-first over document intervals, bounded by range maxima of postings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tradesentry.llm.helpers import importable_on_workers, key_filter, written
from tradesentry.llm.words import alphanumeric_words, blocks

#: Bytes of text in one block of the index, and queries that a task answers from a block at once.
BLOCK, QUERIES = 8_000_000, 512
#: Scale of a term's weight, and of its share in a document (how fast repeats and length count).
WEIGHT, SHARE, REPEAT, LENGTH = 1000, 10**9, 1000, 20


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, broadcast_terms: int = 500_000
) -> DataFrame:
    """The ``k`` best documents for every query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored. Each
    row of ``queries`` is a query of its own, also with a repeated or null id. Only documents
    that share a term with it and score above 0 count; equal scores rank by doc_id, null last.
    Null texts have no terms. Empty tables give no rows.

    Terms are weighed by how few documents hold them and by their share in a document, in
    whole numbers. Documents are indexed in blocks, which Spark deals to tasks. A block's
    posting lists have a table of range maxima, so the sum over a query's terms bounds every
    document in an interval; intervals are split at the document of the greatest impact, best
    first, until none can hold another of the ``k`` best. Queries with up to ``broadcast_terms``
    terms in all (some 50 bytes each) are sent to every task whole, more are shuffled.
    """
    spark = docs.sparkSession
    importable_on_workers(spark)
    asked = written(
        queries.select("item_id", "text").mapInArrow(
            query_terms, StructType([queries.schema["item_id"]]).add("term", "string").add("hash", "long")
            .add("query", "string")
        ),
        "query-terms",
    )
    index = written(index_blocks(docs, asked), "search-index")
    totals = index.agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    if not totals.words:
        return spark.createDataFrame([], result_schema(docs, queries))
    found = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
    weight = F.floor(WEIGHT * F.log((2 * totals.n + 2) / (2 * F.sum("t.holders") + 1)))
    weights = found.groupBy(F.col("t.terms").alias("term")).agg(weight.alias("weight"))
    by_query = (
        asked.join(weights, "term")
        .where("weight > 0")
        .groupBy("query")
        .agg(F.first("item_id").alias("item_id"), F.collect_list(F.struct("term", "weight")).alias("terms"))
    )
    parts = max(1, -(-asked.select("query").distinct().count() // QUERIES))
    grouped = by_query.groupBy(F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part")).agg(
        F.collect_list(F.struct("query", "terms")).alias("queries")
    )
    kind = docs.schema["doc_id"].dataType

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                columns = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                block = Block(columns, totals.n, totals.words)
                for query in columns["queries"].as_py():
                    places, scores = block.best(query["terms"], k)
                    yield pa.record_batch(
                        {
                            "query": pa.array([query["query"]] * len(places), pa.string()),
                            "doc_id": columns["doc_ids"].values.take(pa.array(places)),
                            "score": pa.array(scores),
                        }
                    )

    asked_blocks = index.where(F.size("terms") > 0).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    if asked.count() <= broadcast_terms:
        pairs = asked_blocks.join(F.broadcast(grouped), "part")
    else:
        # Blocks are dealt to tasks at random, each of which gets its own copy of the queries.
        tasks = max(spark.sparkContext.defaultParallelism, index.count())
        pairs = (
            asked_blocks.withColumn("task", F.pmod(F.xxhash64("lengths", "places"), F.lit(tasks)).cast("int"))
            .repartition(tasks, "part", "task")
            .join(grouped.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))), ["part", "task"])
        )
    answers = (
        pairs.mapInArrow(answer, StructType().add("query", "string").add("doc_id", kind).add("score", "long"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        answers.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(by_query.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def result_schema(docs: DataFrame, queries: DataFrame) -> StructType:
    ids = StructType([queries.schema["item_id"]]).add("rank", "integer")
    return ids.add(docs.schema["doc_id"]).add("score", "long")


def term_hashes(terms: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, terms.to_pylist()), np.uint64, len(terms)).view(np.int64)


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct term of a query; ``query`` tells rows of equal id apart."""
    from uuid import uuid4

    for block in (part for batch in batches for part in blocks(batch, "text")):
        starts, words = alphanumeric_words(block.column(1))
        owners = np.repeat(np.arange(len(block)), np.diff(starts))
        size = max(len(words.dictionary), 1)
        owners, terms = np.divmod(np.unique(owners * size + words.indices.to_numpy()), size)
        names = pa.array([uuid4().hex for _ in range(len(block))], pa.string())
        yield pa.record_batch(
            {
                "item_id": block.column(0).take(pa.array(owners)),
                "term": words.dictionary.take(pa.array(terms)).cast(pa.string()),
                "hash": pa.array(term_hashes(words.dictionary)[terms]),
                "query": names.take(pa.array(owners)),
            }
        )


def index_blocks(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Posting lists of the terms in question, one row per block of documents.

    ``terms`` are sorted lists one after the other in ``places`` (of documents) and ``counts``;
    ``holders`` is the length of each. ``lengths`` counts every document's terms.
    """
    possible = key_filter(asked, "hash")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (part for batch in batches for part in blocks(batch, "text", BLOCK)):
            starts, words = alphanumeric_words(block.column(1))
            lengths = np.diff(starts)
            wanted = np.flatnonzero(possible(term_hashes(words.dictionary)))
            number = np.full(len(words.dictionary) + 1, -1)
            number[wanted] = np.arange(len(wanted))
            terms = number[words.indices.to_numpy()]
            places = np.repeat(np.arange(len(block)), lengths)[terms >= 0]
            keys, counts = np.unique(terms[terms >= 0] * len(block) + places, return_counts=True)
            terms, places = np.divmod(keys, len(block))
            yield pa.record_batch(
                {
                    "documents": pa.array([int((lengths > 0).sum())]),
                    "words": pa.array([int(lengths.sum())]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(0)),
                    "lengths": pa.array([lengths.astype("<i8").tobytes()]),
                    "terms": pa.array([words.dictionary.take(pa.array(wanted)).to_pylist()], pa.list_(pa.string())),
                    "holders": pa.array([np.bincount(terms, minlength=len(wanted))], pa.list_(pa.int64())),
                    "places": pa.array([places.astype("<i4").tobytes()]),
                    "counts": pa.array([counts.astype("<i4").tobytes()]),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        build,
        f"documents long, words long, doc_ids array<{kind}>, lengths binary, terms array<string>,"
        " holders array<long>, places binary, counts binary",
    )


class Block:
    """Posting lists of a block of documents, with range maxima of a term's share in them."""

    def __init__(self, columns: dict[str, pa.Scalar], n: int, words: int):
        def numbers(name, kind):
            return np.frombuffer(columns[name].as_py(), kind).astype(np.int64)

        self.terms = {term: i for i, term in enumerate(columns["terms"].as_py())}
        self.ends = np.concatenate([[0], np.cumsum(columns["holders"].values.to_numpy())])
        self.places = numbers("places", "<i4")
        lengths = numbers("lengths", "<i8")
        self.size = len(lengths)
        ids = pc.sort_indices(columns["doc_ids"].values, null_placement="at_end").to_numpy()
        self.id_rank = np.empty(self.size, np.int64)
        self.id_rank[ids] = np.arange(self.size)
        counts = numbers("counts", "<i4")
        relative = 50 + 50 * lengths * n // words
        share = SHARE * counts // (REPEAT * counts + LENGTH * relative[self.places])
        # Level i holds the greatest of 2**i shares from each place on, and where it lies.
        levels = [share << 32 | np.arange(len(share))]
        longest = int(np.diff(self.ends).max(initial=1))
        for i in range(longest.bit_length() - 1):
            last, step = levels[-1], 2**i
            levels.append(np.maximum(last, np.append(last[step:], last[len(last) - step :])))
        self.maxima = np.array(levels)
        self.log = np.frexp(np.arange(longest + 1))[1] - 1

    def best(self, terms: list[dict], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, found from intervals of high bounds."""
        known = [(self.terms[t["term"]], t["weight"]) for t in terms if t["term"] in self.terms]
        if not known:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lists, weights = np.array(known, np.int64).T
        before = np.zeros((len(lists), self.size + 1), np.int64)
        for i, t in enumerate(lists):
            before[i, self.places[self.ends[t] : self.ends[t + 1]] + 1] = 1
        before = np.cumsum(before, axis=1) + self.ends[lists][:, None]

        def bounds(first, last):
            """The summed range maxima of each interval, and the document of the greatest impact."""
            start, stop = before[:, first], before[:, last]
            some = stop > start
            level = self.log[np.maximum(stop - start, 1)]
            start = np.where(some, start, 0)
            greatest = np.maximum(
                self.maxima[level, start], self.maxima[level, np.where(some, stop - (1 << level), 0)]
            )
            impact = np.where(some, (greatest >> 32) * weights[:, None], 0)
            top = greatest[impact.argmax(axis=0), np.arange(len(first))] & 0xFFFFFFFF
            return impact.sum(axis=0), self.places[top]

        first, last = np.array([0]), np.array([self.size])
        bound, split = bounds(first, last)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, step = 1, 1
        while len(first):
            chosen = np.argsort(-bound, kind="stable")[:step]
            at, start, stop = split[chosen], first[chosen], last[chosen]
            here = before[:, at]
            held = before[:, at + 1] > here
            share = self.maxima[0][np.where(held, here, 0)] >> 32
            places = np.concatenate([places, at])
            scores = np.concatenate([scores, np.where(held, share * weights[:, None], 0).sum(axis=0)])
            if len(scores) >= k:
                order = np.lexsort((self.id_rank[places], -scores))[:k]
                places, scores = places[order], scores[order]
                least = max(1, int(scores[-1]))
            rest = np.ones(len(first), bool)
            rest[chosen] = False
            new_first, new_last = np.concatenate([start, at + 1]), np.concatenate([at, stop])
            filled = new_last > new_first
            new_first, new_last = new_first[filled], new_last[filled]
            new_bound, new_split = bounds(new_first, new_last)
            first, last = np.concatenate([first[rest], new_first]), np.concatenate([last[rest], new_last])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
            able = bound >= least
            first, last, bound, split = first[able], last[able], bound[able], split[able]
            step = min(2 * step, 1024)
        return places[scores > 0], scores[scores > 0]
