"""Score texts with a probabilistic suffix tree over words that no machine has to hold whole.

The tree's contexts are the words before a token. All of its statistics are sums over the
corpus, so documents travel in blocks: a block sends each of its distinct runs of words once,
as a hash with its count, and gets the corpus total back. A second round sums what each
context gains over the next shorter one, and tells every block which contexts stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from tradesentry.llm.helpers import importable_on_workers, written
from tradesentry.llm.words import blocks, split_words

#: Bytes of text in a block.
BLOCK = 8_000_000
#: Sums are split by hash into this many groups at least, and so that a group has about so many tokens.
GROUP_BITS, GROUP_TOKENS = 10, 1_000_000
#: Follows the last word of each text. No word holds a line break.
END = "\n"
#: A context stays if it makes the training texts likelier by more than so many nats.
LEAST_GAIN = 2.0
#: The weight byte of a context that is not in the tree.
DROPPED = 255


class Runs:
    """The tokens of a block of texts, and the distinct runs of 1 to ``depth + 1`` tokens in them.

    ``keys[d]`` holds the ascending 64-bit hashes of the runs of d + 1 tokens, ``run[d]`` the
    number of the one that ends at each position, and ``at[d]`` the positions with one: all
    but the first d of each text.
    """

    def __init__(self, body: pa.BinaryScalar, depth: int):
        self.texts = pa.ipc.open_stream(body.as_buffer()).read_all()
        starts, words = split_words(self.texts["text"].chunk(0))
        names = [*words.dictionary.to_pylist(), END]
        hashes = np.fromiter(map(xxh3_64_intdigest, names), np.uint64, len(names))
        index = words.indices.to_numpy(zero_copy_only=False)
        tokens = np.insert(index, starts[1:], len(names) - 1)
        self.lengths = np.diff(starts) + 1
        self.first = starts[:-1] + np.arange(len(self.lengths))
        self.learned = np.repeat(~self.texts["held_out"].to_numpy(), self.lengths)
        place = np.arange(len(tokens)) - np.repeat(self.first, self.lengths)
        keys, number = np.unique(hashes, return_inverse=True)
        self.keys, self.run, self.at = [keys], [number[tokens]], [np.arange(len(tokens))]
        ending = hashes[tokens]
        for d in range(1, depth + 1):
            at = np.flatnonzero(place >= d)
            ending[at] = mixed(ending[at - 1], hashes[tokens[at]])
            keys, number = np.unique(ending[at], return_inverse=True)
            run = np.zeros(len(tokens), np.int32)
            run[at] = number
            self.keys, self.run, self.at = [*self.keys, keys], [*self.run, run], [*self.at, at]

    def counts(self, d: int) -> np.ndarray:
        """How often training texts of this block hold each run of d + 1 tokens."""
        at = self.at[d]
        return np.bincount(self.run[d][at[self.learned[at]]], minlength=len(self.keys[d]))

    def contexts(self, d: int, totals: list[np.ndarray]) -> np.ndarray:
        """Runs of d tokens that a token follows here and that training texts hold at least twice."""
        followed = np.zeros(len(self.keys[d - 1]), bool)
        followed[self.run[d - 1][self.at[d] - 1]] = True
        return np.flatnonzero(followed & (totals[d - 1] > 1))


def mixed(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of runs from those of all but the last token and of the last."""
    mix = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + last
    mix = (mix ^ (mix >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mix ^ (mix >> np.uint64(32))


def cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of the values, as one binary from each start to the next."""
    ends = np.append(starts, len(values)) * values.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), data])


def squeezed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The columns of the values from each start to the next, compressed: most are small counts.

    The first bytes of a row's values lie together, then the second ones, and so on: the high
    bytes of counts are zero and take almost no room.
    """
    rows, size = values.shape
    planes = np.ascontiguousarray(values).view("u1").reshape(rows, size, values.itemsize).transpose(0, 2, 1)
    planes = planes.reshape(rows * values.itemsize, size)
    compress, ends = ZstdCompressor(level=1).compress, np.append(starts, size)
    return pa.array([compress(planes[:, a:b].tobytes()) for a, b in pairwise(ends.tolist())], pa.binary())


def stretched(column: pa.ChunkedArray, kind: str, rows: int = 1) -> np.ndarray:
    """The values of all parts side by side."""
    decompress, width = ZstdDecompressor().decompress, np.dtype(kind).itemsize
    parts = [np.frombuffer(decompress(part), "u1").reshape(rows * width, -1) for part in column.to_pylist()]
    planes = np.concatenate([np.zeros((rows * width, 0), "u1"), *parts], axis=1).reshape(rows, width, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(kind)[:, :, 0]


def dealt(block: int, level: int, bits: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per group for a block's ascending keys and their values.

    The first bits of a key name its group. Single words keep the whole key, so that their
    counts are exact. Longer runs keep the next 32 bits: of a group's runs, fewer than one in a
    thousand share them with another.
    """
    group = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    short = keys if level == 0 else ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
    return pa.record_batch(
        {
            "group": pa.array(group[starts] + (level << bits)),
            "block": pa.array(np.full(len(starts), block)),
            "keys": cut(short, starts),
            "numbers": squeezed(values, starts),
        }
    )


def answered(rows: pa.Table, groups: pa.Array | pa.ChunkedArray, values: np.ndarray, width: int) -> dict:
    """Columns that give each block the values of the keys it sent, in its order."""
    sent = np.array([len(k) // width for k in rows["keys"].to_pylist()])
    return {"block": rows["block"], "group": groups, "answer": squeezed(values[None], np.cumsum(sent) - sent)}


def score_texts(docs: DataFrame, held_out: Column, depth: int = 2) -> DataFrame:
    """Score every whole text by a suffix tree learned from those that are not held out.

    Texts are lower-cased (A-Z) and cut at white space; each ends with an end token. Returns
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per input
    row: the tokens that occur in training, all training tokens, and log10 probabilities:
    ``base_score`` by single-token counts with one added, ``score`` by the tree. Null texts
    count as empty, that is the end token alone; ``held_out`` null counts as false.

    The tree's root is the distribution of ``base_score``. A context is up to ``depth`` words
    of the same text. It stays in the tree if its own next tokens diverge enough from those of
    the next shorter context (``choose``), so the tree grows with the corpus. A token's
    probability comes from the longest context in the tree, smoothed with the shorter ones'.
    """
    importable_on_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    packed = written(
        marked.mapInArrow(pack_blocks, "tokens long, body binary")
        .withColumn("block", F.monotonically_increasing_id())
        .select("block", "tokens", "body"),
        "text-blocks",
    )
    positions = packed.agg(F.sum("tokens")).first()[0] or 0
    bits = max(GROUP_BITS, (positions // GROUP_TOKENS).bit_length())

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, body in (row for b in batches for row in zip(b["block"], b["body"], strict=True)):
            runs = Runs(body, depth)
            for d in range(depth + 1):
                yield dealt(block.as_py(), d, bits, runs.keys[d], runs.counts(d)[None].astype("<u4"))

    def add_counts(rows: pa.Table) -> pa.Table:
        single = rows["group"][0].as_py() >> bits == 0
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u8" if single else "<u4")
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, stretched(rows["numbers"], "<u4")[0], len(distinct)).astype("<i8")
        sums = np.zeros((2, rows.num_rows), np.int64)
        sums[:, 0] = (totals.sum(), np.count_nonzero(totals)) if single else 0
        found = answered(rows, rows["group"], totals[at], keys.itemsize)
        return pa.table(found | {"tokens": pa.array(sums[0]), "kinds": pa.array(sums[1])})

    totals = written(
        packed.select("block", "body")
        .mapInArrow(send_counts, "group long, block long, keys binary, numbers binary")
        .groupBy("group")
        .applyInArrow(add_counts, "block long, group long, answer binary, tokens long, kinds long"),
        "run-counts",
    )
    size = totals.agg(F.sum("tokens"), F.sum("kinds")).first()
    mass = (size[0] or 0) + (size[1] or 0) + 1
    totals = totals.select("block", "group", "answer")

    def send_gains(block: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(block["body"][0], depth)
        found = [stretched(level, "<i8")[0] for level in levels(answers, bits, depth + 1)]
        sent = [
            dealt(block["block"][0].as_py(), d, bits, runs.keys[d - 1][own], gains[:, own])
            for d, gains in enumerate(context_gains(runs, found, mass), 1)
            for own in [runs.contexts(d, found)]
        ]
        return pa.Table.from_batches(sent)

    choices = written(
        packed.select("block", "body").groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(send_gains, "group long, block long, keys binary, numbers binary")
        .groupBy("group")
        .applyInArrow(lambda rows: choose(rows, depth << bits), "block long, group long, answer binary"),
        "context-weights",
    )

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(block["body"][0], depth)
        found = levels(answers, bits, 2 * depth + 1)
        known = [stretched(level, "<i8")[0] for level in found[: depth + 1]]
        weights = [stretched(level, "u1")[0] for level in found[depth + 1 :]]
        single = known[0][runs.run[0]]
        base = (single + 1) / mass
        n = len(runs.first)
        return pa.table(
            {
                "doc_id": runs.texts["doc_id"],
                "held_out": runs.texts["held_out"],
                "n_tokens": pa.array(runs.lengths),
                "n_known": pa.array(np.add.reduceat(single > 0, runs.first, dtype=np.int64)),
                "train_tokens": pa.array(np.full(n, size[0] or 0)),
                "base_score": pa.array(np.add.reduceat(np.log10(base), runs.first)),
                "score": pa.array(np.add.reduceat(np.log10(probability(runs, known, weights, base)), runs.first)),
            }
        )

    return (
        packed.select("block", "body").groupBy("block")
        .cogroup(totals.union(choices).groupBy("block"))
        .applyInArrow(
            add_up,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed blocks: lower-case words with one space between them."""
    for block in (part for batch in batches for part in blocks(batch, "text", BLOCK)):
        words = [(t or "").encode().lower().split() for t in block.column(2).to_pylist()]
        texts = pa.array([b" ".join(w).decode() for w in words], pa.string())
        own = pa.record_batch([*block.columns[:2], texts], ["doc_id", "held_out", "text"])
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, own.schema, options=options) as stream:
            stream.write_batch(own)
        yield pa.record_batch(
            {
                "tokens": pa.array([len(words) + sum(map(len, words))], pa.int64()),
                "body": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
            }
        )


def levels(answers: pa.Table, bits: int, number: int) -> list[pa.ChunkedArray]:
    """The answers a block got for each level, in the order of the keys it sent."""
    answers = answers.sort_by("group")
    ends = np.searchsorted(answers["group"].to_numpy() >> bits, np.arange(number + 1))
    return [answers["answer"].slice(a, b - a) for a, b in pairwise(ends)]


def context_gains(runs: Runs, totals: list[np.ndarray], mass: int) -> Iterator[np.ndarray]:
    """For each context length, three rows of what this block's training texts say of every context.

    Each token is judged by the other occurrences of its context alone. The second row counts
    tokens that follow the context elsewhere too, the third the others. The first sums, over the
    former, how much likelier they are after it, in nats, than after the next shorter context.
    """
    shorter = np.log((totals[0][runs.run[0]] + 1) / mass)
    for d in range(1, len(totals)):
        at = runs.at[d][runs.learned[runs.at[d]]]
        context = runs.run[d - 1][at - 1]
        seen = totals[d][runs.run[d][at]]
        again = seen > 1
        at, own, seen = at[again], context[again], seen[again]
        own_share = np.log((seen - 1) / (totals[d - 1][own] - 1))
        n = len(runs.keys[d - 1])
        gain = np.bincount(own, own_share - shorter[at], n)
        yield np.array([gain, np.bincount(own, minlength=n), np.bincount(context[~again], minlength=n)], "<f4")
        shorter[at] = np.maximum(shorter[at], own_share)


def choose(rows: pa.Table, offset: int) -> pa.Table:
    """Which contexts of a group are in the tree, and how much weight each leaves to the shorter ones.

    That weight is the share of fresh tokens. Telling fresh tokens from others costs the
    entropy of that share; the divergence from the next shorter context has to pay for it.
    """
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u4")
    keys, at = np.unique(keys, return_inverse=True)
    numbers = stretched(rows["numbers"], "<f4", 3)
    gain, again, fresh = (np.bincount(at, row, len(keys)) for row in numbers)
    rest = np.ceil((fresh + 1) / (again + fresh + 2) * DROPPED).clip(1, DROPPED - 1)
    gain += again * np.log1p(-rest / DROPPED) + fresh * np.log(rest / DROPPED)
    weight = np.where(gain > LEAST_GAIN, rest, DROPPED).astype("u1")
    groups = pa.array(rows["group"].to_numpy() + offset)
    return pa.table(answered(rows, groups, weight[at], 4))


def probability(
    runs: Runs, totals: list[np.ndarray], weights: list[np.ndarray], base: np.ndarray
) -> np.ndarray:
    """Each token's probability after the longest context before it that is in the tree."""
    result = base.copy()
    for d, weight in enumerate(weights, 1):
        rest = np.ones(len(runs.keys[d - 1]))
        rest[runs.contexts(d, totals)] = weight / DROPPED
        context = runs.run[d - 1][runs.at[d] - 1]
        share = totals[d][runs.run[d][runs.at[d]]] / np.maximum(totals[d - 1][context], 1)
        result[runs.at[d]] = (1 - rest[context]) * share + rest[context] * result[runs.at[d]]
    return result
