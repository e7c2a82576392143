"""Align the tokens of two tokenizers over a corpus and count how often each pair of ids overlaps."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesentry.llm.helpers import importable_on_workers, map_runs, written
from tradesentry.llm.words import blocks, ragged

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Parts of the pairs by hash, and partial sums that a task adds up at once.
SLICES, FAN = 256, 64
#: Distinct units whose ids a Python worker remembers before it starts afresh, and units in a line.
REMEMBERED, LINE = 700_000, 500
#: Characters after which white space starts a unit. Others may do so too.
ENDS_UNIT = r"[\x21-\x7e\x{a1}-\x{167f}]$"
#: Bytes that may start a unit, if no white space is before them.
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f"))


def align_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Align byte-level and piecewise tokens of every whole text, with corpus-wide pair counts.

    Returns one row per input row: doc_id, n_a, n_b (tokens of each kind), n_groups (stretches
    between places where tokens of both kinds end), n_links (pairs of tokens that share bytes),
    n_best (links whose pair of ids is as frequent as any with that second id), count_sum (the
    links' counts added up) and groups: the ids of each stretch, as ``a1,a2|b1;a3|b2,b3``. Other
    columns are ignored. A text is read with a space before it. Texts that are null, empty or
    not restored by their tokens have no tokens; an empty table gives no rows.

    A first pass writes blocks of documents with the pairs that occur in them. Their counts
    are summed in a tree. At its root the distinct pairs get a minimal perfect hash, and the
    counts become a dense vector in its order, beside the keys that verify a look-up. A
    second pass aligns each block again, with the counts of its pairs.
    """
    spark = docs.sparkSession
    importable_on_workers(spark)
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    id_field = docs.schema["doc_id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        align = aligner(folder)
        for block in (part for batch in batches for part in blocks(batch, "text")):
            number += 1
            yield pa.record_batch(
                [pa.array(np.full(len(block), number)), *block.columns, *(pa.nulls(len(block), t) for t in kinds)],
                names=names,
            )
            pairs, counts = align(block.column(1)).pair_counts()
            part = pair_slice(pairs)
            order = np.argsort(part, kind="stable")
            pairs, counts, part = pairs[order], counts[order], part[order]
            used, starts = np.unique(part, return_index=True)
            bounds = list(zip(starts, [*starts[1:], len(part)], strict=True)) if len(used) else []
            yield pa.record_batch(
                [
                    pa.array(np.full(len(used), number)),
                    *(pa.nulls(len(used), c.type) for c in block.columns),
                    pa.array(used, pa.int32()),
                    *(pa.array([v[i:j].tobytes() for i, j in bounds], pa.binary()) for v in (pairs, counts)),
                ],
                names=names,
            )

    names = ["block", "doc_id", "text", "slice", "pairs", "counts"]
    kinds = [pa.int32(), pa.binary(), pa.binary()]
    schema = StructType().add("block", "long").add("doc_id", id_field.dataType).add("text", "string")
    schema = schema.add("slice", "integer").add("pairs", "binary").add("counts", "binary")
    first = written(docs.select("doc_id", "text").mapInArrow(count, schema), "pairs-by-block")
    parts = first.where("slice is not null").select("block", "slice", "pairs", "counts")
    tables, width = pair_tables(parts)
    tops = (
        tables.mapInArrow(highest, "id int, count long").groupBy("id").agg(F.max("count").alias("count")).collect()
    )
    # One count per id of the second tokenizer, whatever the corpus.
    most = np.zeros(max((r.id for r in tops), default=0) + 1, np.int64)
    most[[r.id for r in tops]] = [r["count"] for r in tops]

    branch = F.pmod(F.xxhash64("block"), F.lit(width)).cast("int").alias("branch")
    wanted = parts.select("block", "slice", "pairs", branch).groupBy("slice", "branch")
    held = tables.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    answers = wanted.cogroup(held.groupBy("slice", "branch")).applyInArrow(
        look_up, "block long, pairs binary, counts binary"
    )

    def align_again(texts: pa.Table, found: pa.Table) -> pa.Table:
        pairs, counts = (joined(found[name]) for name in ("pairs", "counts"))
        order = np.argsort(pairs)
        texts = texts.combine_chunks()
        rows = aligner(folder)(texts["text"].combine_chunks()).rows(pairs[order], counts[order], most)
        return pa.table({"doc_id": texts["doc_id"], **rows})

    result = StructType([id_field])
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        result = result.add(name, "long")
    texts = first.where("slice is null").select("block", "doc_id", "text")
    return (
        texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(align_again, result.add("groups", "string"))
    )


def joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def mixed(pairs: np.ndarray, seed: int) -> np.ndarray:
    value = (pairs.view(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def pair_slice(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs, 0) % np.uint64(SLICES)).astype(np.int32)


class PerfectHash:
    """Maps each of n distinct keys to a number below n.

    A level has two bits for each key left. Keys alone at their bit are numbered by the bits
    before it, and the others go on to the next level.
    """

    def __init__(self, levels: list[bytes]):
        self.levels, before = [], 0
        for level in levels:
            bits = np.unpackbits(np.frombuffer(level, np.uint8))
            ranks = before + np.cumsum(bits) - bits
            before += int(bits.sum())
            self.levels.append((bits.astype(bool), ranks))

    @staticmethod
    def levels_for(keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            size = 8 * -(-len(keys) // 4)
            place = (mixed(keys, len(levels) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[place]]
        return levels

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            place = (mixed(keys[left], level + 1) % np.uint64(len(bits))).astype(np.int64)
            here = bits[place]
            numbers[left[here]] = ranks[place[here]]
            left = left[~here]
        return numbers


def pair_tables(parts: DataFrame) -> tuple[DataFrame, int]:
    """Per slice: hash levels, keys and counts in the order of the hash; and branches for look-ups."""
    width, n = 1, parts.select("block").distinct().count()
    while width * FAN < n:
        width *= FAN

    def add(group: pa.Table) -> pa.RecordBatch:
        pairs, places = np.unique(joined(group["pairs"]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, places, joined(group["counts"]))
        return pa.record_batch(
            {
                "slice": group["slice"][:1].combine_chunks(),
                "part": group["part"][:1].combine_chunks(),
                "pairs": pa.array([pairs.tobytes()]),
                "counts": pa.array([counts.tobytes()]),
            }
        )

    def finish(group: pa.Table) -> pa.RecordBatch:
        keys = np.unique(joined(group["pairs"]))
        levels = PerfectHash.levels_for(keys)
        number = PerfectHash(levels)
        in_order, totals = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        in_order[number(keys)] = keys
        for pairs, counts in zip(group["pairs"], group["counts"], strict=True):
            totals[number(np.frombuffer(pairs.as_py(), np.int64))] += np.frombuffer(counts.as_py(), np.int64)
        return pa.record_batch(
            {
                "slice": group["slice"][:1].combine_chunks(),
                "levels": pa.array([levels], pa.list_(pa.binary())),
                "pairs": pa.array([in_order.tobytes()]),
                "counts": pa.array([totals.tobytes()]),
            }
        )

    sums, left = parts.withColumn("part", F.xxhash64("block")).drop("block"), width
    while left > 1:
        sums = map_runs(
            sums.withColumn("part", F.pmod("part", F.lit(left))),
            ["slice", "part"],
            add,
            "slice int, part long, pairs binary, counts binary",
        )
        left //= FAN
    tables = map_runs(sums, ["slice"], finish, "slice int, levels array<binary>, pairs binary, counts binary")
    return written(tables, "pair-counts"), width


def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The greatest count of any pair with each second id, for each slice."""
    for batch in batches:
        for pairs, counts in zip(batch.column("pairs"), batch.column("counts"), strict=True):
            ids, places = np.unique(np.frombuffer(pairs.as_py(), np.int64) & 0xFFFFFFFF, return_inverse=True)
            most = np.zeros(len(ids), np.int64)
            np.maximum.at(most, places, np.frombuffer(counts.as_py(), np.int64))
            yield pa.record_batch({"id": pa.array(ids, pa.int32()), "count": pa.array(most)})


def look_up(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Counts of the pairs of several blocks, each verified by the key at its number."""
    if not wanted.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "pairs": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
    number = PerfectHash(table["levels"][0].as_py())
    keys, totals = joined(table["pairs"]), joined(table["counts"])
    counts = []
    for pairs in wanted["pairs"]:
        pairs = np.frombuffer(pairs.as_py(), np.int64)
        places = number(pairs)
        counts.append(np.where(keys[places] == pairs, totals[places], 0).tobytes())
    return pa.table({"block": wanted["block"], "pairs": wanted["pairs"], "counts": pa.array(counts, pa.binary())})


class Pieces:
    """The bytes of every token of a vocabulary, for many ids at once."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.names = pa.array(map(str, range(len(pieces))), pa.string())

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


class Aligner:
    """Both tokenizers. Texts are cut into units across which neither of them merges.

    A unit is white space and what follows it up to the next white space. Each distinct unit of a
    block is encoded once.
    """

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(os.path.join(folder, FIRST))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, SECOND))
        # Bytes stand for themselves if printable, the others for the characters from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        first = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            first[i] = bytes(map(byte.__getitem__, token))
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        second = [
            b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
            else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.cuts = not any(re.search(rb"[^ ][ \t\n\v\f]|.[\t\n\v\f]", piece) for piece in second)
        self.first, self.second = Pieces(first), Pieces(second)
        self.forget()

    def __call__(self, texts: pa.Array) -> Aligned:
        return Aligned(self, texts)

    def units(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Units of all texts, a space put before each, and where each text's units start."""
        read = [f" {text}".encode() if text else b"" for text in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, read), np.int64, len(read)))])
        data = np.frombuffer(b"".join(read), np.uint8)
        start = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data):
            one, two, three = (np.concatenate([np.zeros(i, np.uint8), data])[: len(data)] for i in (1, 2, 3))
            # White space beyond ASCII, and some of its neighbours, do not end a unit.
            wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
            wide |= (three >= 0xE1) & (three <= 0xE3) & ((two == 0x9A) | (two == 0x80) | (two == 0x81))
            start[:-1] = WHITE[data] & ~WHITE[one] & (one != 0x0D) & ~wide
        start[offsets] = True
        places = np.flatnonzero(start)
        units = pa.LargeStringArray.from_buffers(
            len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)
        )
        return np.searchsorted(places, offsets), units.dictionary_encode()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2

    def encode(self, units: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both kinds, the ids of distinct units and how many each has; new units are remembered."""
        if len(self.known) > REMEMBERED:
            self.forget()
        places = pc.index_in(units, value_set=self.known)
        if places.null_count:
            new, codes = self.encode_new(units.filter(pc.is_null(places)))
            for kind, (ids, n) in enumerate(codes):
                self.ids[kind] = np.concatenate([self.ids[kind], ids])
                self.ends[kind] = np.concatenate([self.ends[kind], self.ends[kind][-1] + np.cumsum(n)])
            self.known = pa.concat_arrays([self.known, new])
            places = pc.index_in(units, value_set=self.known)
        places = places.to_numpy(zero_copy_only=False)
        found = []
        for ids, ends in zip(self.ids, self.ends, strict=True):
            n = np.diff(ends)[places]
            found.append((ids[ragged(ends[places], n)], n))
        return found

    def encode_new(self, units: pa.Array) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
        """The units in another order, and the ids of both kinds in that order.

        Units after which the next one starts afresh are encoded in lines, which is faster. Ids are
        dealt to a line's units by their bytes; lines that their ids do not restore are taken apart.
        """
        last = pc.match_substring_regex(units, ENDS_UNIT) if self.cuts else pa.array([False] * len(units))
        together, alone = units.filter(last), units.filter(pc.invert(last))
        sizes = np.diff(np.append(np.arange(0, len(together), LINE), len(together)))
        listed = together.to_pylist()
        lines = ["".join(listed[i : i + LINE]) for i in range(0, len(listed), LINE)]
        lengths = pc.binary_length(together).to_numpy(zero_copy_only=False)
        data = np.frombuffer("".join(lines).encode(), np.uint8)
        line_lengths = np.add.reduceat(lengths, np.arange(0, len(listed), LINE)) if listed else lengths
        codes = self.encode_each(lines)
        whole = restores(self.first, *codes[0], data, line_lengths)
        whole &= restores(self.second, *codes[1], data, line_lengths)
        kept = np.repeat(whole, sizes)
        alone = pa.concat_arrays([alone, together.filter(pa.array(~kept))])
        ends = np.cumsum(lengths[kept])
        result = []
        rest = self.encode_each(alone.to_pylist())
        for pieces, (ids, n), (more, more_n) in zip((self.first, self.second), codes, rest, strict=True):
            ids = ids[np.repeat(whole, n)]
            n = np.diff(np.searchsorted(np.cumsum(pieces.lengths[ids]), ends, side="right"), prepend=0)
            result.append((np.concatenate([ids, more]), np.concatenate([n, more_n])))
        return pa.concat_arrays([together.filter(pa.array(kept)), alone]), result

    def encode_each(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        a = [code.ids for code in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # A line break keeps the second tokenizer from adding its own space; two ids stand for them.
        b = [ids[2:] for ids in self.b.encode(["\n" + text for text in texts], num_threads=1)]
        return [
            (np.fromiter(chain.from_iterable(codes), np.int64), np.fromiter(map(len, codes), np.int64, len(codes)))
            for codes in (a, b)
        ]


class Aligned:
    """The tokens of a block of texts, aligned unit by unit."""

    def __init__(self, tokenizers: Aligner, texts: pa.Array):
        self.tokenizers = tokenizers
        starts, units = tokenizers.units(texts)
        self.uses = units.indices.to_numpy(zero_copy_only=False)
        (a, self.n_a), (b, self.n_b) = tokenizers.encode(units.dictionary)
        lengths = pc.binary_length(units.dictionary).to_numpy(zero_copy_only=False)
        data = np.frombuffer("".join(units.dictionary.to_pylist()).encode(), np.uint8)
        restored = restores(tokenizers.first, a, self.n_a, data, lengths)
        restored &= restores(tokenizers.second, b, self.n_b, data, lengths)
        a, b = a[np.repeat(restored, self.n_a)], b[np.repeat(restored, self.n_b)]
        self.n_a, self.n_b = self.n_a * restored, self.n_b * restored
        # Every stretch between two token ends of any kind lies in one token of each kind: a link.
        self.a_ends = np.cumsum(tokenizers.first.lengths[a])
        self.b_ends = np.cumsum(tokenizers.second.lengths[b])
        link_ends = np.sort(np.concatenate([self.a_ends, self.b_ends]), kind="stable")
        link_ends = link_ends[np.diff(link_ends, prepend=-1) > 0]
        a_of, b_of = np.searchsorted(self.a_ends, link_ends), np.searchsorted(self.b_ends, link_ends)
        self.a, self.b, self.pairs = a, b, a[a_of] << 32 | b[b_of]
        self.unit_ends = np.cumsum(lengths * restored)
        self.link_starts = np.concatenate([[0], np.searchsorted(link_ends, self.unit_ends, side="right")])
        # A text counts only if all its units are restored.
        self.texts = len(starts) - 1
        self.owner = np.repeat(np.arange(self.texts), np.diff(starts))
        lost = np.bincount(self.owner, ~restored[self.uses], self.texts) > 0
        kept = ~lost[self.owner]
        self.uses, self.owner = self.uses[kept], self.owner[kept]

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of ids in the block, and how many links have each."""
        times = np.bincount(self.uses, minlength=len(self.n_a))
        times = np.repeat(times, np.diff(self.link_starts))
        pairs, places = np.unique(self.pairs[times > 0], return_inverse=True)
        return pairs, np.bincount(places, times[times > 0], len(pairs)).astype(np.int64)

    def rows(self, pairs: np.ndarray, counts: np.ndarray, most: np.ndarray) -> dict[str, pa.Array]:
        """Figures of each text, given the corpus-wide counts of the block's pairs in order."""
        links = np.zeros(len(self.pairs), np.int64)
        if len(pairs):
            places = np.minimum(np.searchsorted(pairs, self.pairs), len(pairs) - 1)
            links = np.where(pairs[places] == self.pairs, counts[places], 0)
        best = links == most[np.minimum(self.pairs & 0xFFFFFFFF, len(most) - 1)]

        def by_unit(values):
            return np.diff(np.concatenate([[0], np.cumsum(values)])[self.link_starts])

        group_ends = np.intersect1d(self.a_ends, self.b_ends)
        groups = np.diff(np.searchsorted(group_ends, self.unit_ends, side="right"), prepend=0)
        figures = {
            "n_a": self.n_a,
            "n_b": self.n_b,
            "n_groups": groups,
            "n_links": np.diff(self.link_starts),
            "n_best": by_unit(best),
            "count_sum": by_unit(links),
        }
        ends = np.concatenate([[0], np.cumsum(np.bincount(self.owner, minlength=self.texts))])

        def by_text(values):
            return np.diff(np.concatenate([[0], np.cumsum(values[self.uses])])[ends])

        def listed(ids, token_ends, pieces):
            bounds = np.concatenate([[0], np.searchsorted(token_ends, group_ends, side="right")])
            return joined_lists(pieces.names.take(pa.array(ids)), bounds, ",")

        sides = (
            listed(self.a, self.a_ends, self.tokenizers.first),
            listed(self.b, self.b_ends, self.tokenizers.second),
        )
        units = joined_lists(
            pc.binary_join_element_wise(*sides, "|"), np.concatenate([[0], np.cumsum(groups)]), ";"
        )
        texts = joined_lists(units.take(pa.array(self.uses)), ends, ";")
        return {name: pa.array(by_text(values)) for name, values in figures.items()} | {"groups": texts}


def joined_lists(parts: pa.Array, bounds: np.ndarray, between: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), between)


def restores(pieces: Pieces, ids: np.ndarray, n: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each unit's tokens hold exactly its bytes."""
    unit = np.repeat(np.arange(len(n)), n)
    same = np.bincount(unit, pieces.lengths[ids], len(n)).astype(np.int64) == lengths
    ours = pieces.bytes_of(ids[same[unit]])
    owners = np.repeat(np.arange(len(n)), lengths)
    owners, theirs = owners[same[owners]], data[same[owners]]
    same[owners[ours != theirs]] = False
    return same


@cache
def aligner(folder: str) -> Aligner:
    """One pair of tokenizers per Python worker."""
    return Aligner(folder)
