"""Benchmark overlap, token alignment and ranked search against brute-force versions, through the ready jobs.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradesentry.llm import queries
from tradesentry.llm.alignment import PerfectHash
from tradesentry.llm.ranked_search import search


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with documents and benchmark items: shared passages, short and odd texts, clashing columns."""
    random.seed(5)
    vocabulary = ["the", "of", "Été", "x1", "über", "7", *("".join(random.choices("abcde", k=4)) for _ in range(60))]

    def prose(n):
        return "".join(random.choice(vocabulary) + random.choice([" ", " ", ", ", ".\n", "  "]) for _ in range(n))

    items = [prose(n) for n in (40, 25, 12, 10, 9, 5, 3, 1)]
    items += [items[0], items[1][:60] + " " + items[0], "", None, "?!", "a a a a a a a a a a a a a a"]
    texts = [prose(random.choice([3, 60, 400])) for _ in range(60)]
    for i in range(0, 40, 2):
        passage = re.findall(r"\S+\s*", random.choice(items[:4]))
        start = random.randrange(4)
        texts[i] += "".join(passage[start : start + random.choice([8, 9, 10, 11, 30])]).upper() + texts[i + 1]
    texts += [None, "", " \n", "a " * 30, "a-A a_a a a a a a a", items[0], items[0], items[6], "<|endoftext|> <s> ▁", "e\u0301 \xa0 \r\n x\r"]
    folder = tmp_path_factory.mktemp("tables")
    ids = [None, *range(len(items) - 1)]
    ids[3] = ids[2]
    item_rows = [(i, t, 1, "x") for i, t in zip(ids, items, strict=True)]
    spark.createDataFrame(item_rows, "item_id long, text string, row int, hash string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, texts[2], 1, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, row int, hash string").repartition(3).write.parquet(
        str(folder / "documents.parquet")
    )
    return str(folder), [r[:2] for r in rows], [r[:2] for r in item_rows]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_leaks_match_a_search_for_every_window(spark, tables):
    folder, docs, items = tables
    expected = Counter()
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        hit, names = set(), set()
        for item_id, item in items:
            passage = WORD.findall(lower(item))
            size = min(len(passage), 10)
            windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[doc_id, len(words), len(hit), len(names), digest, bool(hit)] += 1
    found = Counter(tuple(r) for r in queries.benchmark_leaks(spark, folder).collect())
    assert found == expected
    assert sum(n for key, n in found.items() if key[-1]) > 10


def test_best_documents_match_scoring_every_document(spark, tables):
    folder, docs, items = tables
    counts = [(doc_id, Counter(WORD.findall(lower(text)))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    expected = defaultdict(list)
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(WORD.findall(lower(text)))
                if t in c
            )
            scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        best = [(rank, r[3], -r[0]) for rank, r in enumerate(sorted(r for r in scored if r[0])[:50], 1)]
        expected[item_id] += best
    found = defaultdict(list)
    for r in queries.best_documents(spark, folder).collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    shuffled = search(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")), broadcast_terms=0)
    key = str
    assert sorted(map(tuple, shuffled.collect()), key=key) == sorted(
        ((i, *row) for i, rows in found.items() for row in rows), key=key
    )
    assert {i: sorted(rows, key=key) for i, rows in found.items()} == {
        i: sorted(rows, key=key) for i, rows in expected.items() if rows
    }


def token_ends(pieces):
    ends, at = [], 0
    for piece in pieces:
        ends.append((at, at := at + len(piece)))
    return ends


def test_aligned_tokens_match_comparing_all_byte_ranges(spark, tables):
    folder, docs, _ = tables
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts, aligned = Counter(), []
    for doc_id, text in docs:
        whole = f" {text}".encode()
        code = first.encode(f" {text}", add_special_tokens=False)
        a, b = code.ids, second.encode(text or "")
        b_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
            for p in map(second.id_to_piece, b)
        ]
        visible = {c: bytes([i]) for i, c in enumerate(visible_bytes())}
        a_bytes = [b"".join(visible[c] for c in token) for token in code.tokens]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            aligned.append((doc_id, [], [], [], ""))
            continue
        a_ranges, b_ranges = token_ends(a_bytes), token_ends(b_bytes)
        links = [
            (a[i], b[j])
            for i, (start, stop) in enumerate(a_ranges)
            for j, (low, high) in enumerate(b_ranges)
            if start < high and low < stop
        ]
        shared = sorted({stop for _, stop in a_ranges} & {stop for _, stop in b_ranges})
        groups = ";".join(
            "|".join(
                ",".join(str(i) for i, (_, stop) in zip(ids, ranges, strict=True) if low < stop <= high)
                for ids, ranges in ((a, a_ranges), (b, b_ranges))
            )
            for low, high in zip([0, *shared], shared)
        )
        counts.update(links)
        aligned.append((doc_id, a, b, links, groups))
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    expected = Counter(
        (
            doc_id,
            len(a),
            len(b),
            groups.count(";") + bool(groups),
            len(links),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for doc_id, a, b, links, groups in aligned
    )
    assert Counter(tuple(r) for r in queries.aligned_tokens(spark, folder).collect()) == expected


def visible_bytes():
    """The visible character of each byte in a byte-level vocabulary, in order of the bytes."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**48, 5_000))
    for some in (keys, keys[:1], keys[:0]):
        assert sorted(PerfectHash(PerfectHash.levels_for(some))(some)) == list(range(len(some)))


def test_empty_tables_give_no_rows(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (queries.benchmark_leaks, queries.aligned_tokens, queries.best_documents):
        assert job(spark, str(tmp_path)).count() == 0
