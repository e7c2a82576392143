"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones.

All texts, pages and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradesentry.llm import mixing
from tradesentry.llm.exact_dedup import exact_duplicates
from tradesentry.llm.helpers import connected_components
from tradesentry.llm.language_id import identify, ngram_counts, train
from tradesentry.llm.main_text import extract_main_text, page_blocks
from tradesentry.llm.packing import best_fit_decreasing, pack, token_pieces
from tradesentry.llm.secret_scan import find_secrets
from tradesentry.llm.simhash import block_pairs, fingerprint, simhash_groups
from tradesentry.llm.suffix_tree import score_texts, squeezed, stretched
from tradesentry.llm.token_codes import (
    Segment,
    encode_segment,
    read_token_ids,
    with_global_starts,
    write_token_ids,
)
from tradesentry.llm.vector_graph import exact_link_counts, vector_groups
from tradesentry.llm.words import tokenizer_file

LONG = " ".join(f"word{i % 700}" for i in range(30_000))
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The  quick brown fox\tjumps over the lazy dog.\n",
    "the quick brown fox jumps over the lazy dog today",
    "",
    None,
    " \n ",
    "<|endoftext|> café naïve 日本語 don't 12½",
    LONG,
    LONG + " end",
    "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 2}" if i % 5 else None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, length long"
    )


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_every_operator_returns_no_rows_for_an_empty_table(empty):
    assert exact_duplicates(empty).count() == 0
    assert simhash_groups(empty).count() == 0
    assert find_secrets(empty).count() == 0
    assert pack(token_pieces(empty, 16, 0), 16).count() == 0
    assert identify(empty, train(empty)).count() == 0
    assert score_texts(empty, F.lit(False)).count() == 0


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("digest", ["sha256", "weak", "some"])
def test_exact_duplicates_match_grouping_by_text(docs, digest):
    """A digest that clashes on purpose must give the same groups: full texts decide."""
    clashing = {"weak": lambda text: F.lit(b"x"), "some": lambda text: F.substring(text, 1, 1).cast("binary")}
    weak = {"digest": clashing[digest]} if digest in clashing else {}
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[normal(text)].append((-len(text or ""), i))
    found = {r.doc_id: r for r in exact_duplicates(docs, **weak).collect()}
    assert len(found) == len(TEXTS)
    for text, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep)
            if digest == "sha256":
                assert bytes(found[i].digest) == hashlib.sha256(text.encode()).digest()


def test_repeated_rows_keep_one(docs):
    twice = docs.where("doc_id = 0").union(docs.where("doc_id = 0"))
    assert sorted(r.kept for r in exact_duplicates(twice).collect()) == [False, True]


def test_best_fit_plan_places_like_one_by_one():
    random.seed(3)
    for capacity in (7, 50):
        lengths = [random.randint(1, capacity) for _ in range(300)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        bins: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(bins) if room >= length]
            if fits:
                bins[min(fits)[1]] -= length
            else:
                bins.append(capacity - length)
        used = {
            first + k
            for _, start, end, first, each, _ in best_fit_decreasing(counts, capacity)
            for k in range(-(-(end - start) // each))
        }
        assert len(used) == len(bins)


def test_packing_keeps_every_id_without_gaps(docs, encoded):
    rows = pack(token_pieces(docs, 64, 0), 64).collect()
    texts, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts[r.doc_id])
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert [texts[i] for i in range(len(TEXTS))] == [ids + [0] for ids in encoded]
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_token_files_round_trip(spark, docs, encoded, tmp_path):
    write_token_ids(docs, str(tmp_path / "ids"), 1)
    start = 0
    for row, ids in zip(
        with_global_starts(read_token_ids(spark, str(tmp_path / "ids")), str(tmp_path / "ids")).orderBy("doc_id").collect(),
        encoded,
        strict=True,
    ):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 1]
        start += len(ids) + 1


def test_any_id_is_read_directly():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint32) >> np.arange(3000) % 32
    segment = Segment(encode_segment(np.array([5]), np.array([0, 3000]), ids))
    assert [segment[i] for i in range(3000)] == ids.tolist() == segment.ids().tolist()


def test_simhash_groups_match_all_pairs(spark):
    random.seed(5)
    base = [" ".join(random.choices("abcdefgh", k=60)) for _ in range(6)]
    texts = [t + f" x{i}" * (i % 3) for i in range(8) for t in base] + [None, "", "a", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = [fingerprint(t, 3) for t in texts]
    labels = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            labels[i] = min(labels[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
    found = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == labels


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_marks_within_the_radius_share_a_pair_of_blocks(radius):
    random.seed(6)
    for _ in range(300):
        flips = sum(1 << bit for bit in random.sample(range(64), radius))
        assert any(mask & flips == 0 for mask in block_pairs(radius + 2))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == dict.fromkeys(range(41), 0) | {80: 80, 90: 80}


def test_mix_meets_quotas_within_the_repeat_limit(docs):
    sized = mixing.sized_documents(docs, F.array("source"))
    patterns = mixing.pattern_sizes(sized)
    sizes = mixing.source_sizes(patterns)
    rows = mixing.mix(sized, patterns, {s: 2.0 * n for s, n in sizes.items()}).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.repeats == 2 for r in rows if r["size"])


def test_a_partial_pass_comes_near_its_quota_and_is_reported(spark):
    rows = [(i, "word " * (i % 40), "ab"[i % 3 == 0], ["en", "de", None][i % 5 % 3]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    sized = mixing.sized_documents(docs, F.array("source"), carried=("lang",))
    patterns = mixing.pattern_sizes(sized)
    sizes = mixing.source_sizes(patterns)
    quotas = {"a": 1.3 * sizes["a"], "b": 0.4 * sizes["b"]}
    mixed = mixing.mix(sized, patterns, quotas)
    source = {i: s for i, _, s, _ in rows}
    taken, report = defaultdict(int), defaultdict(lambda: [0] * 5)
    for r in mixed.collect():
        taken[source[r.doc_id]] += r["size"] * r.repeats
        counts = (1, r["size"], r.repeats == 0, r["size"] * r.repeats, r["size"] * (r.repeats == 2))
        line = source[r.doc_id], r.lang
        report[line] = [a + b for a, b in zip(report[line], counts, strict=True)]
    assert {s: abs(taken[s] - quotas[s]) <= 40 for s in quotas} == {"a": True, "b": True}
    found = mixing.mix_report(mixed, F.col("sources")[0].alias("source"), "lang").collect()
    assert {tuple(r[:2]): list(r[2:]) for r in found} == report


def test_plans_of_mixing_and_packing_start_no_python_workers(spark, capsys):
    sized = mixing.sized_documents(spark.range(9).selectExpr("id AS doc_id", "'a word' AS text", "'web' AS source"), F.array("source"))
    mixing.mix(sized, mixing.pattern_sizes(sized), {"web": 20.0}).explain()
    pack(spark.range(9).selectExpr("id AS doc_id", "id + 1 AS length"), 16).explain()
    plans = capsys.readouterr().out
    assert plans.count("LocalTableScan") == 2 and "ExistingRDD" not in plans


def test_flow_serves_overlapping_sources():
    """What both sources could use goes to the one that has nothing else."""
    sizes = {("a",): 10, ("a", "b"): 10}
    assert mixing.route(sizes, {"a": 10, "b": 10}, 2) == {("a",): 10, ("a", "b"): 10}
    assert mixing.route(sizes, {"a": 30, "b": 10}, 2) == {("a",): 20, ("a", "b"): 20}


def test_shares_stop_at_the_limit():
    shares = mixing.capped_shares({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210, 2)
    assert shares == {"a": 20, "b": pytest.approx(190 * 2 / 3), "c": pytest.approx(190 / 3)}


def test_language_is_told_on_unseen_texts(spark):
    random.seed(2)
    words = {"en": "the of and with house river".split(), "de": "der und nicht ein haus fluss".split()}
    rows = [(k, " ".join(random.choices(words[k], k=20)), k) for k in ("en", "de") for _ in range(20)]
    odd = [("x", None, "en"), ("y", "123 !", "de")]
    table = spark.createDataFrame(rows + odd, "score string, text string, lang string")
    found = identify(table, train(table.where("text is not null"))).collect()
    assert [r.lang_pred for r in found] == [lang for *_, lang in rows] + ["und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_ngrams_of_a_large_batch_are_counted_in_parts():
    random.seed(3)
    words = ["".join(random.choices("abcdefghijklmnop", k=9)) for _ in range(400_000)]
    texts = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
    batch = pa.record_batch({"text": texts, "lang": ["en", "de"] * 200})
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(ngram_counts([batch]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Each word has 9, 10, 9 and 8 n-grams of one to four bytes.
    assert pc.sum(found["n"]).as_py() == 36 * len(words)
    assert peak < 250e6


def test_scores_count_tokens_and_beat_single_words_on_a_held_out_text(docs):
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") == 2).collect()}
    words = [(t or "").lower().split() for t in TEXTS]
    train_words = [w for i, ws in enumerate(words) if i != 2 for w in [*ws, None]]
    known = set(train_words)
    for i, own in enumerate(words):
        tokens = [*own, None]
        base = sum(
            np.log10((train_words.count(w) + 1) / (len(train_words) + len(known) + 1))
            for w in (tokens if len(tokens) < 50 else [])
        )
        assert rows[i].n_tokens == len(tokens)
        assert rows[i].n_known == sum(w in known for w in tokens)
        assert rows[i].train_tokens == len(train_words)
        assert len(tokens) >= 50 or rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
    assert rows[2].score > rows[2].base_score


def test_small_counts_travel_in_few_bytes():
    counts = np.random.default_rng(5).geometric(0.5, (1, 100_000)).astype("<i8")
    sent = squeezed(counts, np.arange(0, counts.size, 1000))
    assert (stretched(pa.chunked_array([sent]), "<i8") == counts).all()
    assert sum(len(part) for part in sent.to_pylist()) < 0.4 * counts.size


def test_vector_groups_match_all_pairs(spark):
    random_numbers = np.random.default_rng(4)
    centers = random_numbers.normal(size=(12, 16))
    vectors = [(centers[i % 12] + random_numbers.normal(size=16) * 0.08).tolist() for i in range(150)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [1.0]]
    labels = [i % 12 % 3 for i in range(150)] + [0, 0, 0, 0, 0]
    labels[5] = None
    table = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors, labels, strict=True)),
        "vec_id long, embedding array<double>, label int",
    )
    exact = dict(exact_link_counts(table, every=1).collect())
    found = {r.vec_id: r for r in vector_groups(table).collect()}
    assert len(found) == len(vectors)
    assert sum(exact.values()) > 500
    assert {i: r.n_links for i, r in found.items()} == {i: exact.get(i, 0) for i in found}
    assert all(found[i].component_id == i for i in (5, 151, 152, 153, 154))


def test_very_small_and_very_large_vectors_link_by_their_angle(spark):
    vectors = [[1e-200, 2e-200], [2.0, 1.0], [1e300, 2e300], [1.0, 2.0], [5e-324, 1e-323]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_groups(table.withColumn("label", F.lit(1))).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        0: (3, 0), 1: (0, 1), 2: (3, 0), 3: (3, 0), 4: (3, 0)
    }


def test_vector_groups_find_every_large_group_of_a_label(spark):
    """Groups with more members than a node has candidates for edges, in one label."""
    random_numbers = np.random.default_rng(6)
    centers = random_numbers.normal(size=(3, 32)).repeat(200, axis=0)
    vectors = np.vstack(
        [centers + random_numbers.normal(size=centers.shape) * 0.08, random_numbers.normal(size=(100, 32))]
    )
    table = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    ).withColumn("label", F.lit(1))
    exact = dict(exact_link_counts(table, every=1).collect())
    found = {r.vec_id: r for r in vector_groups(table).collect()}
    assert sum(exact.values()) > 100_000
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(exact.values())
    assert [found[i].component_id for i in range(600)] == [i // 200 * 200 for i in range(600)]


def test_secrets_and_lookalikes(spark):
    key = "aB3xK9mQ2pL7vR5tW8yZ1nC4"  # made up
    texts = [
        "password = 'hunter2x' and secret: token: abcdefgh",
        "AKIA" + "A1B2C3D4E5F6G7H8 " + "0123456789abcdef" * 2,
        f"é {key} averyveryverylongordinarywordwithoutdigits",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert spans == {
        0: [("assign", 0, 20)],
        1: [("access", 0, 20), ("hex", 21, 53)],
        2: [("entropy", 2, 2 + len(key))],
        3: [],
    }


def test_main_text_leaves_out_site_templates(spark):
    def page(i):
        return (
            f"<body><div><span>Follow us everywhere</span></div><div id=x><h1>Title {i}</h1>"
            f"<p>Body &amp; soul<br>{i} <script>var a='</p>'</script><p>More</div></body>"
        )

    article = "<nav>Menu</nav><article><p>Quoted by all</p><div class=comments>Me too</div></article><p>Out"
    rows = [(i, "http://a.example/x", page(i)) for i in range(6)]
    rows += [(i, "http://b.example/x", article + str(i)) for i in range(10, 17)]
    rows += [(20, None, None), (21, "bad url", "")]
    found = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(found, min_pages=7).collect()}
    assert texts[3] == "Follow us everywhere\n\nTitle 3\n\nBody & soul 3\n\nMore"
    assert texts[12] == "Quoted by all"
    assert texts[20] == texts[21] == ""
    texts = {r.page_id: r.text for r in extract_main_text(found, min_pages=6).collect()}
    assert "Follow" not in texts[3]
    assert texts[12] == "Quoted by all"


def main_blocks(html):
    return [text for text, _, main in page_blocks(html) if main]


def test_elements_inside_left_out_ones_do_not_cut_the_text_around():
    assert main_blocks("<p>See <svg><title>icon</title></svg> this</p>tail") == ["See this", "tail"]
    choice = "<select><option>x<option>y</select>"
    assert main_blocks(f"<p>a {choice} b <button><svg></svg>z</button> c</p>") == ["a b c"]


def test_labelled_containers_that_hold_the_article_stay():
    article = "<article><header class='article-header'><h1>Title</h1></header><p>Text of it</article>"
    for name in ("content has-sidebar", "no-sidebar", "with-comments", "sidebar"):
        assert main_blocks(f"<div class='{name}'>{article}</div>") == ["Title", "Text of it"]
    assert main_blocks("<form><div><p>Body text</div><input></form>") == ["Body text"]
    assert main_blocks("<article><p>A longer text<div class=ad>Buy</div></article>") == ["A longer text"]


def test_templates_in_plain_containers_of_an_article_are_left_out(spark):
    def page(i):
        links = "<ul><li>Follow us<li>Write to us</ul><div>All rights reserved</div>"
        return f"<article><p>Story {i}</p><p>Quoted by all</p>{links}</article>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(5)]
    found = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(found).collect()}
    assert texts == {i: f"Story {i}\n\nQuoted by all" for i in range(5)}


def test_sections_named_after_their_headings_stay():
    for name in ("related-work", "search-and-login", "comments-on-the-method"):
        assert main_blocks(f"<article><p>A longer text<section id={name}><p>Part</section></article>")[1:] == ["Part"]
    for name in ("related", "related-posts", "share-buttons", "x cookie-banner"):
        assert main_blocks(f"<article><p>A longer text<div class='{name}'>Part</div></article>")[1:] == []


def test_formulas_keep_their_text():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_blocks(f"<p>Where {formula} holds</p>") == ["Where x=2 holds"]


def test_recurring_headings_and_rare_tables_stay(spark):
    def page(i):
        table = "<table><tr><td>Units</table>" if i < 5 else ""
        return f"<body><div>Terms of use</div><h2>Summary</h2><p>Story {i}</p>{table}</body>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(60)]
    found = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(found).collect()}
    assert texts == {i: f"Summary\n\nStory {i}" + "\n\nUnits" * (i < 5) for i in range(60)}


def test_deeply_nested_pages_take_memory_in_step_with_their_depth():
    import tracemalloc

    def peak(depth):
        tracemalloc.start()
        assert len(page_blocks("<div>a" * depth)) == depth
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(8_000) < 3 * peak(4_000)
