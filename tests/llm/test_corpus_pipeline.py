"""The corpus stages on rows whose ids are null or repeated. All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tradesentry.llm import mixing
from tradesentry.llm.helpers import written
from tradesentry.llm.queries import source_targets
from tradesentry.llm.words import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string"


def after_stages(docs, last):
    """The documents after every stage up to the named one, written in between as in a run."""
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(docs.sparkSession, docs, ""), "stage")
        if name == last:
            return docs


def test_repeated_rows_and_null_ids_keep_one_of_each_text(spark):
    random.seed(7)
    texts = ["".join(random.choices("abcdefghij ", k=400)) for _ in range(8)]
    near = texts[7].replace(" ", "  ", 1).upper()
    ids = [(1, 0), (1, 0), (None, 1), (None, 1), (None, 2), (3, 3), (3, 4), (5, 5), (None, 5), (None, 6)]
    rows = [(i, texts[t], "en", "web") for i, t in ids]
    rows += [(None, texts[7], "en", "web"), (9, near, "en", "web"), (9, near.lower() + " ", "en", "web")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = after_stages(docs, "near copies").select("doc_id", "text").collect()
    assert sorted(r.text.lower().split() for r in kept) == sorted(t.split() for t in texts)
    assert {r.doc_id for r in kept if r.text in (texts[5], near)} <= {5, 9}
    mixed = after_stages(docs, "source mix").select("text").collect()
    assert {" ".join(r.text.lower().split()) for r in mixed} == {" ".join(t.split()) for t in texts}
    assert len(mixed) <= 2 * len(texts)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None, "web"), (2, None, None, "web"), (3, "12 !", None, "web")]
    kept = after_stages(spark.createDataFrame(rows, SCHEMA), "language").collect()
    assert [r.doc_id for r in kept] == [1]


def test_packed_ids_give_back_every_kept_text(spark):
    random.seed(3)
    texts = ["".join(random.choices("abcdefghij é.", k=900 + 3_000 * (i == 2))) for i in range(6)]
    rows = [(i if i % 2 else None, text, "en", "web" if i < 3 else None) for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, SCHEMA).select(
        "*", *(F.lit(7).alias(name) for name in ("repeats", "pass", "base", "rank", "score", "copy", "length", "ids"))
    )
    mixed = after_stages(docs, "source mix")
    assert set(docs.columns) <= set(mixed.columns)
    kept = {(r.row_number, r.copy): r.text for r in mixed.collect()}
    pieces, ends = defaultdict(list), defaultdict(int)
    for r in after_stages(docs, "packing").orderBy("sequence_id", "offset").collect():
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        pieces[r.row_number, r.copy].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    assert max(ends.values()) <= 2048
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert pieces.keys() == kept.keys()
    for key, text in kept.items():
        ids = [i for _, part in sorted(pieces[key]) for i in part]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_the_mix_repeats_documents_as_computed_without_joining_texts(spark, tmp_path):
    # Made-up texts of one to seven words; ids repeat or are null.
    docs = spark.range(300).selectExpr(
        "IF(id % 50 = 0, null, id div 2) AS doc_id", "repeat('word ', 1 + id % 7) AS text",
        "element_at(array('a', 'b', null), CAST(1 + id % 3 AS INT)) AS source", "id AS row_number",
    )
    sized = mixing.sized_documents(docs, F.array("source"), carried=("row_number",))
    patterns = mixing.pattern_sizes(sized)
    wanted = mixing.mix(sized, patterns, source_targets(mixing.source_sizes(patterns)), 2)
    mixed = corpus_pipeline.mixed(spark, docs, str(tmp_path))
    found = {r.row_number: r["count"] for r in mixed.groupBy("row_number").count().collect()}
    assert found == {r.row_number: r.repeats for r in wanted.collect() if r.repeats}
    assert "Join [row_number" not in mixed._jdf.queryExecution().executedPlan().toString()
