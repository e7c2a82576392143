"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradesentry.llm.helpers import importable_on_workers, written
from tradesentry.llm.words import blocks, split_words

#: Hashed features: byte n-grams of up to 4 bytes within a word and the spaces around it.
FEATURES = 2**15
LENGTHS = (1, 2, 3, 4)
#: Bytes of text that a worker looks at together; their n-grams take over a hundred times as much memory.
BLOCK = 1_000_000
UNKNOWN = "und"
#: The columns that ``identify`` adds.
RESULTS = ("lang_pred", "score", "ambiguous")
#: A document is ambiguous when its second-best language is this likely against the best.
AMBIGUOUS = 0.2


@dataclass
class LanguageModel:
    """One codeword per language; one column of n-gram weights per bit of the codewords."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature, word number) of every n-gram of the given distinct words."""
    text = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode(), np.uint8)
    space = text == 0x20
    word = np.cumsum(space, dtype=np.int32) - 1
    features, owners = [], []
    gram = np.zeros(len(text), np.uint64)
    inner = np.zeros(len(text), bool)
    for n in LENGTHS:
        gram = (gram[: len(text) - n + 1] << np.uint64(8)) | text[n - 1 :]
        if n > 2:
            inner = inner[: len(gram)] | space[n - 2 : len(text) - 1]
        usable = ~inner[: len(gram)] if n > 2 else ~(space[: len(gram)] & space[n - 1 :])
        key = (gram[usable] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
        features.append((key >> np.uint64(49)).astype(np.int32))
        owners.append(word[: len(gram)][usable])
        gram = np.append(gram, np.zeros(n - 1, np.uint64))[: len(text)]
    return np.concatenate(features), np.concatenate(owners)


def code(classes: int) -> np.ndarray:
    """Codewords of +1 and -1: every way to split few classes in two, seeded splits of many."""
    if classes <= 6:
        splits = np.arange(1, 2 ** max(classes - 1, 1))
        bits = splits[None, :] >> np.arange(classes)[:, None] & 1
    else:
        width = int(12 * np.ceil(np.log2(classes)))
        bits = np.random.default_rng(5).integers(0, 2, (classes, width))
    return np.where(bits, 1.0, -1.0)


def ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold every n-gram, from batches of (text, lang)."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(FEATURES))
    for block in (part for batch in batches for part in blocks(batch, "text", BLOCK)):
        starts, words = split_words(pc.utf8_lower(block.column(0)))
        features, owners = word_features(words.dictionary)
        index = words.indices.to_numpy(zero_copy_only=False)
        languages = block.column(1).dictionary_encode()
        by_word = np.repeat(languages.indices.to_numpy(), np.diff(starts))
        for number, language in enumerate(languages.dictionary.to_pylist()):
            uses = np.bincount(index[by_word == number], minlength=len(words.dictionary))
            totals[language] += np.bincount(features, uses[owners], FEATURES)
    for language, found in totals.items():
        used = np.flatnonzero(found)
        yield pa.record_batch(
            {
                "lang": pa.array([language] * len(used), pa.string()),
                "feature": pa.array(used, pa.int32()),
                "n": pa.array(found[used]),
            }
        )


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all whole texts of (text, lang); rows with a null lang or no letter are left out.

    Only n-gram counts per language reach the driver. Each bit of the codewords has a binary
    classifier: the log odds of every n-gram between the languages on its two sides.
    """
    importable_on_workers(labelled.sparkSession)

    found = (
        labelled.where(F.col("lang").isNotNull() & has_letter())
        .select("text", "lang")
        .mapInArrow(ngram_counts, "lang string, feature int, n double")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )
    counts = written(found, "ngram-counts").toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), FEATURES), 0.5)
    rows = np.searchsorted(languages, counts["lang"]) if languages else []
    np.add.at(table, (rows, counts["feature"].to_numpy()), counts["n"].to_numpy())
    table /= table.sum(axis=1, keepdims=True)
    words = code(len(languages)) if languages else np.zeros((0, 0))
    sides = [
        np.log(table[bit > 0].mean(axis=0)) - np.log(table[bit < 0].mean(axis=0))
        if (bit > 0).any() and (bit < 0).any()
        else np.zeros(FEATURES)
        for bit in words.T
    ]
    return LanguageModel(languages, words, np.array(sides, np.float32).reshape(-1, FEATURES).T)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of every whole text: lang_pred, score (0 to 1) and ambiguous.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model has no language. Each bit's classifier gives a margin; a codeword's loss sums
    log(1 + exp(-margin)) over its bits, so unsure bits weigh little, and the nearest
    codeword wins. Only ``text`` is read; other columns stay, but one with the name of a
    result is replaced.
    """
    importable_on_workers(docs.sparkSession)
    docs = docs.drop(*RESULTS)
    rows = docs.select(*docs.columns, has_letter())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (part for batch in batches for part in blocks(batch, "text", BLOCK)):
            texts = block.column(block.schema.get_field_index("text"))
            known = block.column(block.num_columns - 1).to_numpy(zero_copy_only=False)
            best, score, unsure = decode(texts, model)
            names = np.array([*model.languages, UNKNOWN], object)
            known = known & (len(model.languages) > 0)
            yield pa.record_batch(
                [
                    *block.columns[:-1],
                    pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(known & unsure),
                ],
                names=[*block.schema.names[:-1], *RESULTS],
            )

    schema = StructType([*docs.schema.fields])
    schema = schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)


def decode(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the nearest codeword's number, its share of likelihood, and whether it is unsure."""
    n = len(texts)
    if not model.languages:
        return np.full(n, -1), np.zeros(n), np.zeros(n, bool)
    starts, words = split_words(pc.utf8_lower(texts))
    features, owners = word_features(words.dictionary)
    bits = model.weights.shape[1]
    index = words.indices.to_numpy(zero_copy_only=False)
    size = len(words.dictionary)
    grams = np.bincount(owners, minlength=size)[:size]
    length = np.diff(np.concatenate([[0], np.cumsum(grams[index])])[starts])
    margins = np.zeros((n, bits))
    for bit in range(bits):
        by_word = np.bincount(owners, model.weights[features, bit], size)[:size]
        sums = np.concatenate([[0.0], np.cumsum(by_word[index])])[starts]
        margins[:, bit] = np.diff(sums) / np.sqrt(np.maximum(length, 1))
    losses = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]).sum(axis=2)
    share = np.exp(losses.min(axis=1, keepdims=True) - losses)
    best = losses.argmin(axis=1)
    second = np.sort(share, axis=1)[:, -2] if share.shape[1] > 1 else np.zeros(n)
    return best, 1 / share.sum(axis=1), second > AMBIGUOUS
