"""Words and token ids of whole texts, for Arrow batches inside Spark tasks."""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER = "word_bpe_49k.json"
#: Distinct word pieces whose ids a Python worker remembers before it starts afresh. Looking up
#: pieces takes memory and time for all that are remembered, so more do not make it faster.
REMEMBERED = 100_000

#: What each byte is for ``alphanumeric_words``: itself, its lower case or a space.
WORD_BYTES = np.array(
    [ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 0x20 for b in range(256)],
    np.uint8,
)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def blocks(batch: pa.RecordBatch, column: str, characters: int = 4_000_000):
    """Slices of a batch whose texts hold about so many bytes; a longer text has its own slice.

    After the last one, Arrow returns the memory it no longer uses: workers outlive their tasks.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + characters, side="right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts in one dictionary-coded array, and where each text's words start.

    Words are what white space separates; null has none. The starts end with the total.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, lengths = pc.list_flatten(parts), pc.list_value_length(parts)
    present = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(lengths.to_numpy(zero_copy_only=False))])
    kept = np.concatenate([[0], np.cumsum(present.to_numpy(zero_copy_only=False))])
    return kept[ends], words.filter(present).dictionary_encode()


def alphanumeric_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Runs of digits, letters in lower case and characters beyond ASCII, as ``split_words`` returns words.

    Only A to Z change case. Every byte of a character beyond ASCII is beyond ASCII too, so
    the words can be found byte by byte.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths + 1)
    joined = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    between = np.ones(len(joined), bool)
    between[ends - 1] = False
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if lengths.any():
        joined[between] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    joined = WORD_BYTES[joined]
    inside = np.concatenate([[False], joined != 0x20])
    firsts = np.flatnonzero(inside[1:] & ~inside[:-1])
    lasts = np.flatnonzero(inside[:-1] & ~inside[1:])
    places = np.concatenate([[0], np.cumsum(lasts - firsts)])
    words = pa.LargeStringArray.from_buffers(
        len(firsts), pa.py_buffer(places), pa.py_buffer(joined[inside[1:]])
    )
    return np.searchsorted(firsts, np.concatenate([[0], ends])), words.dictionary_encode()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


#: Words that are cut into pieces here. Any other word goes through the whole tokenizer.
PLAIN = r"^[\x21-\x7e\x{a1}-\x{ff}]+$"


class WordIds:
    """Token ids by word. The tokenizer drops white space, so a text's ids are those of its words.

    Words of Latin-1 characters are cut by the tokenizer's own pattern, and the ids of each
    distinct piece are remembered. Arrow cuts and looks up; only new pieces are merged.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        # Only these settings, as all of them as text hold every merge too.
        settings = json.loads(self.tokenizer.pre_tokenizer.__getstate__())
        self.pattern = settings["pretokenizers"][0]["pattern"]["Regex"]
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and where each text's ids start, ending with the total."""
        starts, words = split_words(texts)
        distinct = words.dictionary
        cut = pc.replace_substring_regex(pc.utf8_lower(distinct), self.pattern, r"\0 ")
        first, pieces = split_words(pc.if_else(is_plain(distinct), cut, distinct))
        slots = self.slots(pieces.dictionary)[pieces.indices.to_numpy(zero_copy_only=False)]
        used = words.indices.to_numpy(zero_copy_only=False)
        counts = np.diff(first)[used]
        slots = slots[ragged(first[used], counts)]
        lengths = np.diff(self.ends)[slots]
        word_starts = np.concatenate([[0], np.cumsum(counts)])[starts]
        return (
            self.ids[ragged(self.ends[slots], lengths)],
            np.concatenate([[0], np.cumsum(lengths)])[word_starts],
        )

    def slots(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece is remembered, after merging those not seen yet."""
        if len(self.known) > REMEMBERED:
            self.forget()
        places = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(pc.is_null(places))
        if len(new):
            plain = is_plain(new)
            new = pa.concat_arrays([new.filter(plain), new.filter(pc.invert(plain))])
            ids, lengths = self.merged(new[: pc.sum(plain).as_py() or 0])
            odd = new[len(lengths) :].to_pylist()
            odd = [code.ids for code in self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)]
            lengths = np.concatenate([lengths, np.fromiter(map(len, odd), np.int64, len(odd))])
            self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(odd), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.known = pa.concat_arrays([self.known, new])
            places = pc.index_in(pieces, value_set=self.known)
        return places.to_numpy(zero_copy_only=False)

    def merged(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain pieces and the number for each: every piece ends with an end-of-word token."""
        offsets = pa.array(np.append(np.arange(0, len(pieces), 1000), len(pieces)), pa.int32())
        lines = pa.ListArray.from_arrays(offsets, pieces.cast(pa.string()))
        lines = pc.binary_join(lines, " ").to_pylist()
        found = [code.ids for code in self.merger.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends_piece[ids]), prepend=-1)


def is_plain(words: pa.Array) -> pa.Array:
    """Whether a word has Latin-1 characters only and no start of a special token's name."""
    return pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))


@cache
def word_ids(file: str) -> WordIds:
    """One tokenizer per Python worker and file."""
    return WordIds(file)
