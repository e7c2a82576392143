"""Find credentials in texts: fixed patterns, and strings whose characters are too random."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tradesentry.llm.helpers import importable_on_workers

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
#: One of these is in every text that ASSIGN matches; searching for them is much faster.
ASSIGN_PARTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

#: Strings that may be random keys: long runs of the characters of base64 and hex.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits per character that a window of each character class must exceed, of at most log2(20) = 4.3.
LIMITS = {"hex": 3.0, "base64": 3.7}
HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
#: Long strings that look random but are no secrets: words and names without a digit or with
#: one letter case, UUIDs, numbers with separators, and paths.
ALLOWED = re.compile(
    r"[A-Za-z+/_=-]+|[0-9+/_=-]+"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|([A-Za-z0-9]{1,12}[/_-]){2,}[A-Za-z0-9]{0,12}"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document: spans of code points (kind, start, stop), stop exclusive.

    Kinds are ``assign`` (a name such as ``password`` set to a value of 6 or more
    characters), ``access`` (access key ids), ``hex`` (24 or more lower-case hex digits) and
    ``entropy`` (stretches of high entropy outside the others). Spans are ordered by start,
    then kind in that order. Null and empty texts have none.
    """
    importable_on_workers(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "stop"), s, strict=True)) for s in secrets(t.as_py())]
                for t in batch.column(1)
            ]
            yield pa.record_batch(
                {"doc_id": batch.column(0), "spans": pa.array(found, pa.list_(span))}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, stop: long>>"
    )


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(part in lower for part in ASSIGN_PARTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, stop) for _, start, stop in spans)
    furthest = list(accumulate((stop for _, stop in known), max, initial=0))
    for match in CANDIDATE.finditer(text):
        started = bisect_left(known, (match.end(),))
        if furthest[started] <= match.start() and not ALLOWED.fullmatch(match[0]):
            spans += [
                ("entropy", match.start() + start, match.start() + stop)
                for start, stop in random_stretches(match[0])
            ]
    rank = {kind: i for i, kind in enumerate((*BASE_KINDS, "entropy"))}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]]))


def random_stretches(text: str, width: int = WINDOW) -> list[tuple[int, int]]:
    """Joined windows whose Shannon entropy exceeds the limit of the string's character class.

    A window's entropy is log2(width) less the mean of count * log2(count). Moving it by one
    character changes two counts, so each step costs the same whatever the width.
    """
    limit = LIMITS["hex" if HEX_ONLY.fullmatch(text) else "base64"]
    weight = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, character in enumerate(text, 1):
        n = counts.get(character, 0)
        counts[character] = n + 1
        total += weight[n + 1] - weight[n]
        if end >= width:
            if math.log2(width) - total / width > limit:
                if found and found[-1][1] >= end - width:
                    found[-1] = found[-1][0], end
                else:
                    found.append((end - width, end))
            first = text[end - width]
            n = counts[first]
            counts[first] = n - 1
            total += weight[n - 1] - weight[n]
    return found
