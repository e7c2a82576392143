"""Mix sources to target weights: a min-cost flow from documents to source quotas."""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.llm.helpers import whole_text, written

Source = str | None
Pattern = tuple[Source, ...]

#: Parts of a pattern's seeded order, so that no task has to sort a whole source.
BINS = 65_536
SEED = 17


def word_count(text: str = "text") -> Column:
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def place(size: str | Column, *carried: str, seed: int = SEED) -> Column:
    """A document's place in the seeded order in which ``mix`` takes documents."""
    draw = F.xxhash64(F.lit(seed), "doc_id")
    parts = [F.pmod(draw, F.lit(BINS)).alias("bin"), draw.alias("draw"), "doc_id"]
    return F.struct(*parts, (F.col(size) if isinstance(size, str) else size).alias("size"), *carried)


def last_places(mixed: DataFrame, *carried: str, seed: int = SEED) -> DataFrame:
    """Where the last pass over each pattern ends: (sources, least, most, last).

    Takes what ``mix`` returns. Documents up to the place ``last`` are taken ``most`` times, those
    after it ``least`` times.
    """
    own = place("size", *carried, seed=seed)
    return mixed.groupBy("sources").agg(
        F.min("repeats").alias("least"),
        F.max("repeats").alias("most"),
        F.max(F.struct("repeats", own.alias("place"))).alias("end"),
    ).select("sources", "least", "most", F.col("end.place").alias("last"))


def sized_documents(
    docs: DataFrame, sources: Column, seed: int = SEED, carried: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, sources, size, draw) for every document: its words and its place in a seeded order.

    ``sources`` is an array column: a document may belong to several sources. The ``carried``
    columns of ``docs`` stay.
    """
    return written(
        docs.select(
            "doc_id",
            F.array_sort(F.array_distinct(sources)).alias("sources"),
            word_count().alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            *carried,
        ),
        "sizes",
    )


def pattern_sizes(sized: DataFrame) -> dict[Pattern, int]:
    """Words by membership pattern, that is by the set of sources a document belongs to."""
    return {tuple(r[0]): r[1] for r in sized.groupBy("sources").sum("size").collect()}


def source_sizes(patterns: dict[Pattern, int]) -> dict[Source, int]:
    totals: dict[Source, int] = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            totals[source] += size
    return dict(totals)


def mix(
    sized: DataFrame, patterns: dict[Pattern, int], quotas: dict[Source, float], passes: int = 2
) -> DataFrame:
    """Decide how often each document is taken so that the sources meet their quotas in words.

    Takes what ``sized_documents`` and ``pattern_sizes`` return. No document is taken more than
    ``passes`` times. Returns (doc_id, sources, size, repeats) and the carried columns, one row
    per input row; a document without words may be taken or not, and an empty table gives no
    rows. The choice depends on the seed and doc_id alone, so reruns agree; carried columns
    decide only between rows of equal doc_id and size.

    Only the patterns' sizes reach the driver, where the flow is solved. A pattern's last,
    partial pass takes documents in seeded order.
    """
    taken = route(patterns, {s: round(q) for s, q in quotas.items()}, passes)
    passed = [divmod(taken[p], max(size, 1)) for p, size in patterns.items()]
    # From an Arrow table, as Spark starts Python workers, which stay, for a list of rows.
    needs = sized.sparkSession.createDataFrame(
        pa.table(
            {
                "pattern": pa.array(map(list, patterns), pa.list_(pa.string())),
                "whole": pa.array([whole for whole, _ in passed], pa.int64()),
                "part": pa.array([part for _, part in passed], pa.int64()),
            }
        )
    )
    carried = [name for name in sized.columns if name not in ("doc_id", "sources", "size", "draw")]
    dealt = sized.withColumn("bin", F.pmod("draw", F.lit(BINS)))
    order = Window.partitionBy("sources").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        dealt.groupBy("sources", "bin")
        .agg(F.sum("size").alias("words"))
        .select("sources", "bin", F.coalesce(F.sum("words").over(order), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("sources", "bin").orderBy("draw", "doc_id", "size", *carried)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    return (
        dealt.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(bins, ["sources", "bin"])
        .join(F.broadcast(needs), F.col("sources") == F.col("pattern"))
        .withColumn("repeats", F.col("whole") + (middle < F.col("part")).cast("long"))
        .select("doc_id", "sources", "size", "repeats", *carried)
    )


def mix_report(mixed: DataFrame, *keys: str | Column) -> DataFrame:
    """What a mix holds by ``keys``, to review it before it is packed.

    Takes what ``mix`` returns. Returns per key (nulls count as one) the documents and their
    words, the documents left out, the words taken with repeats, and those of them that repeat
    earlier ones. An empty table gives no rows.
    """
    again = F.greatest(F.col("repeats") - 1, F.lit(0))
    return mixed.groupBy(*keys).agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.count_if(F.col("repeats") == 0).alias("documents_left_out"),
        F.sum(F.col("size") * F.col("repeats")).alias("words_taken"),
        F.sum(F.col("size") * again).alias("words_repeated"),
    )


def capped_shares(
    sizes: dict[Source, int], weights: dict[Source, float], total: float, most: float
) -> dict[Source, float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, others take the excess."""
    targets: dict[Source, float] = {}
    left = set(sizes)
    while left:
        rest = total - sum(targets.values())
        weight = sum(weights[s] for s in left)
        full = {s for s in left if rest * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: rest * weights[s] / weight for s in left}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= full
    return targets


def route(sizes: dict[Pattern, int], quotas: dict[Source, int], passes: int) -> dict[Pattern, int]:
    """Words to take from each membership pattern so that the quotas are met at least cost.

    Each pass over a pattern supplies its size and costs more than the pass before, so
    repetition spreads before it deepens. Each step sends words along the cheapest open path:
    into the pattern with the fewest passes used, and from there to a source that lacks words,
    if need be by way of patterns that then serve another of their sources.
    """
    taken = dict.fromkeys(sizes, 0)
    for patterns in linked_patterns(sizes):
        members: dict[Source, list[Pattern]] = defaultdict(list)
        for pattern in patterns:
            for source in pattern:
                members[source].append(pattern)
        missing = {s: quotas.get(s, 0) for s in members}
        flow: dict[Pattern, dict[Source, int]] = {p: defaultdict(int) for p in patterns}
        while found := cheapest_path(members, missing, flow, taken, sizes, passes):
            used, entry, path = found
            amount = (used + 1) * sizes[entry] - taken[entry]
            amount = min(amount, missing[path[-1][1]])
            for (_, source), (pattern, _) in zip(path, path[1:], strict=False):
                amount = min(amount, flow[pattern][source])
            for (_, source), (pattern, _) in zip(path, path[1:], strict=False):
                flow[pattern][source] -= amount
            for pattern, source in path:
                flow[pattern][source] += amount
            missing[path[-1][1]] -= amount
            taken[entry] += amount
    return taken


def cheapest_path(members, missing, flow, taken, sizes, passes):
    """(passes used, entry pattern, [(pattern, source it serves), ...]), the lacking source last."""
    came: dict[Source, tuple | None] = {s: None for s, words in missing.items() if words > 0}
    queue, seen, best = deque(came), set(), None
    while queue:
        source = queue.popleft()
        for pattern in members[source]:
            if pattern in seen or not sizes[pattern]:
                continue
            seen.add(pattern)
            used = taken[pattern] // sizes[pattern]
            if used < passes and (best is None or used < best[0]):
                best = used, pattern, source
            for other, words in flow[pattern].items():
                if words > 0 and other not in came:
                    came[other] = pattern, source
                    queue.append(other)
    if best is None:
        return None
    used, entry, source = best
    path = [(entry, source)]
    while step := came[path[-1][1]]:
        path.append(step)
    return used, entry, path


def linked_patterns(sizes: dict[Pattern, int]) -> list[list[Pattern]]:
    """Patterns that share sources, directly or through others; each such set is solved alone."""
    by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            by_source[source].append(pattern)
    groups, seen = [], set()
    for start in sizes:
        group, queue = [], [start]
        while queue:
            pattern = queue.pop()
            if pattern not in seen:
                seen.add(pattern)
                group.append(pattern)
                queue += [p for source in pattern for p in by_source.pop(source, [])]
        if group:
            groups.append(group)
    return groups
