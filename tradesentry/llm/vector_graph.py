"""Near-duplicate vectors by range search in a flat graph with robustly pruned edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry.llm.helpers import (
    connected_components,
    importable_on_workers,
    pairwise_groups,
    written,
)

#: Centers are fitted on at most so many vectors; every vector is indexed.
SAMPLE = 20_000
CENTERS = 4096
PER_CENTER = 5_000
#: Each vector joins the shards of so many nearest centers.
OVERLAP = 2
#: Vectors that one task builds a graph of; larger shards are split.
SHARD = 4_000
DEGREE = 24
CANDIDATES = 64
ALPHA = 1.2
BEAM = 12


def vector_groups(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Reads (vec_id, embedding, label). Returns (vec_id, n_links, component_id), one row per
    input row: how many other vectors it is linked to directly, and the smallest vec_id that
    links reach, its own included. A vector links with nothing if its label is null, or if it
    is null, zero, or holds a null or non-finite component; vectors of different length do
    not link.

    Equal vectors count as one node with copies. Nodes are dealt to overlapping shards around
    fitted centers; each shard builds a pruned graph, and a node's edges from all its shards
    are united. A search for every node starts at its shard's medoid, moves to the nearest nodes
    and then widens as long as nodes are within the threshold; each hit is verified in double precision. ``exact_link_counts`` measures what the search
    misses.
    """
    importable_on_workers(embeddings.sparkSession)
    rows = written(usable(embeddings), "vectors")
    nodes = written(
        rows.where("space is not null")
        .groupBy("space", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vector-nodes",
    )
    dealt = written(shards(nodes), "vector-shards")
    group = ["shard", "low", "high"]
    edges = dealt.groupBy(*group).applyInArrow(build_graph, "node long, near array<long>")
    union = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(table: pa.Table) -> pa.Table:
        return search_range(table, threshold)

    found = written(
        dealt.join(union, "node")
        .groupBy(*group)
        .applyInArrow(search, "node long, links long, hub long"),
        "vector-links",
    )
    labels = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        nodes.join(links, "node", "left")
        .join(labels, "node", "left")
        .select(
            "space",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.join(named, ["space", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, space, vector): the vector as bytes of doubles; both null if it cannot link.

    A space is a label and a vector length: only vectors of one space are compared.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces, vectors = [], []
            for values, label in zip(batch.column(1), batch.column(2), strict=True):
                vector = np.array(values.as_py() or [], np.float64) + 0.0
                good = label.is_valid and np.isfinite(vector).all() and vector.any()
                if good:
                    # A power of two changes no digit, but keeps squares from vanishing or overflowing.
                    vector = np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])
                spaces.append(f"{label.as_py()}/{len(vector)}" if good else None)
                vectors.append(vector.tobytes() if good else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(spaces, pa.string()), pa.array(vectors, pa.binary())],
                names=["vec_id", "space", "vector"],
            )

    return embeddings.select(F.col("vec_id").cast("long"), "embedding", "label").mapInArrow(
        convert, "vec_id long, space string, vector binary"
    )


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one space as rows of length one."""
    rows = np.array([np.frombuffer(v.as_buffer()) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def shards(nodes: DataFrame) -> DataFrame:
    """Deal every node to the shards of its nearest centers, split where they are too large."""
    count = nodes.count()
    sample = nodes.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()
    wanted = min(CENTERS, -(-count // PER_CENTER))
    by_length: dict[int, list] = {}
    for vector in sample["vector"]:
        by_length.setdefault(len(vector.as_buffer()) // 8, []).append(vector)
    centers = {size: fit_centers(matrix(v), wanted) for size, v in by_length.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = []
            for vector in batch.column(1):
                values = np.frombuffer(vector.as_buffer())
                near = centers.get(len(values), values[None]) @ values
                nearest.append(np.sort(np.argsort(-near, kind="stable")[:OVERLAP]).tolist())
            yield batch.append_column("centers", pa.array(nearest, pa.list_(pa.int32())))

    assigned = nodes.mapInArrow(
        assign, "space string, vector binary, node long, copies long, centers array<int>"
    ).withColumn("center", F.explode("centers"))
    return pairwise_groups(
        assigned.withColumn("shard", F.concat_ws("/", "space", "center")), "shard", "node", SHARD
    )


def fit_centers(points: np.ndarray, wanted: int) -> np.ndarray:
    centers = points[:wanted]
    for _ in range(5):
        nearest = (points @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 0, sums / np.maximum(size, 1e-12), centers)
    return centers


def build_graph(table: pa.Table) -> pa.Table:
    """Edges of one shard: of each node's nearest ones, those that no kept edge leads closer to.

    A group of near copies can hold all the nearest ones of its nodes. So that edges also lead
    out of it, each node gets one to a random node of those up to twice as far by rank, one of
    those up to four times, and so on.
    """
    points, nodes = matrix(table["vector"]), table["node"].to_numpy()
    last, random = len(points) - 1, np.random.default_rng(len(points))
    ranks = [min(CANDIDATES, last)]
    while ranks[-1] < last:
        ranks.append(min(2 * ranks[-1], last))
    near = []
    for start in range(0, len(points), 512):
        likeness = points[start : start + 512] @ points.T
        likeness[np.arange(len(likeness)), np.arange(start, start + len(likeness))] = -2
        ranked = np.argpartition(-likeness, ranks, axis=1)
        top = ranked[:, : ranks[0]]
        order = np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1)
        far = [random.integers(a, b, (len(ranked), 1)) for a, b in zip(ranks, ranks[1:], strict=False)]
        far = np.take_along_axis(ranked, np.hstack([ranked[:, :0], *far]), axis=1)
        near += [
            robust_prune(points, i, c) + f
            for i, (c, f) in enumerate(
                zip(np.take_along_axis(top, order, axis=1), far.tolist(), strict=True), start
            )
        ]
    back = [list(kept) for kept in near]
    for i, kept in enumerate(near):
        for j in kept:
            back[j].append(i)
    return pa.table({"node": nodes, "near": pa.array([nodes[b].tolist() for b in back], pa.list_(pa.int64()))})


def robust_prune(points: np.ndarray, node: int, candidates: np.ndarray) -> list[int]:
    """Keep the nearest candidate, drop those ALPHA times closer to it than to the node, repeat."""
    kept: list[int] = []
    own = 1 - points[candidates] @ points[node]
    while len(candidates) and len(kept) < DEGREE:
        best = candidates[0]
        kept.append(int(best))
        far = ALPHA * (1 - points[candidates] @ points[best]) > own
        far[0] = False
        candidates, own = candidates[far], own[far]
    return kept


def search_range(table: pa.Table, threshold: float) -> pa.Table:
    """For every node of a shard: copies linked to it in pairs this shard accounts for, and a hub.

    Nodes with a common hub are linked, directly or through others. A pair that shares several
    shards is counted in the first; of a split shard, in the group of its two parts.
    """
    points, nodes = matrix(table["vector"]), table["node"].to_numpy()
    copies, home = table["copies"].to_numpy(), table["home"].to_numpy()
    centers = np.array(table["centers"].to_pylist())
    center, alone = table["center"][0].as_py(), table["low"][0] == table["high"][0]
    place = {node: i for i, node in enumerate(nodes.tolist())}
    edges = [
        np.array([place[n] for n in near if n in place], np.int64)
        for near in table["near"].to_pylist()
    ]
    labels, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    medoid = int((points @ points.mean(axis=0)).argmax())
    for i, query in enumerate(points):
        hits = expand(points, edges, medoid, query, threshold)
        hits = hits[hits != i]
        if not len(hits):
            continue
        shared = (centers[hits][:, :, None] == centers[i]).any(axis=2)
        first = np.where(shared, centers[hits], CENTERS).min(axis=1) == center
        apart = home[hits] != home[i]
        links[i] = copies[hits[first & (apart | alone)]].sum()
        joined = np.unique(labels[hits])
        if len(joined) > 1 or joined[0] != labels[i]:
            labels[np.isin(labels, joined)] = labels[i]
    return pa.table({"node": nodes, "links": links, "hub": nodes[labels]})


def expand(
    points: np.ndarray, edges: list[np.ndarray], start: int, query: np.ndarray, threshold: float
) -> np.ndarray:
    """Nodes within the threshold of the query: from ``start`` to the nearest, then through all in range."""
    seen = np.zeros(len(points), bool)
    seen[start] = True
    known, likeness = np.array([start]), points[[start]] @ query
    open_nodes = known
    while len(open_nodes):
        reached = np.zeros(len(points), bool)
        reached[np.concatenate([edges[j] for j in open_nodes.tolist()])] = True
        new = np.flatnonzero(reached & ~seen)
        seen[new] = True
        known = np.concatenate([known, new])
        likeness = np.concatenate([likeness, points[new] @ query])
        if len(likeness) <= BEAM:
            open_nodes = new
            continue
        bar = min(threshold, np.partition(likeness, -BEAM)[-BEAM])
        open_nodes = new[likeness[len(known) - len(new) :] >= bar]
    return known[likeness >= threshold]


def exact_link_counts(embeddings: DataFrame, threshold: float = 0.98, every: int = 50) -> DataFrame:
    """(vec_id, exact_links) for vectors whose id ``every`` divides, compared with all rows.

    The audit of the index: queries and rows meet in blocks, and only counts leave them.
    """
    importable_on_workers(embeddings.sparkSession)
    rows = usable(embeddings).where("space is not null")
    sizes = rows.groupBy("space").agg(
        F.ceil(F.count("*") / 20_000).cast("int").alias("parts"),
        F.ceil(F.count("*") / every / 2_000).cast("int").alias("sets"),
    )
    placed = written(rows.join(sizes, "space"), "audit-vectors")

    def spread(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    queries = placed.where(F.col("vec_id") % every == 0)
    queries = queries.withColumn("set", own("sets")).withColumn("part", spread("parts"))
    others = placed.withColumn("part", own("parts")).withColumn("set", spread("sets"))

    def count(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not queries.num_rows or not others.num_rows:
            return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        near = matrix(queries["vector"]) @ matrix(others["vector"]).T >= threshold
        near &= queries["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()
        return pa.table({"vec_id": queries["vec_id"], "n": near.sum(axis=1)})

    key = ["space", "set", "part"]
    return (
        queries.groupBy(*key)
        .cogroup(others.groupBy(*key))
        .applyInArrow(count, "vec_id long, n long")
        .groupBy("vec_id")
        .agg(F.sum("n").alias("exact_links"))
    )
