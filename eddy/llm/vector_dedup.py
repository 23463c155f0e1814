"""Near-duplicate vectors by searching a robust-pruned flat graph.

Vectors of one label are spread over shards around cluster centres. A vector
is searched in the shard of its nearest centre and stands in every shard to
which a near neighbour may belong, so shards overlap. How far is measured on the
links that some vectors have in their whole label. On each shard a graph is
built whose edges lead to close neighbours in different directions; a vector's
edges from all its shards are joined. A search runs greedily from the medoid
towards the query and then spreads to everything within range. Its recall is
audited against an exhaustive search of some queries, and links are verified
in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components, first_members
from eddy.llm.scratch import Scratch

#: Vectors that a shard is meant to hold, and that a task searches at once.
SHARD_ROWS, BLOCK_ROWS = 1_000, 3_000
#: Vectors from which cluster centres are found at most; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Edges of a vector, candidates among which they are chosen, and how much closer a detour must be to spare an edge.
EDGES, CANDIDATES, DETOUR = 16, 48, 1.2
#: Edges back to each vector from those close to it.
BACK_EDGES = 3
#: Vectors that a greedy search keeps in view at first.
VIEW = 24
#: Queries of a task whose recall is audited, and the least recall there.
AUDITED, LEAST_RECALL = 64, 0.99
#: Vectors of a label whose links to all others are looked at to tell how far its shards must overlap.
OVERLAP_ROWS = 1_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(vectors: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``number`` clusters of unit vectors."""
    number = max(1, min(number, len(vectors)))
    rng = np.random.default_rng(0)
    out = vectors[rng.choice(len(vectors), number, replace=False)]
    for _ in range(rounds):
        own = np.argmax(vectors @ out.T, axis=1)
        total = np.zeros_like(out)
        np.add.at(total, own, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        out = np.where(size > 1e-9, total / np.maximum(size, 1e-9), out)
    return out


def borders(vectors: np.ndarray, middles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The own shard of each vector, and how far it is from the border of each shard."""
    score = vectors @ middles.T
    own = score.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * middles @ middles.T, 1e-12))[own]
    return own, (score[np.arange(len(own)), own][:, None] - score) / apart


def shards_of(vectors: np.ndarray, middles: np.ndarray, reach: float, margin: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and shard of each membership, and whether the shard is the row's own.

    Beside its own shard a vector stands in those whose border is near: within
    four standard deviations of how far a neighbour at distance ``reach``
    differs in one direction if it differs in all alike, or within ``margin``.
    """
    own, border = borders(vectors, middles)
    near = border <= max(4 * reach / np.sqrt(vectors.shape[1]), margin)
    near[np.arange(len(own)), own] = True
    row, shard = np.nonzero(near)
    return row, shard, shard == own[row]


def margin_for(queries: np.ndarray, vectors: np.ndarray, middles: np.ndarray, least: float) -> float:
    """How far from a border vectors must stand beyond it for all links of the queries to be found."""
    home, (_, border) = borders(queries, middles)[0], borders(vectors, middles)
    margin = 0.0
    for begin in range(0, len(queries), SHARD_ROWS):
        query, at = np.nonzero(queries[begin : begin + SHARD_ROWS] @ vectors.T >= least)
        margin = max(margin, border[at, home[begin + query]].max(initial=0.0))
    return float(margin) + 1e-6


def pruned_graph(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The neighbours of each vector; -1 fills the rest.

    Candidates are the closest vectors and some random ones. From near to far,
    a candidate is kept unless one kept before is closer to it by the detour factor.
    Some of those closest to a vector get an edge back to it, so that a search
    can reach it from where it is close to; drawing them keeps centres of dense
    groups from getting all of these edges.
    """
    n, rng = len(vectors), np.random.default_rng(seed)
    if n < 2:
        return np.full((n, EDGES), -1)
    far = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0)).astype(np.float32)
    np.fill_diagonal(far, 9)
    near = np.argpartition(far, min(CANDIDATES // 2, n - 1) - 1, axis=1)[:, : CANDIDATES // 2]
    found = np.concatenate([near, rng.integers(0, n, (n, CANDIDATES // 2))], axis=1)
    rows = np.arange(n)[:, None]
    found = np.take_along_axis(found, np.argsort(far[rows, found], axis=1), axis=1)
    length = far[rows, found]
    spared, edges, used = length >= 9, np.full((n, EDGES), -1), np.zeros(n, int)
    for k in range(found.shape[1]):
        now = np.flatnonzero(~spared[:, k] & (used < EDGES))
        edges[now, used[now]] = found[now, k]
        used[now] += 1
        spared[now] |= DETOUR * far[found[now, k][:, None], found[now]] <= length[now]
        spared[now] |= found[now] == found[now, k][:, None]
    close = np.sort(far[rows, near], axis=1)
    among = np.maximum((close <= 1.5 * close[:, :1]).sum(axis=1), 1)
    ranked = np.take_along_axis(near, np.argsort(far[rows, near], axis=1), axis=1)
    source = np.concatenate([ranked[rows[:, 0], rng.integers(0, among)] for _ in range(BACK_EDGES)])
    order = np.argsort(source, kind="stable")
    source, target = source[order], np.tile(rows[:, 0], BACK_EDGES)[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    back = np.full((n, place.max() + 1), -1)
    back[source, place] = target
    return np.concatenate([edges, back], axis=1)


def range_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, least: float, view: int = VIEW) -> np.ndarray:
    """Which vectors a search from the medoid finds with a cosine of at least ``least``, by query."""
    n, rows = len(queries), np.arange(len(queries))
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    seen, within = np.zeros((n, len(vectors)), bool), np.zeros((n, len(vectors)), bool)

    def look(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of vectors not seen before; each pair once."""
        pair = np.unique(row * len(vectors) + at)
        row, at = pair // len(vectors), pair % len(vectors)
        new = ~seen[row, at]
        row, at = row[new], at[new]
        score = np.einsum("ij,ij->i", queries[row], vectors[at])
        seen[row, at] = True
        within[row, at] = score >= least
        return row, at, score

    pool, score = np.full((n, view), -1), np.full((n, view), -9.0, np.float32)
    opened = np.ones((n, view), bool)
    _, _, first = look(rows, np.full(n, medoid))
    pool[:, 0], score[:, 0], opened[:, 0] = medoid, first, False
    while True:
        best = np.where(opened, -9, score).argmax(axis=1)
        going = np.flatnonzero(~opened[rows, best])
        if not len(going):
            break
        opened[going, best[going]] = True
        ahead = edges[pool[going, best[going]]]
        row, at, value = look(np.repeat(going, edges.shape[1])[ahead.ravel() >= 0], ahead.ravel()[ahead.ravel() >= 0])
        place = np.arange(len(row)) - np.searchsorted(row, row)
        more, points = np.full((n, edges.shape[1]), -9.0, np.float32), np.full((n, edges.shape[1]), -1)
        more[row, place], points[row, place] = value, at
        score, pool = np.concatenate([score, more], axis=1), np.concatenate([pool, points], axis=1)
        opened = np.concatenate([opened, points < 0], axis=1)
        top = np.argpartition(-score, view - 1, axis=1)[:, :view]
        score, pool, opened = (np.take_along_axis(x, top, axis=1) for x in (score, pool, opened))
    row, at = np.nonzero(within)
    while len(row):
        ahead = edges[at]
        row, ahead = np.repeat(row, edges.shape[1])[ahead.ravel() >= 0], ahead.ravel()[ahead.ravel() >= 0]
        row, at, value = look(row, ahead)
        row, at = row[value >= least], at[value >= least]
    return within


def audited_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, least: float) -> np.ndarray:
    """A search whose view is widened until it finds enough of what an exhaustive search of some queries finds."""
    some = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth, view = queries[some] @ vectors.T >= least, min(VIEW, len(vectors))
    while True:
        found = range_search(queries, vectors, edges, least, view)
        if (found[some] & truth).sum() >= LEAST_RECALL * truth.sum() or view >= len(vectors):
            return found
        view = min(2 * view, len(vectors))


def _matrix(column: pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1).astype(dtype)


@dataclass(frozen=True)
class _Search:
    """Finds and verifies the links of the queries in one task."""

    least: float

    def __call__(self, rows: pa.Table) -> pa.Table:
        exact, key, own = _matrix(rows["vector"], np.float64), rows["key"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False)
        base = rows["stands"].to_numpy(zero_copy_only=False)
        exact = unit(exact)
        vectors = exact.astype(np.float32)
        stands, asks = np.flatnonzero(base), np.flatnonzero(own)
        if not len(stands) or not len(asks):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        place = {k: i for i, k in enumerate(key[stands].tolist())}
        lists = rows["edges"].to_pylist()
        edges = [[place[k] for k in lists[i] or [] if k in place] for i in stands]
        wide = np.full((len(stands), max(1, *map(len, edges))), -1)
        for i, e in enumerate(edges):
            wide[i, : len(e)] = e
        found = audited_search(vectors[asks], vectors[stands], wide, self.least - 1e-4)
        row, at = np.nonzero(found)
        other = key[asks[row]] != key[stands[at]]
        row, at = row[other], at[other]
        true = np.concatenate(
            [np.einsum("ij,ij->i", exact[asks[row[i : i + 50_000]]], exact[stands[at[i : i + 50_000]]]) for i in range(0, len(row), 50_000)] or [np.zeros(0)]
        )
        row, at = row[true >= self.least], at[true >= self.least]
        copies = rows["copies"].to_numpy()
        n = np.bincount(row, copies[stands[at]], len(asks)).astype(np.int64)
        # The links of a component are told by ties to its first member.
        linked = np.zeros((len(rows), len(rows)), bool)
        linked[asks[row], stands[at]] = linked[stands[at], asks[row]] = True
        root = first_members(linked)
        asked = np.full(len(rows), 0, np.int64)
        asked[asks] = n
        return pa.table({"a": key, "b": key[root], "n": asked})


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors with the same label are linked when their cosine is at least
    ``least``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` tells
    whether it is the row's own. Equal vectors are searched once and count as
    often as they occur. Rows whose id, label or vector is null, and vectors
    that are zero or hold null or non-finite components, are linked with
    nothing; with a null id they have no ``component_id`` and are kept. Vectors
    of different lengths are not linked. An empty table gives an empty table.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(usable & F.col(id_column).isNotNull() & F.col(label_column).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_column).alias("vec_id"),
        F.when(usable, F.concat_ws(":", F.col(label_column).cast("string"), F.size(vector))).alias("label"),
        F.when(usable, vector).alias("vector"),
    ).withColumn("key", F.when(F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    nodes = rows.filter("key is not null").groupBy("key", "label").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("id")
    )
    nodes = scratch.save(nodes)

    sizes = {r["label"]: r["count"] for r in nodes.groupBy("label").count().orderBy(F.desc("count")).limit(SAMPLE_ROWS).collect()}
    total = nodes.count()
    drawn = nodes.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < F.lit((1 << 20) * SAMPLE_ROWS / max(total, 1))).select("label", "vector").limit(2 * SAMPLE_ROWS).toPandas()
    middles = {k: centres(unit(np.stack(own["vector"])), -(-sizes.get(k, 1) // SHARD_ROWS)) for k, own in drawn.groupby("label")}
    reach = float(np.sqrt(2 - 2 * least))
    sent = vectors.sparkSession.sparkContext.broadcast(middles)  # at most 2 * SAMPLE_ROWS vectors

    # Links from some vectors to all of their label tell how far shards must overlap.
    asked = {k: unit(np.stack(own["vector"].iloc[:OVERLAP_ROWS])) for k, own in drawn.groupby("label") if len(middles[k]) > 1}
    margins = {}
    if asked:
        queries = vectors.sparkSession.sparkContext.broadcast(asked)

        def measure(batches):
            for batch in batches:
                labels = np.array(batch.column("label").to_pylist(), object)
                found = list(dict.fromkeys(labels))
                own = [unit(np.array(batch.column("vector").take(pa.array(np.flatnonzero(labels == k))).to_pylist(), np.float64)) for k in found]
                margin = [margin_for(queries.value[k], v, sent.value[k], least - 1e-9) for k, v in zip(found, own, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(margin, pa.float64())], ["label", "margin"])

        large = nodes.select("label", "vector").filter(F.col("label").isin(list(asked)))
        margins = {r["label"]: r["margin"] for r in large.mapInArrow(measure, "label string, margin double").groupBy("label").agg(F.max("margin").alias("margin")).collect()}

    def spread(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            labels = np.array(table["label"].to_pylist(), object)
            for label in dict.fromkeys(labels):
                own = np.flatnonzero(labels == label)
                part = table.take(pa.array(own))
                data = np.array(part["vector"].to_pylist(), np.float64)
                at = sent.value.get(label)
                row, shard, home = shards_of(unit(data), at, reach, margins.get(label, 0.0)) if at is not None else (np.arange(len(own)), np.zeros(len(own), int), np.ones(len(own), bool))
                binary = pa.array([x.tobytes() for x in data], pa.binary()).take(pa.array(row))
                columns = [part[c].combine_chunks().take(pa.array(row)) for c in ("key", "label", "copies")]
                columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
                yield pa.RecordBatch.from_arrays([*columns, binary, pa.array(shard.astype(np.int32)), pa.array(home)], ["key", "label", "copies", "vector", "shard", "home"])

    members = nodes.select("key", "label", "copies", "vector").mapInArrow(spread, "key long, label string, copies long, vector binary, shard int, home boolean")
    members = scratch.save(members)
    parts = members.groupBy("label", "shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = members.join(parts, ["label", "shard"]).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))

    def build(rows: pa.Table) -> pa.Table:
        key = rows["key"].to_numpy()
        edges = pruned_graph(unit(_matrix(rows["vector"])))
        return pa.table({"key": key, "edges": pa.array([key[e[e >= 0]].tolist() for e in edges], pa.list_(pa.int64()))})

    graph = members.groupBy("label", "shard", "block").applyInArrow(build, "key long, edges array<long>")
    graph = graph.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))

    # Where a shard is too large for a task, every block of queries meets every block of vectors.
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    whole = members.join(graph, "key")
    stands = whole.withColumn("asker", F.explode(blocks)).withColumn("stands", F.lit(True)).withColumn("asks", F.col("home") & (F.col("asker") == F.col("block")))
    asks = whole.filter("home and blocks > 1").withColumn("asker", F.col("block")).withColumn("to", F.explode(blocks)).filter("to != block")
    asks = asks.withColumn("block", F.col("to")).drop("to").withColumn("stands", F.lit(False)).withColumn("asks", F.lit(True))
    columns = ["label", "shard", "block", "asker", "key", "copies", "vector", "edges", "stands", "asks"]
    search = _Search(least)
    found = stands.select(columns).union(asks.select(columns)).groupBy("label", "shard", "block", "asker")
    found = scratch.save(found.applyInArrow(lambda rows: search(rows), "a long, b long, n long"))

    tied = connected_components(found.select("a", "b"), scratch).select(F.col("node").alias("key"), "root")
    counted = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    named = nodes.select("key", "id", "copies").join(tied, "key").join(counted, "key")
    least_id = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least_id, "root").select("key", "component_id", (F.col("n") + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
