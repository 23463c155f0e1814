"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets are one
from the start. Each set has a signature of minwise tokens. In a tree, a node
picks some tokens at random and sends its documents on by their values, so
that documents whose similarity reaches the threshold tend to stay together
and others part. The leaves are compared exhaustively; as a pair can part by
chance, independent trees are grown until the wanted share of pairs has met.
Where a document goes depends on its own tokens only, so it finds its leaves in
all trees at once, and documents come together once.

What is similar by its signature falls into one cluster. The full sets of a
cluster then come together once, and only links confirmed on them count.
Clusters larger than a task should hold are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components, first_members
from eddy.llm.filters import fixed_filter, may_hold
from eddy.llm.scratch import Scratch
from eddy.llm.texts import distinct, map_texts, scramble, shingles, words

#: Minwise tokens in a signature.
TOKENS = 128
#: Documents of a leaf that are compared at once; larger leaves are compared in blocks, then between blocks.
NODE_ROWS = 128
#: Documents on either side when blocks of a large leaf are compared with each other.
SIDE_ROWS = 2048
#: Branchings from the root of a tree to its leaves.
DEPTH = 3
#: Documents whose full sets a task compares with each other.
BLOCK_ROWS = 1024
#: Members of a block that the other blocks meet first, to tie most of what belongs together early.
STAND_INS = 32

_DRAWS = np.random.default_rng(20).integers(1, 1 << 32, (2, TOKENS), dtype=np.uint32) | np.array([[0], [1]], np.uint32)


def sketch(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size of each set, a hash of all of it (zero for an empty one), and the signatures of the sets that are not empty."""
    found, of = distinct(*shingles(*words(texts), width))
    size = np.bincount(of, minlength=len(texts))
    some = np.flatnonzero(size)
    start = np.concatenate([[0], np.cumsum(size[some])])[:-1]
    key, tokens = np.zeros(len(texts), np.uint64), np.zeros((TOKENS, len(some)), np.uint32)
    if len(some):
        key[some] = scramble(np.add.reduceat(scramble(found ^ np.uint64(0x5E7)), start))
        short = (found >> np.uint64(32)).astype(np.uint32)
        for i in range(TOKENS):
            tokens[i] = np.minimum.reduceat((short ^ _DRAWS[0, i]) * _DRAWS[1, i], start)
    return size, key, np.ascontiguousarray(tokens.T)


def trees_for(recall: float, depth: int = DEPTH) -> int:
    """Trees after which a pair at the threshold has met in a leaf with this probability."""
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def leaves(tokens: np.ndarray, chance: float, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that documents with these signatures reach in all trees, and the row of each document.

    A node picks each token with the same chance and sends a document on once
    for every token picked. A root picks one at least.
    """
    limit, place = np.uint64(chance * 2.0**64), np.arange(1, TOKENS + 1, dtype=np.uint64)
    found = []
    for tree in range(1, trees + 1):
        coins = scramble(scramble(np.array([tree], np.uint64)) + place)
        picked = np.flatnonzero(coins <= max(coins.min(), limit))
        path = scramble(coins[picked] ^ tokens[:, picked].astype(np.uint64)).ravel()
        row = np.repeat(np.arange(len(tokens)), len(picked))
        for _ in range(DEPTH - 1):
            coins = scramble(path[:, None] + place)
            at, token = np.nonzero(coins < limit)
            row = row[at]
            path = scramble(coins[at, token] ^ tokens[row, token].astype(np.uint64))
        found.append((path, row))
    path, row = (np.concatenate(x) for x in zip(*found, strict=True))
    return path, row


def _described(width: int, threshold: int, recall: float):
    """Size and hash of each set, its leaves in all trees, and four bits of each token, two to a byte; none for an empty set."""
    trees = trees_for(recall)

    def run(texts: pa.Array) -> list[pa.Array]:
        size, key, tokens = sketch(width, texts)
        path, row = leaves(tokens, 100 / threshold / TOKENS, trees)
        order = np.argsort(row, kind="stable")
        ends = np.zeros(len(texts) + 1, np.int32)
        ends[1:][size > 0] = np.bincount(row, minlength=len(tokens))
        paths = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(path[order].view(np.int64)))
        low = (tokens & 15).astype(np.uint8)
        signs = iter(low[:, ::2] << 4 | low[:, 1::2])
        signs = pa.array([next(signs).tobytes() if n else None for n in size], pa.binary())
        return [pa.array(size.astype(np.int64)), pa.array(key.view(np.int64)), paths, signs]

    return run


def _compare(similar: int):
    """Ties together the documents of a node of which ``similar`` or more tokens agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            at = lists.offsets.to_numpy()
            keys = lists.values.field("key").to_numpy()
            signs = np.frombuffer(b"".join(lists.values.field("signs").to_pylist()), np.uint8).reshape(-1, TOKENS // 2)
            signs = np.concatenate([signs >> 4, signs & 15], axis=1)
            a, b = [], []
            pairs = at[:-1][np.diff(at) == 2]
            near = pairs[(signs[pairs] == signs[pairs + 1]).sum(axis=1) >= similar]
            a.append(keys[near])
            b.append(keys[near + 1])
            for begin, end in zip(at[:-1], at[1:], strict=True):
                if end - begin > 2:
                    own = signs[begin:end]
                    agree = np.stack([(own == row).sum(axis=1) for row in own])
                    root = first_members(agree >= similar)
                    tied = np.flatnonzero(root != np.arange(len(root)))
                    a.append(keys[begin + tied])
                    b.append(keys[begin + root[tied]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def similar_pairs(left: np.ndarray, right: np.ndarray, similar: int) -> np.ndarray:
    """Which signatures of ``left`` and ``right``, four bits of each token, agree in ``similar`` or more tokens."""

    def planes(signs: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(signs, axis=1).reshape(-1, TOKENS, 4)
        words = np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2)).view(np.uint64)
        return np.ascontiguousarray(words.transpose(1, 2, 0))

    left, right = planes(left), planes(right)
    out = np.empty((left.shape[2], right.shape[2]), bool)
    for begin in range(0, len(out), 32):
        now = left[:, :, begin : begin + 32, None]
        differ = np.zeros((now.shape[2], out.shape[1]), np.uint8)
        for word in range(left.shape[1]):
            bits = now[0, word] ^ right[0, word]
            for plane in range(1, 4):
                bits |= now[plane, word] ^ right[plane, word]
            differ += np.bitwise_count(bits)
        out[begin : begin + 32] = differ <= TOKENS - similar
    return out


def _compare_sides(similar: int):
    """Ties together the similar documents of two blocks of a leaf, or of one block with itself."""

    def run(rows: pa.Table) -> pa.Table:
        keys, block = rows["key"].to_numpy(), rows["block"].to_numpy()
        signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint8).reshape(-1, TOKENS // 2)
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        near = similar_pairs(signs[left], signs[right], similar)
        if block.min() == block.max():
            np.fill_diagonal(near, False)
        some, other = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        linked = np.zeros((len(some) + len(other),) * 2, bool)
        linked[: len(some), len(some) :] = near[np.ix_(some, other)]
        keys = keys[np.concatenate([left[some], right[other]])]
        return pa.table({"a": keys, "b": keys[first_members(linked | linked.T)]})

    return run


def _similar_between_blocks(leaves: DataFrame, tied: DataFrame, nodes: DataFrame, similar: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` that connect all similar nodes of the large ``leaves(path, key)`` which ``tied(node, root)`` leaves apart.

    In each leaf, the largest cluster need not be compared with itself. All
    other documents are compared with each other and with that cluster.
    """
    leaves = leaves.join(tied.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    leaves = scratch.save(leaves)
    clusters = leaves.groupBy("path", "root").count().groupBy("path")
    clusters = clusters.agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.max("count").alias("most"), F.sum("count").alias("all"))
    blocks = clusters.filter("most < all").select(
        "path",
        "largest",
        F.ceil((F.col("all") - F.col("most")) / SIDE_ROWS).alias("others"),
        F.ceil(F.col("most") / SIDE_ROWS).alias("inside"),
    )
    draw, other = F.xxhash64("key", "path"), F.col("root") != F.col("largest")
    placed = leaves.join(blocks, "path").select(
        "path",
        "key",
        F.when(other, F.pmod(draw, "others")).otherwise(F.col("others") + F.pmod(draw, "inside")).alias("block"),
        F.when(other, F.col("others") + F.col("inside")).otherwise(F.col("others")).alias("meets"),
    )
    placed = placed.join(nodes.select("key", "signs"), "key").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
    sides = placed.select("path", F.least("block", "to").alias("low"), F.greatest("block", "to").alias("high"), "block", "key", "signs")
    return sides.groupBy("path", "low", "high").applyInArrow(_compare_sides(similar), "a long, b long").distinct()


def similar_by_signature(nodes: DataFrame, threshold: int, scratch: Scratch) -> DataFrame:
    """``(node, root)`` of the clusters that hold together all nodes ``(key, paths, signs)`` which meet in a leaf and have similar signatures."""
    agree = (threshold / 100 * 15 + 1) / 16
    similar = math.floor(agree * TOKENS - 3.5 * math.sqrt(agree * (1 - agree) * TOKENS))
    entries = nodes.select("key", F.explode("paths").alias("path"))
    entries = scratch.save(entries.join(entries.groupBy("path").count().filter("count > 1"), "path"))
    # A large leaf is first compared in blocks, each with the same few of its documents.
    draw = F.pmod(F.xxhash64("key", "path"), F.lit(1 << 30))
    blocks = F.ceil(F.col("count") / NODE_ROWS).cast("int")
    everywhere = (blocks > 1) & (draw < F.lit(STAND_INS * (1 << 30)) / F.col("count"))
    members = entries.select(
        "path",
        "key",
        F.explode(F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(draw, blocks).cast("int")))).alias("block"),
    )
    near = (
        members.join(nodes.select("key", "signs"), "key")
        .groupBy("path", "block")
        .agg(F.collect_list(F.struct("key", "signs")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(_compare(similar), "a long, b long")
        .distinct()
    )
    tied = connected_components(near, scratch)
    large = entries.filter(F.col("count") > NODE_ROWS).select("path", "key")
    if large.isEmpty():
        return tied
    # Then whatever is still apart in it is compared between the blocks.
    tied = scratch.save(tied)
    late = scratch.save(_similar_between_blocks(large, tied, nodes, similar, scratch))
    if late.isEmpty():
        return tied
    return connected_components(tied.select(F.col("node").alias("a"), F.col("root").alias("b")).union(late), scratch)


def exact_links(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """Which of the sets, each without repeats, have an intersection of at least ``threshold`` percent of their union."""
    size = np.array([len(x) for x in sets])
    of, found = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(found, kind="stable")
    of, found = of[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    column, of = (np.cumsum(shared) - 1)[column][shared[column]], of[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        now = slice(*np.searchsorted(column, [begin, begin + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[of[now], column[now] - begin] = 1
        common += holds @ holds.T
    return 100 * common >= threshold * (size[:, None] + size - common)


def _confirm(threshold: int):
    """Ties the documents of a block by exact links, and tells which of them must meet the other blocks."""

    def run(rows: pa.Table) -> pa.Table:
        keys, first = np.unique(rows["key"].to_numpy(), return_index=True)
        sets = rows["shingles"].to_pylist()
        linked = exact_links([np.frombuffer(sets[i], np.uint64) for i in first], threshold)
        root = first_members(linked)
        largest = root == np.bincount(root).argmax()
        central = np.argsort(-linked.sum(axis=0) * largest, kind="stable")[:STAND_INS]
        stands = ~largest
        stands[central] = True
        return pa.table({"a": keys, "b": keys[root], "stands": stands})

    return run


def confirmed_groups(docs: DataFrame, clustered: DataFrame, width: int, threshold: int, scratch: Scratch) -> DataFrame:
    """``(node, root)`` of the components by links on full sets, for ``clustered(key, id, root)``.

    A cluster is compared in blocks. Of each block, the other blocks get the
    documents outside its largest group and the most linked ones inside it. The
    rest of two largest groups is compared only if these are still apart then.
    """
    sized = clustered.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = clustered.join(sized, "root").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    # Only texts that may be in a cluster are shuffled to meet it.
    wanted = may_hold(fixed_filter(clustered.select(F.xxhash64("id").alias("hash"))), F.xxhash64("doc_id"))
    texts = docs.filter(wanted).select(F.col("doc_id").alias("id"), "text").join(placed, "id")

    def full_set(texts: pa.Array) -> list[pa.Array]:
        _, key, _ = sketch(width, texts)
        found, of = distinct(*shingles(*words(texts), width))
        ends = np.searchsorted(of, np.arange(len(texts) + 1))
        return [pa.array(key.view(np.int64)), pa.array([found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]

    keep = {c: F.col(c) for c in ("key", "root", "block", "blocks")}
    sets = map_texts(texts, keep, F.col("text"), "own long, shingles binary", full_set).filter("own = key").drop("own")
    sets = scratch.save(sets)
    inside = scratch.save(sets.groupBy("root", "block").applyInArrow(_confirm(threshold), "a long, b long, stands boolean"))

    many = sets.filter("blocks > 1")
    guests = many.join(inside.filter("stands").select(F.col("a").alias("key")).distinct(), "key")
    groups = guests.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("groups"))
    guests = guests.join(groups, "root").withColumn("group", F.pmod(F.xxhash64("key", F.lit(1)), F.col("groups")).cast("int"))
    guests = guests.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("to != block")
    hosts = many.join(groups, "root").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    meeting = guests.select("root", F.col("to").alias("block"), "group", "key", "shingles").union(
        hosts.select("root", "block", "group", "key", "shingles")
    )
    across = meeting.groupBy("root", "block", "group").applyInArrow(_confirm(threshold), "a long, b long, stands boolean")
    tied = scratch.save(connected_components(inside.select("a", "b").union(across.select("a", "b")), scratch))

    rest = many.join(inside.filter("not stands").select(F.col("a").alias("key")), "key").select("root", "block", "key", "shingles")
    held = rest.select("root", "block", "key").join(tied.select(F.col("node").alias("key"), F.col("root").alias("tie")), "key")
    held = scratch.save(held.groupBy("root", "block").agg(F.min("tie").alias("tie")))
    split = held.groupBy("root").agg(F.min("tie").alias("low"), F.max("tie").alias("high")).filter("low < high").select("root")
    if split.isEmpty():
        return tied
    held = held.join(split, "root")
    other = held.select("root", F.col("block").alias("other"), F.col("tie").alias("other_tie"))
    pairs = held.join(other, "root").filter("block < other and tie != other_tie").select("root", "block", "other")
    sides = pairs.withColumn("pair", F.struct("block", "other")).select("root", "pair", F.explode(F.array("block", "other")).alias("block"))
    apart = rest.join(sides, ["root", "block"]).select("root", "pair.block", "pair.other", "key", "shingles")
    late = apart.groupBy("root", "block", "other").applyInArrow(_confirm(threshold), "a long, b long, stands boolean")
    return connected_components(tied.select(F.col("node").alias("a"), F.col("root").alias("b")).union(late.select("a", "b")), scratch)


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: int = 80,
    recall: float = 0.99,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, group, component_id, kept)`` for each row of ``docs``.

    Words are lower-cased in A-Z; a set holds the distinct runs of ``width``
    words, or all words as one where there are fewer. Documents are linked when
    the intersection of their sets is at least ``threshold`` percent of the
    union. ``component_id`` is the smallest id reachable by links, and ``kept``
    tells whether that is the row's own. ``group`` is the same for all rows of
    a component and for no others.

    ``recall`` is the least share of linked pairs that meet in the trees;
    groups of more than two are tied by many pairs. Texts that are null or
    without words are linked with nothing and have no ``group``. Rows with a
    null id are linked with nothing, have no ``component_id`` and are kept.
    Repeated rows are equal documents. Other columns are not read. An empty
    table gives an empty table.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    added = "n_shingles long, key long, paths array<long>, signs binary"
    keep = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    sketches = scratch.save(map_texts(docs, keep, F.col("text"), added, _described(width, threshold, recall)))
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    nodes = usable.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("paths").alias("paths"), F.first("signs").alias("signs"))
    nodes = scratch.save(nodes)

    clusters = similar_by_signature(nodes, threshold, scratch).select(F.col("node").alias("key"), "root")
    tied = confirmed_groups(docs, scratch.save(clusters.join(nodes.select("key", "id"), "key")), width, threshold, scratch)
    tied = tied.select(F.col("node").alias("key"), "root")

    named = nodes.select("key", "id").join(tied, "key", "left").withColumn("group", F.coalesce("root", "key"))
    least = named.groupBy("group").agg(F.min("id").alias("component_id"))
    named = scratch.save(named.join(least, "group").select("key", "group", "component_id"))
    linkable = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("key"))
    return (
        sketches.select("doc_id", "text_hash", "n_shingles", linkable.alias("key"))
        .join(named, "key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "text_hash", "n_shingles", "group", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, one of each component: that with the smallest id.

    Rows without words and rows with a null id stay. Texts are only shuffled
    where a row may go: it is not the one to keep, or its id is repeated.
    """
    found = near_duplicates(docs, width, threshold, id_column=id_column, text_column=text_column)
    found = found.filter(F.col("group").isNotNull()).select("doc_id", "text_hash", "group", "kept")
    found = Scratch(docs.sparkSession, "near-dedup").save(found)
    kept, row = found.filter("kept"), F.xxhash64("doc_id", "text_hash")
    several = kept.groupBy("group").count().filter("count > 1").select("group")
    doubtful = fixed_filter(found.filter("not kept").union(kept.join(several, "group").select(*found.columns)).select(row.alias("hash")))
    text = F.col(text_column).cast("string")
    text_hash = F.xxhash64(text)
    # Rows without a group never leave, whatever the filter lets through.
    grouped = F.col(id_column).isNotNull() & F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    passed = grouped & may_hold(doubtful, F.xxhash64(F.col(id_column), text_hash))
    chosen = kept.filter(may_hold(doubtful, row))
    chosen = chosen.select("doc_id", "text_hash", "group").distinct()
    doubted = docs.filter(passed).select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"), text_hash.alias("text_hash"))
    doubted = doubted.join(chosen, ["doc_id", "text_hash"]).dropDuplicates(["group"])
    return docs.filter(~passed).union(doubted.select("row.*"))
