"""Near duplicates, repeated strings and similar vectors against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eddy.llm import near_dedup, repeats, vector_dedup
from eddy.llm.components import connected_components
from eddy.llm.filters import FILTER_BITS
from eddy.llm.near_dedup import drop_near_duplicates, near_duplicates
from eddy.llm.repeats import remove_repeats
from eddy.llm.scratch import Scratch
from eddy.llm.texts import prepare
from eddy.llm.vector_dedup import near_duplicate_vectors


def components(n, linked):
    """The smallest index reachable from each of ``n``."""
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def copies(rng, words=60):
    """Made-up texts: originals with near and exact copies of them, and odd ones."""
    out = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(3, words))]
        for _ in range(rng.randint(1, 9)):
            now = list(base)
            for _ in range(rng.randint(0, 3)):
                now[rng.randrange(len(now))] = f"e{rng.randint(0, 10**6)}"
            out.append(" ".join(now).upper() if rng.random() < 0.2 else "\t".join(now))
    return [*out, None, "", " \n ", "a", "A", "a b", "x " * 70_000]


def test_components_of_links_in_any_order(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(3, 3), (None, 1), (2, None)]
    linked = {frozenset(link) for link in links}
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "components")).collect()
    root = components(60, lambda i, j: {i, j} in linked)
    assert sorted(map(tuple, found)) == [(n, root[n]) for n in sorted({n for a, b in links if None not in (a, b) for n in (a, b)})]


@pytest.mark.parametrize(("links", "tables"), [([(1, 1), (2, 2)], 1), ([(1, 5), (6, 1), (2, 9)], 2)])
def test_links_that_are_stars_already_take_one_round_at_most(spark, links, tables):
    scratch = Scratch(spark, "components")
    found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
    assert {tuple(r) for r in found.collect()} == {(n, min(link)) for link in links for n in link}
    assert scratch.number == tables


@pytest.mark.parametrize("small", [False, True])
def test_near_duplicates_match_brute_force(documents, monkeypatch, small):
    if small:  # blocks and branches that only large groups reach
        monkeypatch.setattr(near_dedup, "NODE_ROWS", 3)
        monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 3)
    texts = copies(random.Random(5))
    rows = list(enumerate(texts)) + [(None, texts[0])]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    want = components(len(texts), linked)
    got = near_duplicates(documents(rows), width=4).collect()
    found = {r.doc_id: r.component_id for r in got}
    assert [r.n_shingles for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id))][: len(sets)] == list(map(len, sets))
    assert found == {i: want[i] if i is not None else None for i, _ in rows}
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in got)


def test_large_groups_joined_by_one_link_are_one(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 6)
    monkeypatch.setattr(near_dedup, "STAND_INS", 1)
    # Made-up texts: cuts of one long text, of which those at most 10 words apart are linked; so are the groups, by 10 and 20 only.
    rows = []
    for text in range(8):
        for k in [*range(11), *range(20, 31)]:
            rows.append((100 * text + k, " ".join(f"t{text}w{i}" for i in range(k, k + 93))))
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(rows), width=4).collect()}
    assert found == {i: i - i % 100 for i, _ in rows}


def test_similar_signatures_are_those_that_agree_in_enough_tokens():
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 16, (70, near_dedup.TOKENS), dtype=np.uint8)
    tokens[40:] = np.where(rng.random((30, near_dedup.TOKENS)) < 0.7, tokens[:30], tokens[40:])
    want = (tokens[:40, None] == tokens[None, 30:]).sum(axis=2) >= 90
    signs = tokens[:, ::2] << 4 | tokens[:, 1::2]
    assert 0 < want.sum() < 30
    assert (near_dedup.similar_pairs(signs[:40], signs[30:], 90) == want).all()


def test_all_pairs_of_a_large_leaf_are_compared(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 2)
    monkeypatch.setattr(near_dedup, "SIDE_ROWS", 7, raising=False)
    monkeypatch.setattr(near_dedup, "STAND_INS", 0)
    # Made-up signatures: 40 pairs, 20 single ones and a group of 30.
    signs = np.random.default_rng(4).integers(0, 256, (61, near_dedup.TOKENS // 2), dtype=np.uint8)
    of = [*range(40), *range(40), *range(40, 60), *[60] * 30]
    nodes = spark.createDataFrame([(i, [7], signs[k].tobytes()) for i, k in enumerate(of)], "key long, paths array<long>, signs binary")
    found = {r.node: r.root for r in near_dedup.similar_by_signature(nodes, 80, Scratch(spark, "test")).collect()}
    assert found == {i: of.index(k) for i, k in enumerate(of) if of.count(k) > 1}


@pytest.fixture(params=["filter", "open filter"])
def filters(request, spark, monkeypatch):
    """Runs a test once more with filters that let everything through, as they do on very large tables."""
    if request.param == "open filter":
        everything = lambda hashes: spark.sparkContext.broadcast(np.full(1 << (FILTER_BITS - 3), 255, np.uint8))
        for module in (near_dedup, repeats):
            monkeypatch.setattr(module, "fixed_filter", everything)


def test_one_document_of_each_group_stays(documents, filters):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (9, "else"), (4, None), (5, None), (5, None), (6, " \n"), (6, " \n"), (None, text), (None, text)]
    kept = drop_near_duplicates(documents(rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2, 4, 5, 5, 6, 6, 9]
    assert kept.columns == documents([]).columns
    assert drop_near_duplicates(documents([])).count() == 0


def test_one_of_each_pair_stays_where_all_texts_share_a_leaf(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 2)
    monkeypatch.setattr(near_dedup, "STAND_INS", 0)
    described = near_dedup._described

    def in_one_leaf(*settings):
        run = described(*settings)

        def described_texts(texts):
            size, key, paths, signs = run(texts)
            return [size, key, pa.array([[7] if n else [] for n in size.to_pylist()], paths.type), signs]

        return described_texts

    monkeypatch.setattr(near_dedup, "_described", in_one_leaf)
    # Made-up texts: 30 different ones, each with a copy that lacks the last word.
    texts = [[f"t{k}w{i}" for i in range(60)] for k in range(30)]
    rows = [(2 * k + cut, " ".join(text[: 60 - cut])) for k, text in enumerate(texts) for cut in (0, 1)]
    assert sorted(r.doc_id for r in drop_near_duplicates(documents(rows)).collect()) == list(range(0, 60, 2))


@pytest.mark.parametrize("most", [2_000, 1])
def test_repeats_match_brute_force(documents, monkeypatch, filters, most):
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most)
    rng, least = random.Random(8), 80
    draw = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = [draw(100), draw(90), draw(260)]
    texts = [draw(rng.randint(0, 200)) + rng.choice(shared) + draw(rng.randint(0, 150)) for _ in range(40)]
    # Many copies of one surrounding, and one other.
    texts += [draw(60) + shared[0] + draw(60)] * 30 + [draw(70) + shared[0]]
    texts += [None, "", "short", "ha" * 300, shared[2], shared[2], draw(79), draw(3000) + shared[0] * 2]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + least] for t in data for i in range(len(t) - least + 1))
    want = {}
    for k, t in enumerate(data):
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - least + 1):
            if seen[t[i : i + least]] > 1:
                gone[i + 1 : i + 1 + least] = True
        want[k] = (len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), bytes(b for b, g in zip(t, gone[1:], strict=False) if not g))
    got = remove_repeats(documents(list(enumerate(texts))), least).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert remove_repeats(documents([]), least).count() == 0


def test_vectors_match_brute_force(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 60)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    data = [list(map(float, base[i % 30] + rng.normal(size=16) * 0.05 * (i % 4))) for i in range(240)]
    rows = [(i, v, i % 3) for i, v in enumerate(data)]
    rows += [(240, None, 1), (241, [0.0] * 16, 1), (242, [float("nan")] * 16, 1), (243, data[0], None), (None, data[0], 0), (244, [1.0], 0), (245, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(data) / np.linalg.norm(data, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 3 == np.arange(240) % 3)
    want = components(240, lambda i, j: linked[i, j])
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert [found[i] for i in range(240)] == [(int(linked[i].sum()) - 1, want[i]) for i in range(240)]
    assert all(found[i] == (0, i) for i in range(240, 246)) and found[None] == (0, None)


def test_links_between_shards_are_found_where_few_dimensions_vary(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 150)
    rng = np.random.default_rng(6)
    data = np.zeros((900, 384))
    data[:, :4] = rng.normal(size=(900, 4))
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert sum(found.values()) >= 0.995 * want.sum()


def test_suffixes_are_sorted_with_common_lengths():
    rng = np.random.default_rng(3)
    for n in [0, 1, 2, 7, *rng.integers(3, 60, 80)]:
        data = rng.integers(0, 3, n)
        order, common = repeats.suffix_array(data, n + 1)
        suffixes = sorted((data[i:].tolist(), i) for i in range(n))
        assert order.tolist() == [i for _, i in suffixes]
        for (a, _), (b, _), length in zip(suffixes, suffixes[1:], common):
            assert a[:length] == b[:length] and a[length : length + 1] != b[length : length + 1]
