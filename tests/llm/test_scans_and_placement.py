"""Secret scan, source mixing and sharding against plain Python."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from eddy.llm.mixing import fit_counts, mix_sources, nearest_counts, take_mix
from eddy.llm.secret_scan import BASE_RULES, RULES, find_secrets, trigram_query
from eddy.llm.sharding import assign_shards, jump_hash

# All keys and tokens below are made up for the tests.
KEY = "AKIA" + "QWERTY123456"
TEXTS = [
    None,
    "",
    "no secrets here",
    f'Password = "hunter2hunter2" and {KEY}, é{KEY}',
    "TOKEN: short; api-key=abcdefgh1; apikey: abcdefgh1",
    "0123456789abcdef" * 2 + " " + "0" * 31,
    "paſſword=abcdefghij",
    "x " * 600_000 + "secret=ABCDEFGH12",
    "-----BEGIN RSA PRIVATE KEY-----",
]


def test_secrets_match_a_full_scan(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[3]), (3, TEXTS[3])]
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in find_secrets(documents(rows)).collect())
    want = []
    for i, text in rows:
        found = [(begin, k, end) for k, r in enumerate(RULES) for begin, end in r.spans(text or "")]
        want.append((str(i), [(RULES[k].kind, s, e) for s, k, e in sorted(found)]))
    assert got == sorted(want)
    assert sum(len(s) for _, s in got) >= 10


def test_formats_that_begin_inside_runs_match_their_plain_patterns():
    plain = {
        "url_login": r"[a-z][a-z0-9+.-]*://[^\s:@/]+:[^\s:@/]+@",
        "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    }
    pieces = {"url_login": ["a", "9", "+", "://", ":", "@", "/", " ", "É", "b:c@"], "web_token": ["eyJ", "eyJabcdefgh", ".", "..", "x", "-", " ", "abcdefgh", ".eyJ12345678"]}
    rng, found = random.Random(8), Counter()
    for kind, pattern in plain.items():
        rule = next(r for r in RULES if r.kind == kind)
        for _ in range(20_000):
            text = "".join(rng.choices(pieces[kind], k=rng.randint(3, 14)))
            want = [m.span() for m in re.finditer(pattern, text)]
            assert rule.spans(text) == want, text
            found[kind] += len(want)
        assert found[kind] > 100


def test_long_runs_take_linear_time():
    long = ["http://x " + "a" * 1_000_000, "eyJ" * 300_000, "a.eyJ" * 200_000]
    begun = time.process_time()
    assert [r.spans(t) for t in long for r in RULES if r.kind in ("url_login", "web_token")] == [[]] * 6
    assert time.process_time() - begun < 10


def test_trigram_queries_name_what_every_match_holds():
    queries = {r.kind: trigram_query(r.pattern) for r in BASE_RULES}
    assert queries["hex"] == []
    assert queries["access"] == [[{b"aki", b"kia"}]]
    assert {b"tok", b"oke", b"ken"} in queries["assign"][0]


def test_fit_counts_meets_any_budget_that_documents_allow():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.unique(rng.integers(1, 3000, 60))
        counts = rng.integers(1, 40, len(lengths))
        total = int(lengths @ counts)
        budget = int(rng.integers(0, total + 1))
        taken = fit_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert abs(int(lengths @ taken) - budget) <= 3
    assert fit_counts(np.array([10]), np.array([5]), 27).tolist() == [2]


def test_fit_counts_is_as_near_as_any_choice():
    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = np.unique(rng.integers(1, 60, 4)) * int(rng.choice([1, 7, 50_000]))
        counts = rng.integers(1, 4, len(lengths))
        sums = {sum(c) for c in product(*[[n * k for k in range(m + 1)] for n, m in zip(lengths.tolist(), counts.tolist(), strict=True)])}
        budget = int(rng.integers(0, max(sums) + 1))
        assert int(lengths @ fit_counts(lengths, counts, budget)) == max(s for s in sums if s <= budget)


def test_nearest_counts_are_as_near_as_any_choice_from_either_side():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lengths = rng.choice(np.arange(1, 40), rng.integers(1, 4), replace=False)
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, lengths @ counts + 1))
        taken = nearest_counts(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        sums = [lengths @ np.array(c) for c in product(*[range(n + 1) for n in counts])]
        assert abs(lengths @ taken - budget) == min(abs(s - budget) for s in sums)


def test_few_documents_that_hold_much_of_a_source():
    lengths, counts = np.array([10, 900_000]), np.array([100_000, 2])
    assert fit_counts(lengths, counts, 1_300_000).tolist() == [40_000, 1]


def test_the_mix_keeps_all_columns_of_the_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, "x"), (2, None, None, 6, "y")], "doc_id long, text string, source string, size int, copies string")
    taken = take_mix(docs)
    assert taken.schema == docs.schema and {tuple(r) for r in taken.collect()} == {(1, "a b", "s", 5, "x")}


def test_mix_follows_weights_and_takes_whole_documents(documents):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 90)) for i in range(900)] + [(900, None), (901, "w"), (901, "w")]
    source = lambda i: [None, "b", "a", "", "é"][min(i % 9, 4)]
    mix = lambda: sorted((tuple(r) for r in mix_sources(documents(rows, source)).select("doc_id", "source", "size", "source_size", "target", "copies").collect()), key=str)
    got = mix()
    assert got == mix() and len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for i, s, n, _, want, copies in got:
        size[s] += n
        taken[s] += n * copies
        target[s] = want
        assert 0 <= copies <= 3
    weight = dict(zip(["", "a", "b", "é", None], [1, 2, 3, 1, 2], strict=True))
    want, free = {}, set(size)
    while True:
        share = (sum(size.values()) - sum(want.values())) / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * size[s]}
        if not over:
            break
        want |= {s: 3 * size[s] for s in over}
        free -= over
    want |= {s: share * weight[s] for s in free}
    for s in size:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - target[s]) <= 1
    assert mix_sources(documents([])).count() == 0


def test_shards_are_numbered_without_gaps_and_move_only_to_the_new_one(documents):
    rows = [(i, str(i)) for i in range(3000)] + [(None, "x"), (None, None), (5, "5")]
    got = assign_shards(documents(rows), 7, grown=True).collect()
    assert len(got) == len(rows)
    for k, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == k) == list(range(n))
        assert 300 < n < 560
    moved = [r for r in got if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {7} and 250 < len(moved) < 520
    assert assign_shards(documents([]), 7).count() == 0


def test_jump_hash_stays_in_range_for_any_key():
    keys = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    for n in (1, 2, 40, 1000):
        assert ((jump_hash(keys, n) >= 0) & (jump_hash(keys, n) < n)).all()
    assert re.fullmatch("0+", "".join(map(str, jump_hash(keys, 1))))
