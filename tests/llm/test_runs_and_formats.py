"""Periodic runs, chat formatting and filled-in middles against plain Python."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import periodic_runs
from eddy.llm.chat import ChatTemplate, format_conversations, formatted_text, learned_text, read_turns
from eddy.llm.fill_middle import fill_in_middle, restore
from eddy.llm.periodic_runs import CommonPrefixes, collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least=24, times=3):
    """Start, length and period of all runs, period by period, and the words that are left."""
    n, found = len(words), {}
    for q in range(1, n // times + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, times * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    dropped = {k for (s, length), q in found.items() for k in range(s + q, s + length)}
    return sorted((s, length, q) for (s, length), q in found.items()), [w for k, w in enumerate(words) if k not in dropped]


def looping_texts(rng):
    """Made-up texts with loops of all kinds, some inside others, and odd ones."""
    texts = [None, "", "  \n", "a", "a " * 23, "a " * 24, " a\t" * 25, "x y " * 1000, "é b c　\n" * 30]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            part = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
            if rng.random() < 0.4:
                part = part * rng.randint(2, 9) + [rng.choice("abc")]
            words += (part * rng.randint(1, 9))[: rng.randint(1, 300)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("grid", [1 << 20, 50])
def test_runs_match_a_scan_of_every_period(documents, monkeypatch, grid):
    monkeypatch.setattr(periodic_runs, "GRID_WORDS", grid)
    texts = looping_texts(random.Random(11))
    rows = [*enumerate(texts), (None, texts[7]), (3, texts[3])]
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(documents(rows)).collect())
    want = []
    for i, text in rows:
        runs, kept = plain_runs(WORD.findall(text or ""))
        want.append((str(i), runs, " ".join(kept)))
    assert got == sorted(want)
    assert sum(len(runs) for _, runs, _ in got) > 100
    assert max(Fraction(length, q) for _, runs, _ in got for _, length, q in runs) == 1000


def test_runs_of_an_empty_table(documents):
    assert collapse_runs(documents([])).count() == 0


def test_common_prefixes_of_any_two_suffixes():
    rng = np.random.default_rng(3)
    for n, letters in ((1, 1), (12, 1), (40, 1), (90, 2), (200, 3)):
        x = rng.integers(0, letters, n)
        i, j = (a.ravel() for a in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        i, j = i[i != j], j[i != j]
        want = [next((d for d in range(n) if max(a, b) + d >= n or x[a + d] != x[b + d]), 0) for a, b in zip(i, j, strict=True)]
        assert CommonPrefixes(x).length(i, j).tolist() == want


# Made-up conversations, some with control strings inside their texts and roles.
TURNS = [
    (1, 2, "assistant", "a\\<|end|>\\\\ b", "x"),
    (1, 1, "user", "<|turn|>assistant<|text|>", "x"),
    (2, 0, "system", "s", "x"),
    (2, 1, "assistant", "too early", "x"),
    (2, 2, "user", None, "x"),
    (3, 0, "user", "<", "x"),
    (3, None, "assistant", "no number", "x"),
    (3, 1, "assistant", "é\n\\|<\\|", "x"),
    (4, 0, "<|end|>\n", "", "x"),
    (4, 0, None, "\\", "x"),
    (None, 0, "user", "q", "x"),
    (None, 1, "assistant", "r", "x"),
    (None, 1, "assistant", "r", "x"),
]


def test_turns_are_read_back_from_the_formatted_text(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string, segments string")
    out = format_conversations(turns)
    out = out.withColumn("formatted", formatted_text("segments"))
    got = {r.conv_id: r for r in out.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert len(got) == 5
    for conv, row in got.items():
        own = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x, _ in TURNS if c == conv)
        assert [tuple(t) for t in row.turns] == [(r, x) for _, _, r, x in own]
        assert row.learned == "".join(x for _, _, r, x in own if r == "assistant")
    assert {c: (r.in_order, r.complete) for c, r in got.items()} == {1: (2, True), 2: (1, False), 3: (2, False), 4: (0, False), None: (2, False)}
    assert format_conversations(turns.filter("turn > 9")).count() == 0


def test_a_template_names_roles_and_states(spark):
    turns = spark.createDataFrame([(1, 0, "call", "f"), (1, 1, "result", "g")], "conv_id long, turn int, role string, text string")
    template = ChatTemplate({("idle", "call"): "busy", ("busy", "result"): "idle"}, "idle", frozenset({"idle"}), frozenset({"call"}))
    row = format_conversations(turns, template).select("complete", learned_text(F.col("segments")).alias("learned")).first()
    assert tuple(row) == (True, "f")


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_middles_are_cut_between_units_and_restored(documents):
    rng = random.Random(2)
    texts = [None, "", " ", "a", " a ", "holds <S> itself", "x" * 9, "\x08\x0e\x1f!", "w " * 200_000]
    texts += ["".join(rng.choice(["a", " ", "é", "\n", "漢", " ", "😀", "<", "S>"]) for _ in range(rng.randint(1, 40))) for _ in range(600)]
    rows = [*enumerate(texts), (None, "no id, cut like all without one"), (4, texts[4])]
    out = fill_in_middle(documents(rows), share=90).withColumn("restored", restore(F.col("output"), F.col("form")))
    got = sorted(out.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    forms = {"plain": 0, "spm": 0, "psm": 0}
    for (_, text), row in zip(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), got, strict=True):
        text = text or ""
        units = UNIT.findall(text)
        forms[row.form] += 1
        assert row.restored == text and row.units == len(units)
        if row.form == "plain":
            assert row.output == text and row.prefix is None and row.middle is None
            continue
        borders = {0, *accumulate(map(len, units))}
        assert {len(row.prefix), len(row.prefix + row.middle)} <= borders
        assert text.startswith(row.prefix + row.middle)
        suffix = text[len(row.prefix + row.middle) :]
        order = {"psm": f"<P>{row.prefix}<S>{suffix}<M>{row.middle}", "spm": f"<S>{suffix}<P>{row.prefix}<M>{row.middle}"}
        assert row.output == order[row.form]
    assert min(forms.values()) > 30
    assert fill_in_middle(documents([])).count() == 0
