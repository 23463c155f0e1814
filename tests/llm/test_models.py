"""Classifiers on held-out rows, personal data and benchmark items on made-up texts."""

from __future__ import annotations

import random
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa

from eddy.llm.decontamination import drop_contaminated, find_contaminated
from eddy.llm.personal_data import all_spans, find_personal_data, fit_spans, luhn, strict_spans, train_personal_data
from eddy.llm.quality import drop_poor, fit_quality, ngram_lists, score_quality, train_quality
from eddy.llm.toxicity import fit_toxicity, score_toxicity

ODD = [None, "", "  ", "word", "x" * 200_000]


def texts(rng, n, spoil):
    """Made-up prose of invented words; ``spoil`` changes those of the second label."""
    out = []
    for i in range(n):
        words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 150))]
        out.append((" ".join(spoil(words) if i % 3 == 0 else words), i % 3 != 0))
    return pa.table({"text": [t for t, _ in out], "label": [int(good) for _, good in out]})


def test_quality_of_held_out_texts(documents):
    rng = random.Random(1)
    shout = lambda words: [w.upper() + "!!" for w in words]
    rows, held = texts(rng, 240, shout).to_pylist(), texts(rng, 120, shout)
    labels = documents([]).sparkSession.createDataFrame([(i, r["label"]) for i, r in enumerate(rows)], "doc_id long, quality int")
    model = train_quality(documents((i, r["text"]) for i, r in enumerate(rows)), labels)
    right = (model.scores(held["text"].chunk(0)) >= 0.5) == (held["label"].to_numpy() == 1)
    assert right.mean() > 0.97
    table = documents([*enumerate(ODD), (None, "word")])
    assert all(0 <= r.score <= 1 for r in score_quality(table, model).collect())
    assert drop_poor(table, model, 0.0).count() == 6 and drop_poor(table, model, 1.1).columns == table.columns


def test_only_the_quality_model_reaches_the_driver(documents, monkeypatch):
    rows = texts(random.Random(3), 60, lambda words: [w.upper() for w in words]).to_pylist()
    docs = documents((i, r["text"]) for i, r in enumerate(rows))
    labels = docs.sparkSession.createDataFrame([(i, r["label"]) for i, r in enumerate(rows)], "doc_id long, quality int")
    listed = pa.table({"ngrams": ngram_lists(pa.array([r["text"] for r in rows])), "label": [r["label"] for r in rows]})
    monkeypatch.delattr(type(docs), "toArrow")
    model = train_quality(docs, labels)
    assert ((model.weights != 0) == (fit_quality(listed).weights != 0)).mean() > 0.99
    assert np.allclose(train_quality(docs, labels.limit(0)).scores(pa.array(["a", None])), 0.5)


def test_toxicity_of_held_out_texts(documents):
    rng = random.Random(2)
    insult = lambda words: words[:9] + ["zorgulated", "flimberk"] + words[9:]
    flip = lambda t: t.set_column(1, "label", pa.array(1 - t["label"].to_numpy()))
    model, held = fit_toxicity(flip(texts(rng, 300, insult))), flip(texts(rng, 120, insult))
    right = (model.scores(held["text"].chunk(0)) >= 0.5) == (held["label"].to_numpy() == 1)
    assert right.mean() > 0.97
    assert all(0 <= r.score <= 1 for r in score_toxicity(documents([*enumerate(ODD), (None, "word")]), model).collect())


def test_models_without_labels_give_one_score():
    empty = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
    listed = empty.append_column("ngrams", ngram_lists(empty["text"].combine_chunks()))
    for model in (fit_quality(listed), fit_toxicity(empty)):
        assert np.allclose(model.scores(pa.array(["a", None])), 0.5)


# The addresses and numbers below are made up.
PERSONAL = "mail a.b+c@mail.example.com, host 10.0.255.1 or 10.0.256.1, card 4111 1111 1111 1111, tel +1 (555) 010-9999."


def test_strict_spans():
    found = [(kind, PERSONAL[b:e]) for kind, b, e in strict_spans(PERSONAL)]
    assert found == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.255.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert strict_spans("@@ a@b @x.y 1.2.3 +1 " + "9" * 100_000) == []


def test_model_adds_spans_and_keeps_strict_ones(documents):
    rng = random.Random(4)
    phone = lambda: f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    plain = lambda: f"in {rng.randint(1900, 2100)} some {rng.randint(1, 10**9)} things"
    weights = fit_spans([f"call {phone()} now. {plain()}" for _ in range(80)])
    # A number right behind the phone number makes the strict pattern too long.
    strict, spans = all_spans("call +1 (222) 555-1234 30.1.77.12345", weights)
    assert strict == [] and ("phone", 5, 22) in spans
    rows = [*enumerate([*ODD, PERSONAL]), (None, PERSONAL)]
    for r in find_personal_data(documents(rows), weights).collect():
        assert {tuple(s) for s in r.strict} <= {tuple(s) for s in r.spans}
        assert len(r.strict) == (4 if r.doc_id in (None, 5) else 0)


def test_rare_kinds_are_learned(documents):
    rows = [(i, f"mail name{i}@mail.example.com today") for i in range(400)] + [(1000 + i, f"call +1 (555) 010-{i:04d} now") for i in range(8)]
    weights = train_personal_data(documents(rows), most=40)
    assert ("phone", 5, 22) in all_spans("call +1 (222) 555-1234 30.1.77.12345", weights)[1]
    assert np.isfinite(train_personal_data(documents([(1, None), (None, "x")]))).all()


def test_long_contact_lists_take_linear_time():
    weights = fit_spans([PERSONAL] * 20)
    text = " ".join(f"name{i}@mail.example.com 555 {i:07d}" for i in range(30_000))
    begun = time.process_time()
    strict, spans = all_spans(text, weights)
    assert time.process_time() - begun < 30
    assert len(strict) == 30_000 and set(strict) <= set(spans)
    places = sorted((b, e) for _, b, e in spans)
    assert all(e <= b for (_, e), (b, _) in pairwise(places))


def test_changed_questions_are_found_and_others_are_not(spark, documents):
    question = "A train leaves from the old station in Berlin with 40 people and returns to Berlin after 3 hours with half of the 40 people"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "short")], "item_id long, text string")
    changed = question.replace("Berlin", "Madrid").replace("40", "66").replace("3 hours", "9 days")
    uneven = question.replace("in Berlin", "in Madrid")
    rows = [*enumerate([*ODD, "before " + changed + " after", question.upper().lower(), "plain words " * 30]), (None, question), (20, uneven)]
    found = find_contaminated(documents(rows), benchmark).collect()
    n = {r.doc_id: r.n_windows for r in found}
    assert {5, None} <= set(n) <= {5, 6, None, 20} and {r.item_id for r in found} == {1}
    assert n.get(20, 0) < n[None] == n[5]
    left = drop_contaminated(documents(rows), benchmark)
    assert {0, 1, 2, 3, 4, 7} <= {r.doc_id for r in left.collect()} and left.columns == documents([]).columns
    assert find_contaminated(documents([]), benchmark).count() == 0


# The questions below are made up.
ASKED = [
    "What is the capital of France?",
    "12 + 30 + 7 + 9 + 41 + 5 + 63 + 8 + 17 + 22 + 90 + 4 + 33 + 6 = ?",
    "Nora and Emil walk from Lund to Ystad in 3 days and then rest at the house of Nora for a week",
    "Tom has 3 apples and a pear in his bag. Tom gives 2 apples to the girl next door. How many are left?",
]


def test_short_and_number_heavy_questions_are_found(spark, documents):
    benchmark = spark.createDataFrame(list(enumerate(ASKED)), "item_id long, text string")
    rows = [(i, f"so {q} yes") for i, q in enumerate(ASKED)]
    rows += [(90, "What is the capital of"), (91, ASKED[1].replace("30", "31").replace("63", "62").replace("90", "91"))]
    found = {(r.doc_id, r.item_id) for r in find_contaminated(documents(rows), benchmark).collect()}
    assert found == {(i, i) for i in range(len(ASKED))}


def test_questions_are_found_in_any_case(spark, documents):
    benchmark = spark.createDataFrame(list(enumerate(ASKED)), "item_id long, text string")
    rows = [(10 * i + k, f"so {t} yes") for i, q in enumerate(ASKED) for k, t in enumerate([q.lower(), q.upper()])]
    found = {(r.doc_id, r.item_id) for r in find_contaminated(documents(rows), benchmark).collect()}
    assert found == {(10 * i + k, i) for i in range(len(ASKED)) for k in range(2)}


def test_names_that_begin_sentences_may_change(spark, documents):
    benchmark = spark.createDataFrame(list(enumerate(ASKED)), "item_id long, text string")
    changed = ASKED[3].replace("Tom", "Anna").replace("3", "8")
    uneven = "Tom has 3 apples and a pear in his bag. Anna gives 2"
    rows = [(1, changed), (2, "Today " + changed), (3, ASKED[3].lower().replace("3", "8")), (4, uneven), (5, ASKED[3])]
    found = {r.doc_id: r.n_windows for r in find_contaminated(documents(rows), benchmark).collect()}
    assert found == {1: found[5], 2: found[5], 3: found[5]} | {5: found[5]}


def test_slots_are_compared_over_the_whole_question(spark, documents):
    filler = "while the others wait at home and talk about the weather of the last summer and of this one"
    question = f"On the first day Mia buys 40 eggs for the old baker, {filler}, and then she sells all of the 40 eggs to him again"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    even = question.replace("40", "66")
    # No thirteen words in a row are left as they were.
    other = filler.replace("weather", "rain").replace("home", "work").replace("summer", "winter")
    uneven = question.replace(filler, other).replace("40", "66", 1).replace("all of the 40", "all of the 77")
    twice = f"{even} {question.replace('40', '77')}"
    changed = uneven.replace("77", "66")
    rows = [(1, even), (2, uneven), (3, twice), (4, question), (5, changed)]
    assert {r.doc_id for r in find_contaminated(documents(rows), benchmark).collect()} == {1, 3, 4, 5}


def test_very_short_items_are_found_only_as_whole_sentences(spark, documents):
    benchmark = spark.createDataFrame([(1, "Photosynthesis"), (2, "Who am I?")], "item_id long, text string")
    rows = ["about photosynthesis in plants", "first line\nPhotosynthesis\nlast line", "photosynthesis", "Yes. Who am I? No.", "he asked who am I to say", None, "- photosynthesis. -"]
    found = {(r.doc_id, r.item_id) for r in find_contaminated(documents(enumerate(rows)), benchmark).collect()}
    assert found == {(1, 1), (2, 1), (3, 2), (6, 1)}
