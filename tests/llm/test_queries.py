"""The named queries over a small folder of tables, and each stage of the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from eddy.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

QUESTION = "A farmer from Lund sells 12 baskets of ripe plums at the old market and keeps 5 baskets for the long winter"
#: A passage of more than 200 bytes.
SHARED = "the terms below apply to every page of this site unless a page names other terms and they end when the site closes " * 2

# All addresses, numbers and keys below are made up.
MARKED = [
    "write to a.b+c@mail.example.com or a@b, host 10.0.255.1 not 10.0.256.1, card 4111 1111 1111 1111, tel +1 (555) 010-9999.",
    "é password = 'hunter2hunter2' API_KEY:abcdefgh12 token=short " + "AKIA" + "QWERTY123456 " + "0123456789abcdef" * 2,
]


def _texts() -> list[tuple[int, str | None, str | None]]:
    """Prose of invented words, of which every third text is shouted and holds two insults; then copies, marked and odd texts."""
    rng = random.Random(11)
    rows = []
    for i in range(240):
        words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in [*words[:9], "zorgulated", "flimberk", *words[9:]]]
        rows.append((i, " ".join(words), f"s{i % 4}"))
    rows += [(300 + i, rows[1][1] + " more" * (i % 2), "s1") for i in range(6)]
    rows += [(310 + i, f"{rows[4 + 3 * i][1]} {SHARED}{rows[5 + 3 * i][1]}", "s2") for i in range(3)]
    rows += [(320, f"{rows[7][1]} {QUESTION.replace('12', '31')} {rows[8][1]}", "s3")]
    rows += [(330 + i, t, None) for i, t in enumerate(MARKED)]
    return [*rows, (340, None, "s1"), (341, "", None), (342, " \n\t", "s2"), (343, "a", ""), (344, "tu ra " * 60_000, "s0")]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(df) -> dict:
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


SECRETS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(x) < 256 for x in m[0].split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}


@pytest.mark.parametrize(
    ("query", "kinds", "order"),
    [
        (queries.document_secrets, SECRETS, lambda s: (s[1], s[0])),
        (queries.document_personal_data, PERSONAL, lambda s: s),
    ],
)
def test_spans_of_plain_patterns_are_counted_and_hashed(spark, tables, rows, query, kinds, order):
    got, total = by_id(query(spark, tables)), Counter()
    assert set(got) == {i for i, *_ in rows}
    for i, text, _ in rows:
        spans = [(k, *m.span()) for k, (kind, (p, holds)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if holds(m)]
        named = [f"{list(kinds)[k]}:{b}:{e}" for k, b, e in sorted(spans, key=order)]
        assert got[i].base_sha256 == sha(",".join(named)), i
        assert set(named) <= set(got[i].spans.split(","))
        for k, kind in enumerate(kinds):
            assert got[i][f"n_{kind}"] == sum(s[0] == k for s in spans)
            total[kind] += got[i][f"n_{kind}"]
    assert all(total[kind] for kind in kinds)


def test_sources_come_near_their_targets(spark, tables, rows):
    got, sizes, taken, long = by_id(queries.source_mix(spark, tables)), Counter(), Counter(), 120_000
    for i, text, source in rows:
        assert got[i].size == len(WORD.findall(text or "")) and 0 <= got[i].taken <= 3 * got[i].size
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    for i, _, source in rows:
        assert got[i].source_size == sizes[source] and got[i].target <= 3 * sizes[source] + 1e-6
        # One source is hardly more than a single long text, which is taken as that comes nearest.
        assert abs(taken[source] - got[i].target) <= (long - got[i].target if source == "s0" else 1)
    assert abs(sum({s: got[i].target for i, _, s in rows}.values()) - sum(sizes.values())) < 1e-3


def test_copies_are_found_in_whole_texts(spark, tables, rows):
    got = by_id(queries.near_duplicate_documents(spark, tables))
    for i, text, _ in rows:
        words = WORD.findall((text or "").lower())
        assert got[i].n_shingles == (len({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))}) if words else 0)
        assert got[i].component_id == (1 if 300 <= i < 306 else i) and got[i].kept == (got[i].component_id == i)


def test_shards_have_gapless_slots_and_grow_by_one(spark, tables, rows):
    got, slots = by_id(queries.document_shards(spark, tables)), defaultdict(list)
    for i, text, _ in rows:
        data, r = (text or "").encode(), got[i]
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize(("query", "folds", "apart"), [(queries.document_quality, 3, 1), (queries.document_toxicity, 5, 0)])
def test_models_score_every_text_and_are_right_on_held_out_ones(spark, tables, rows, query, folds, apart):
    got, right = by_id(query(spark, tables)), []
    for i, *_ in rows:
        r = got[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == apart)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        if r.held_out and i < 240:
            right.append(r.predicted == int((i % 3 != 0) == (query is queries.document_quality)))
    assert len(right) > 30 and sum(right) > 0.95 * len(right)


def test_changed_questions_are_reported(spark, tables):
    assert [(r.doc_id, r.item_id) for r in queries.contaminated_documents(spark, tables).collect()] == [(320, 1)]


def test_strings_that_recur_are_removed(spark, tables, rows):
    got, seen = by_id(queries.documents_without_repeats(spark, tables)), Counter()
    data = {i: (t or "").encode() for i, t, _ in rows if i != 344}
    for t in data.values():
        seen.update(t[k : k + 200] for k in range(len(t) - 199))
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), sum(gone), len(re.findall(b"\1+", gone)))
        assert got[i].kept_sha256 == sha(kept)
    assert (got[344].n_removed, got[344].n_spans, got[344].kept_sha256) == (360_000, 1, sha(""))


def test_middles_are_cut_where_the_id_says(spark, tables, rows):
    got = by_id(queries.filled_middles(spark, tables))
    for i, text, _ in rows:
        text, r = text or "", got[i]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = [int(sha(f"42:{i}")[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        one, two, three = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{one}<S>{three}<M>{two}", "spm": f"<S>{three}<P>{one}<M>{two}"}[form]
        assert (r.n, r.form, r.output_sha256, r.restored_sha256) == (len(units), form, sha(output), sha(text))
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(one), len(two)))


# Columns with the names of those that stages add or use themselves.
CLASHING = f"{SCHEMA}, size string, `group` int, _id int, _hash int, _row int, slot string, _part int, found boolean"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_clashing_columns(spark, tables, rows, name, stage):
    more = ("x", 1, 2, 3, 4, "y", 5, True)
    odd = [(None, "no id", None, "s1", None, *more), (None, None, None, None, None, *more), (341, "", None, None, None, *more)]
    docs = spark.createDataFrame([(i, t, None, s, None, *more) for i, t, s in rows] + odd, CLASHING)
    out = stage(spark, docs, tables)
    left = Counter(r.doc_id for r in out.collect())
    if name == "sharding":
        assert {"shard", "slot"} <= set(out.columns) and sum(left.values()) == len(rows) + 3
    else:
        assert out.columns == docs.columns
    gone = {i for i, *_ in rows} - set(left)
    expected = {
        "quality": lambda: {i for i in range(240) if i % 3 == 0} <= gone and not gone & {i for i in range(240) if i % 3},
        "near_duplicates": lambda: gone == set(range(300, 306)) and left[341] == left[None] == 2,
        "decontamination": lambda: gone == {320} and left[341] == left[None] == 2,
        "mixing": lambda: {340, 341, 342} <= gone and max(left.values()) <= 3,
        "sharding": lambda: not gone,
    }
    assert expected[name]()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_the_pipeline_chains_its_stages(spark, tables):
    out = corpus_pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in out}
    assert ids and not ids & ({i for i in range(240) if i % 3 == 0} | set(range(300, 306)) | {320, 340, 341, 342})
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
