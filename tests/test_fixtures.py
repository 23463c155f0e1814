"""Small hand-built inputs with known answers, including odd rows (nulls, repeats, edge separators)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import words
from eddy.operators import words as words_module
from eddy.operators.alerts import threshold_alerts
from eddy.operators.distribute import gather, rebalance, replicate, route, with_partition
from eddy.operators.lookup import dimension, enrich
from eddy.operators.rules import follow_ups, match_events
from eddy.operators.words import windowed_counts
from eddy.plans.alerts import keyed_reading_alerts, unkeyed_reading_alerts
from eddy.plans.text import windowed_word_count
from eddy.sources.tables import SCHEMAS

# Naive datetimes are UTC instants here: the session and this process both run on UTC.
T0 = dt.datetime(2026, 5, 4)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("line, expected", [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a", "b"]),
    ("A a,", ["A", "a,"]),
    ("\r", [""]),
    ("a b\r", ["a", "b"]),
    ("a\x0bb\x0cc", ["a", "b", "c"]),
    ("a b　c​d", ["a b　c​d"]),
    ("\t\r\n", []),
    (None, None),
])
def test_tokenizer(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(words(F.col("line")).alias("w")).first()["w"]
    assert got == expected


def test_five_second_windows(spark):
    lines = spark.createDataFrame([(1, at(0), "a b a"), (2, at(4.999), "b"), (3, at(5), "a")],
                                  "line_id long, arrived_at timestamp, line string")
    got = {(r["window_start"], r["word"]): r["count"] for r in windowed_counts(lines, "arrived_at", "5 seconds").collect()}
    assert got == {(at(0), "a"): 2, (at(0), "b"): 2, (at(5), "a"): 1}


@pytest.mark.parametrize("most", [0, 2, 10_000])
def test_windows_count_the_same_busy_or_not(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(words_module, "BUSY_LINES", most)
    rows = [(1, at(0), "a b a"), (1, at(0), "a b a"), (2, at(4), "b"), (3, at(4), ""), (4, at(5), "a"), (5, at(6), None), (6, None, "a")]
    spark.createDataFrame([(i, t, None, line) for i, t, line in rows], SCHEMAS["text_lines"]).write.parquet(f"{tmp_path}/text_lines.parquet")
    got = Counter((r["window_start"], r["window_end"], r["word"], r["count"]) for r in windowed_word_count(spark, str(tmp_path)).collect())
    assert got == Counter([(at(0), at(5), "a", 2), (at(0), at(5), "b", 2), (at(0), at(5), "", 1), (at(5), at(10), "a", 1), (None, None, "a", 1)])


def _readings(spark, rows):
    """rows: (seq, key, value) with arrival one second apart; reading_id = seq."""
    data = [(seq, key, value, at(seq), at(seq)) for seq, key, value in rows]
    return spark.createDataFrame(
        data, "reading_id long, sensor_key string, reading long, recorded_at timestamp, arrived_at timestamp")


KEYED = [(1, "a", 50), (2, "a", 80), (3, "a", 400), (4, "a", 100), (5, "a", 200), (6, "a", 200),
         (7, "b", 100), (8, "b", 200), (9, "b", 200), (10, "b", 500), (11, "b", 600), (12, "b", 40)]


def test_keyed_alerts(spark):
    got = {(r["sensor_key"], r["alert_no"]): r["readings"] for r in keyed_reading_alerts(_readings(spark, KEYED)).collect()}
    assert got == {("a", 0): [400, 100, 200], ("b", 0): [100, 200, 200]}


def test_keyed_alerts_odd_rows(spark):
    # Made-up rows: a null reading, a redelivered copy and hits that are not consecutive.
    rows = [(1, "c", 100), (2, "c", 1), (3, "c", None), (4, "c", 100), (4, "c", 100), (5, "c", 1), (6, "c", 100)]
    got = [(r["alert_no"], r["readings"], r["reading_ids"]) for r in keyed_reading_alerts(_readings(spark, rows)).collect()]
    assert got == [(0, [100, 100, 100], [1, 4, 6])]


def test_expiring_alerts(spark):
    def hits(key, times_ms):
        return [(key, i, 100, at(ms / 1000)) for i, ms in enumerate(times_ms)]
    rows = (hits("a", [0, 400, 900]) + hits("b", [0, 500, 1000, 1200]) + hits("c", [0, 800, 1600, 2400])
            + hits("d", [0, 100, 200, 300, 400]))
    rows = [(k, i + 100 * n, v, t) for n, (k, i, v, t) in enumerate(rows)]
    df = spark.createDataFrame(rows, "sensor_key string, reading_id long, reading long, arrived_at timestamp")
    alerts = threshold_alerts(df, keys=["sensor_key"], value="reading", time="arrived_at", tiebreak="reading_id",
                              ttl="1 second", bucket="1 second")
    got = {r["sensor_key"]: [m["arrived_at"] for m in r["members"]] for r in alerts.collect()}
    def ms(*xs):
        return [at(x / 1000) for x in xs]
    assert got == {"a": ms(0, 400, 900), "b": ms(500, 1000, 1200), "d": ms(0, 100, 200)}


def test_unkeyed_alerts(spark):
    rows = KEYED[:-1] + [(12, "b", 700)]
    got = sorted((r["alert_no"], [(x["sensor_key"], x["reading"]) for x in r["records"]])
                 for r in unkeyed_reading_alerts(_readings(spark, rows)).collect())
    assert got == [(0, [("a", 400), ("a", 200), ("a", 200)]), (1, [("b", 200), ("b", 200), ("b", 500)])]


def test_unkeyed_alerts_mix_keys(spark):
    rows = [(1, "a", 101), (2, "b", 102), (3, "a", 100), (4, "c", 103)]
    got = [[(x["sensor_key"], x["reading"]) for x in r["records"]] for r in unkeyed_reading_alerts(_readings(spark, rows)).collect()]
    assert got == [[("a", 101), ("b", 102), ("c", 103)]]


def test_lookup(spark):
    dim = spark.createDataFrame([(1, "zs", 18), (2, "ls", 20), (3, "ww", 17), (4, "ww1", 18), (5, "zs", 30),
                                 (6, None, 44)], "person_seq long, name string, age int")
    probes = spark.createDataFrame([(1, "zs"), (2, "ls"), (3, "ww"), (4, "xx"), (5, None), (6, "Zs")],
                                   "probe_id long, name string")
    d = dimension(dim, "name", ["person_seq"], ["age"])
    got = {r["probe_id"]: (r["age"], r["found"]) for r in enrich(probes, d, on="name").collect()}
    assert got == {1: (30, True), 2: (20, True), 3: (17, True), 4: (None, False), 5: (44, True), 6: (None, False)}


def test_changing_rules_and_follow_ups(spark):
    rules = spark.createDataFrame([(1, at(1), "a", "v1"), (2, at(4), "a", "v2"), (3, at(5), "b", "w1")],
                                  "rule_seq long, changed_at timestamp, rule_key string, rule_value string")
    events = spark.createDataFrame([(1, at(0), "a"), (2, at(1), "a"), (3, at(3), "a"), (4, at(4), "b"), (5, at(6), "a")],
                                   "event_id long, event_ts timestamp, order_key string")
    m = match_events(rules, events, bucket="2 seconds")
    assert {r["event_id"]: r["rule_value"] for r in m.collect()} == {2: "v1", 3: "v1", 5: "v2"}
    f = follow_ups(rules, m, bucket="2 seconds")
    got = {r["fire_ts"]: (r["rules_version"], r["rule_count"], r["rule_value"]) for r in f.collect()}
    assert got == {at(3): (1, 1, "v1"), at(5): (3, 2, "v2"), at(8): (3, 2, "v2")}


def test_follow_ups_of_repeats_and_nulls(spark):
    changes = [(1, at(1), "a", None), (1, at(1), "a", None), (2, at(2), None, "n"), (3, at(9000), "b", "w")]
    rules = spark.createDataFrame(changes, "rule_seq long, changed_at timestamp, rule_key string, rule_value string").distinct()
    rows = [(1, at(2), "a"), (1, at(2), "a"), (2, at(2), "a"), (3, at(3), None), (4, None, "a"), (5, at(9000), "a"), (6, at(9001), "b")]
    events = spark.createDataFrame(rows, "event_id long, event_ts timestamp, order_key string")
    m = match_events(rules, events)
    assert sorted((r["event_id"], r["order_key"], r["event_ts"], r["rule_seq"], r["rule_value"]) for r in m.collect()) == [
        (1, "a", at(2), 1, None), (2, "a", at(2), 1, None), (5, "a", at(9000), 1, None), (6, "b", at(9001), 3, "w")]
    got = sorted(tuple(r) for r in follow_ups(rules, m).collect())
    assert got == [("a", at(4), 2, 2, None), ("a", at(9002), 3, 3, None), ("b", at(9003), 3, 3, "w")]
    assert follow_ups(rules, m.limit(0)).collect() == []


def _placed(df):
    return {r["id"]: r["partition"] for r in with_partition(df).collect()}


def test_routing_gather_rebalance(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id long, label string").coalesce(1)
    assert _placed(route(df, 2, F.col("id"))) == {1: 1, 2: 0, 3: 1, 4: 0}
    assert set(_placed(gather(df)).values()) == {0}
    sizes = with_partition(rebalance(df, 2)).groupBy("partition").count().collect()
    assert sorted(r["count"] for r in sizes) == [2, 2]


def test_replication(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "value long")
    rows = with_partition(replicate(df, 4)).collect()
    assert len(rows) == 12
    assert all(r["replica"] == r["partition"] for r in rows)
    assert sorted((r["replica"], r["value"]) for r in rows) == [(p, v) for p in range(4) for v in (1, 2, 3)]
