"""Laws of the queries whose output is not fixed row by row: placement and approximations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eddy.operators.distribute import resize_up, with_partition
from eddy.plans import partitions, readings, text

COLS = ["event_id", "order_key", "payload"]


def _input(spark, base):
    return Counter(tuple(r) for r in spark.read.parquet(f"{base}/order_events.parquet").select(*COLS).collect())


def _placement(df):
    rows = df.collect()
    return rows, Counter(tuple(r[c] for c in COLS) for r in rows)


def test_hash_partition_keeps_keys_together(spark, sf001):
    rows, multiset = _placement(partitions.hash_partition(spark, sf001))
    assert multiset == _input(spark, sf001)
    where = defaultdict(set)
    for r in rows:
        where[r["order_key"]].add(r["partition"])
    assert all(len(p) == 1 for p in where.values())
    assert {r["partition"] for r in rows} <= set(range(8))


def test_scatter_is_even_and_repeatable(spark, sf001):
    a = partitions.scatter_random(spark, sf001).groupBy("partition").count().collect()
    b = partitions.scatter_random(spark, sf001).groupBy("partition").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    total = sum(r["count"] for r in a)
    assert len(a) == 4 and all(0.2 <= r["count"] / total <= 0.3 for r in a)


def test_rebalance_is_round_robin(spark, sf001):
    sizes = [r["count"] for r in partitions.rebalance_round_robin(spark, sf001).groupBy("partition").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


def test_resize_down_and_up(spark, sf001):
    rows, multiset = _placement(partitions.resize_partitions_down(spark, sf001))
    assert multiset == _input(spark, sf001) and {r["partition"] for r in rows} == {0, 1}
    up = partitions.resize_partitions_up(spark, sf001)
    sizes = {r["partition"]: r["count"] for r in up.groupBy("partition").count().collect()}
    assert set(sizes) == {0, 1, 2, 3}
    assert abs(sizes[0] - sizes[1]) <= 1 and abs(sizes[2] - sizes[3]) <= 1


def test_resize_up_keeps_input_partitions_apart(spark):
    df = spark.range(100).repartition(2).withColumn("src", F.spark_partition_id())
    rows = with_partition(resize_up(df, 2, 2)).collect()
    assert all(r["partition"] // 2 == r["src"] for r in rows)


def test_partition_job_and_report(spark, sf001):
    rows = partitions.partition_job(spark, sf001).collect()
    where = defaultdict(set)
    for r in rows:
        where[r["event_id"]].add(r["partition"])
    assert all(len(p) == 1 for p in where.values())
    report = partitions.partition_report(spark, sf001).collect()
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    assert [x["partition"] for x in sorted(report)] == list(range(8))
    assert sum(x["row_count"] for x in report) == r.count()
    assert sum(x["key_count"] for x in report) == r.select("sensor_key").distinct().count()


def test_quantiles_within_rank_error(spark, sf001):
    got = {x["sensor_key"]: x for x in readings.approx_reading_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    for x in spark.read.parquet(f"{sf001}/readings.parquet").where("reading is not null") \
            .select("reading_id", "sensor_key", "reading").distinct().collect():
        values[x["sensor_key"]].append(x["reading"])
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        c = len(vs)
        assert got[key]["readings"] == c
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[key][name]]
            assert any(abs(r - math.ceil(q * c)) <= 0.01 * c + 1 for r in ranks)


def test_distinct_estimates_within_five_percent(spark, sf001):
    r = spark.read.parquet(f"{sf001}/readings.parquet").select("reading_id", "sensor_key", "recorded_at").distinct()
    exact = {x[0]: x[1] for x in r.groupBy(F.date_trunc("hour", "recorded_at")).agg(F.count_distinct("sensor_key")).collect()}
    for x in readings.approx_distinct_sensors_per_hour(spark, sf001).collect():
        assert abs(x["distinct_sensors"] - exact[x["window_start"]]) <= 0.05 * exact[x["window_start"]]
    words = text.tokenize_lines(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line_id", "arrived_at").distinct()
    w = words.join(lines, "line_id").groupBy(F.date_trunc("hour", "arrived_at").alias("h")).agg(
        F.count_distinct("word").alias("d"), F.count(F.lit(1)).alias("n"))
    exact_w = {x["h"]: (x["n"], x["d"]) for x in w.collect()}
    for x in text.approx_distinct_words_per_hour(spark, sf001).collect():
        n, d = exact_w[x["window_start"]]
        assert x["words"] == n and abs(x["distinct_words"] - d) <= 0.05 * d


def test_heavy_words(spark, sf001):
    counts = {x["word"]: x["count"] for x in text.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {x["word"]: x["est_count"] for x in text.approx_heavy_words(spark, sf001).collect()}
    for word, c in counts.items():
        if c >= 0.005 * total:
            assert word in got
        if c < 0.004 * total:
            assert word not in got
    assert all(abs(est - counts[w]) <= 0.02 * counts[w] for w, est in got.items())
