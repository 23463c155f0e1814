"""Stream jobs over a table stored as files in no order, one file per micro-batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.plans import alerts, readings, rules, stream_alerts, stream_rules, streams, text
from eddy.plans.catalog import QUERIES
from eddy.plans.reference_sql import reference_sql
from tests.oracle import diff, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def shuffled(spark, data_root, tmp_path_factory):
    """The stream tables of the smallest folder, each as four files by a hash of its id."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name, key in (("readings", "reading_id"), ("text_lines", "line_id"), ("order_events", "event_id"), ("rule_updates", "rule_seq")):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(4, F.xxhash64(key)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (streams.stream_word_count, text.word_count),
        (streams.stream_tumbling_counts, readings.tumbling_counts),
    ],
)
def test_stream_equals_batch(spark, shuffled, stream, batch):
    got, want = stream(spark, shuffled, max_files_per_trigger=1), batch(spark, shuffled)
    columns = sorted(set(got.columns) & set(want.columns))
    rows = lambda df: sorted(map(str, df.select(columns).collect()))
    assert rows(got) == rows(want) != []


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (stream_alerts.stream_keyed_alerts, alerts.keyed_alerts),
        (stream_alerts.stream_expiring_alerts_by_batches, alerts.expiring_keyed_alerts),
        (stream_alerts.keyed_alert_job, alerts.expiring_keyed_alerts),
        (stream_alerts.global_alert_job, alerts.global_alerts),
        (stream_alerts.stream_sharded_global_alerts, alerts.sharded_global_alerts),
        (streams.socket_word_count_job, text.windowed_word_count),
        (stream_rules.rule_match_job, rules.rule_match),
        (stream_rules.stream_rule_follow_ups, rules.rule_follow_ups),
    ],
)
def test_ordered_job_equals_batch(spark, shuffled, stream, batch):
    got, want = stream(spark, shuffled), batch(spark, shuffled)
    columns = sorted(set(got.columns) & set(want.columns))
    rows = lambda df: sorted(map(str, df.select(columns).collect()))
    assert rows(got) == rows(want) != []


def test_readings_behind_the_watermark_are_dropped(spark, shuffled):
    total = lambda df: df.agg(F.sum("readings")).first()[0]
    kept, every = total(streams.watermarked_tumbling_counts(spark, shuffled)), total(readings.tumbling_counts(spark, shuffled))
    assert 0.9 * every < kept < every


@pytest.mark.parametrize("name", [ "order_limit_alert_job", "order_hold_job"])
def test_ordered_job_equals_reference_sql(spark, shuffled, name):
    con = duck(shuffled, "/*.parquet")
    got, want = spark_rows(QUERIES[name](spark, shuffled)), duck_rows(con, reference_sql(name))
    assert got == want != {}, diff(got, want)
