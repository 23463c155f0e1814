"""Jobs that stop, and go on when new files have come: nothing is lost, nothing comes twice."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eddy.plans import alerts, text
from eddy.plans.stream_alerts import run_global_alerts
from eddy.plans.stream_rules import run_order_alerts
from eddy.plans.streams import run_word_count
from eddy.session import new_folder
from eddy.sources.tables import SCHEMAS
from eddy.streaming.rules import flush_follow_ups, run_follow_ups, run_live_follow_ups
from eddy.streaming.runner import JobFolders, replay

T0 = dt.datetime(2026, 5, 4)
#: Instants within the week, not at the end of any window.
CUTS = ("2026-05-05 07:31:02.5", "2026-05-08 19:00:03.1")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted(map(str, df.collect()))


def fed_in_parts(spark, data_root, name, run):
    """Runs a job each time that another part of a table has arrived, by its column ``arrived_at``; its results."""
    table, source = spark.read.schema(SCHEMAS[name]).parquet(f"{data_root}/sf0.001/{name}.parquet"), new_folder(spark, name)
    folders, results, begin = JobFolders.fresh(spark, "resumed"), [], "2026-01-01"
    for end in (*CUTS, "2027-01-01"):
        table.where((F.col("arrived_at") >= begin) & (F.col("arrived_at") < end)).write.mode("append").parquet(source)
        results.append(rows(run(spark, source, folders)))
        begin = end
    # A run without anything new changes nothing.
    assert rows(run(spark, source, folders)) == results[-1]
    return results


def test_the_shared_buffer_survives_a_stop(spark, data_root):
    first, second, last = fed_in_parts(spark, data_root, "readings", run_global_alerts)
    assert last == rows(alerts.global_alerts(spark, f"{data_root}/sf0.001"))
    assert set(first) < set(second) < set(last)


def test_open_windows_are_replaced_by_full_ones(spark, data_root):
    *_, last = fed_in_parts(spark, data_root, "text_lines", run_word_count)
    want = text.windowed_word_count(spark, f"{data_root}/sf0.001")
    assert [line.split(", text=")[0] for line in last] == [line.split(", text=")[0].rstrip(")") for line in rows(want)]


def _staged(spark, name, data):
    """Writes made-up rows as one more file of table ``name``."""
    def add(path, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
    path = new_folder(spark, name)
    add(path, data)
    return path, lambda rows: add(path, rows)


def test_a_change_between_match_and_follow_up_shows(spark):
    rules, change = _staged(spark, "rule_updates", [(1, at(0), "a", "old")])
    events, order = _staged(spark, "order_events", [(1, at(10), "a", None)])
    folders = JobFolders.fresh(spark, "follow-ups")

    def run():
        run_follow_ups(replay(spark, rules, SCHEMAS["rule_updates"]), replay(spark, events, SCHEMAS["order_events"]), folders)
        return {(r.order_key, r.fire_ts, r.rules_version, r.rule_count, r.rule_value) for r in flush_follow_ups(spark, folders).collect()}

    assert run() == {("a", at(12), 1, 1, "old")}  # as things stand when the input ends
    change([(2, at(11), "a", "new"), (3, at(12.5), "b", "late")])
    assert run() == {("a", at(12), 2, 1, "new")}
    order([(2, at(20), "b", None), (1, at(10), "a", None)])
    assert run() == {("a", at(12), 2, 1, "new"), ("b", at(22), 3, 2, "late")}


def test_limits_change_while_orders_arrive(spark):
    rules, change = _staged(spark, "rule_updates", [(1, at(0), "a", "limit:10"), (2, at(0), "b", "limit:5;note")])
    order = lambda i, t, key, payload: (i, at(t), key, payload)
    events, add = _staged(spark, "order_events", [order(1, 1, "a", "qty=2;price=5.00"), order(2, 2, "a", "qty=1;price=9.99"), order(3, 3, "b", "qty=1;price=7.00;x")])
    folders = JobFolders.fresh(spark, "limits")
    run = lambda: {(r.order_key, r.alert_no): (r.event_ids, [str(x) for x in r.amounts], r.limits) for r in run_order_alerts(spark, rules, events, folders).collect()}
    assert run() == {}
    change([(3, at(5), "a", "limit:3"), (4, at(5), "b", None)])
    add([order(4, 4, "a", "qty=1;price=3.50"), order(5, 6, "a", "qty=1;price=3.50"), order(6, 7, "b", "qty=9;price=9.00"), order(1, 1, "a", "qty=2;price=5.00")])
    assert run() == {}
    add([order(7, 8, "a", "qty=3;price=1.00\n"), order(8, 9, "a", "qty=3;price=1.00;\n")])
    assert run() == {("a", 0): ([1, 5, 8], ["10.00", "3.50", "3.00"], [10, 3, 3])}


def test_live_follow_ups_read_the_rules_when_their_timer_fires(spark):
    rules, change = _staged(spark, "rule_updates", [(1, at(0), "a", "old")])
    events, _ = _staged(spark, "order_events", [(1, at(10), "a", None)])
    folders, result = JobFolders.fresh(spark, "live"), []

    def run():
        streams = replay(spark, rules, SCHEMAS["rule_updates"]), replay(spark, events, SCHEMAS["order_events"])
        result.extend(run_live_follow_ups(*streams, folders, delay="20 seconds").collect())

    job = threading.Thread(target=run)
    job.start()
    deadline = time.monotonic() + 60
    while time.monotonic() < deadline:  # until the match is handled and its timer runs
        try:
            if spark.read.parquet(f"{folders.output}-pending").count():
                break
        except AnalysisException:
            time.sleep(0.2)
    change([(2, at(99), "a", "new")])
    job.join(90)
    assert [(r.order_key, r.rules_version, r.rule_value) for r in result] == [("a", 2, "new")]


@pytest.fixture(autouse=True, scope="module")
def _few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
