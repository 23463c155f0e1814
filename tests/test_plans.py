"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from eddy.plans import alerts, people, rules, text


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_lookup_broadcasts_the_checked_dimension(spark, sf001):
    plan = plan_text(people.enriched_probes(spark.read.parquet(f"{sf001}/people.parquet"),
                                            spark.read.parquet(f"{sf001}/name_probes.parquet")))
    assert "BroadcastHashJoin" in plan


def test_threshold_reaches_the_scan(spark, sf001):
    plan = plan_text(alerts.keyed_alerts(spark, sf001))
    assert "GreaterThanOrEqual(reading,100)" in plan
    assert "ReadSchema: struct<reading_id:bigint,sensor_key:string,reading:bigint,arrived_at:timestamp>" in plan


def test_global_alerts_spread_hits_by_time_bucket(spark, sf001):
    plan = plan_text(alerts.global_alerts(spark, sf001))
    assert "GreaterThan(reading,100)" in plan
    hit_exchanges = [line for line in plan.splitlines() if "hashpartitioning(_bucket" in line]
    assert hit_exchanges, "hits must be partitioned by time bucket"
    # The only single-partition exchange is the per-bucket summary, above an aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line and "Arguments" in line:
            assert any("Aggregate" in x for x in lines[max(0, i - 40):i])


def test_rule_match_scans_by_key_and_bucket(spark, sf001):
    plan = plan_text(rules.rule_match(spark, sf001))
    assert any("hashpartitioning(_key" in line and "_bucket" in line for line in plan.splitlines())


def test_both_branches_of_the_rule_scan_share_a_shuffle(spark, sf001):
    matches = rules.rule_match(spark, sf001)
    matches.collect()
    final = plan_text(matches).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_follow_up_times_are_shuffled_for_the_scans_alone(spark, sf001):
    plan = plan_text(rules.rule_follow_ups(spark, sf001))
    assert "hashpartitioning(_bucket" in plan and "hashpartitioning(order_key" not in plan


def test_windows_are_sent_lines_and_not_words(spark, sf001):
    counts = text.windowed_word_count(spark, sf001)
    counts.collect()
    final = plan_text(counts, "simple").split("== Initial Plan ==")[0]
    assert re.search(r"hashpartitioning\(window_start#\d+, \d+\)", final)
    assert not re.search(r"hashpartitioning\([^)]*word#", final)
