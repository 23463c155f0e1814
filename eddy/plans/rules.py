"""Order events matched against the rule changelog; rule snapshots, history and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.lookup import single_map
from eddy.operators.rules import (distinct_changes, events_with_rule, follow_ups, match_events,
                                  per_window_matches, rule_history as history, snapshot_at)
from eddy.session import new_folder
from eddy.sources.snapshots import VersionedTable
from eddy.sources.tables import load_table

#: Instant of the rule snapshot queries.
AS_OF = dt.datetime(2026, 5, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
FOLLOW_UP_DELAY = "2 seconds"
MATCH_COLUMNS = ["event_id", "event_ts", "order_key"]


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_changes(load_table(spark, base_dir, "rule_updates"))


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "order_events")


def rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order event with the rule in force for its key at its own time."""
    return match_events(_rules(spark, base_dir), _events(spark, base_dir), keep=MATCH_COLUMNS)


def rule_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events whose key already had a rule when the event happened."""
    return events_with_rule(_rules(spark, base_dir), _events(spark, base_dir))


def rule_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every rule change."""
    return history(load_table(spark, base_dir, "rule_updates"))


def rule_follow_ups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two seconds after each match: rule table version, size and the matched key's value."""
    rules = _rules(spark, base_dir).checkpoint()
    matches = match_events(rules, _events(spark, base_dir), keep=MATCH_COLUMNS).checkpoint()
    return follow_ups(rules, matches, delay=FOLLOW_UP_DELAY)


def matched_events_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-matched events and distinct matched values per key and minute."""
    matches = match_events(_rules(spark, base_dir), _events(spark, base_dir), keep=MATCH_COLUMNS)
    return per_window_matches(matches)


def rule_snapshot_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule table as it stood at :data:`AS_OF`."""
    return snapshot_at(load_table(spark, base_dir, "rule_updates"), AS_OF)


def rule_snapshot_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule table at :data:`AS_OF` as one key-to-value map, with its version."""
    rules = load_table(spark, base_dir, "rule_updates")
    snap = snapshot_at(rules, AS_OF)
    return single_map(snap, "rule_key", "rule_value", extra=[F.max("rule_seq").alias("version")],
                      name="rules")


def rule_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the changelog into a persisted current-rule table, in two batches plus a repeat.

    Changes up to :data:`AS_OF` are merged first, then the rest, then the rest
    again; the repeat leaves the table unchanged.
    """
    rules = load_table(spark, base_dir, "rule_updates")
    table = VersionedTable(spark, new_folder(spark, "rule-table"), key="rule_key", order=["rule_seq"])
    early = rules.where(F.col("changed_at") <= F.lit(AS_OF))
    late = rules.where(F.col("changed_at") > F.lit(AS_OF))
    table.merge(early)
    table.merge(late)
    table.merge(late)
    return table.current().select("rule_key", "rule_value", "rule_seq", "changed_at")
