"""Streaming jobs over order events and the rules that change while the events arrive.

Each job gets both tables in order of time, a slice at a time, and stops after
each slice; it goes on from what it has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.rules import match_events
from eddy.plans.rules import FOLLOW_UP_DELAY, MATCH_COLUMNS
from eddy.sources.tables import SCHEMAS
from eddy.streaming.alerts import AlertBuffers, read_alerts
from eddy.streaming.rules import (flush_follow_ups, read_matches, run_follow_ups, run_holds, run_live_follow_ups,
                                  run_with_rules)
from eddy.streaming.runner import JobFolders, replay, replay_in_order, replay_table

ORDERS_PER_ALERT = 3
TIMES = {"rule_updates": "changed_at", "order_events": "event_ts"}

_LIMIT = r"(?s)^limit:([0-9]{1,9})(?:;.*)?\z"
_ORDER = r"(?s)^qty=([0-9]{1,9});price=([0-9]{1,9}\.[0-9]{2})(?:;.*)?\z"


def _streams(spark: SparkSession, rules: str, events: str) -> tuple[DataFrame, DataFrame]:
    return replay(spark, rules, SCHEMAS["rule_updates"]), replay(spark, events, SCHEMAS["order_events"])


def _followed(spark: SparkSession, base_dir: str, name: str) -> tuple[JobFolders, DataFrame]:
    """Folders of a job that has followed up all matches, and the follow-ups."""
    folders = JobFolders.fresh(spark, name)
    replay_in_order(spark, base_dir, TIMES, lambda rules, events: run_follow_ups(*_streams(spark, rules, events), folders, FOLLOW_UP_DELAY))
    return folders, flush_follow_ups(spark, folders)


def rule_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events matched to the rule then in force for their key; follow-ups are written beside the matches."""
    folders, _ = _followed(spark, base_dir, "rule-match-job")
    return read_matches(spark, folders)


def stream_rule_follow_ups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two seconds of event time after each streamed match: the rule table as it stands then."""
    return _followed(spark, base_dir, "rule-follow-ups")[1]


def live_rule_follow_ups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two seconds of wall-clock time after each match was handled: the rule table as received by then."""
    rules, events = (replay_table(spark, base_dir, name) for name in TIMES)
    return run_live_follow_ups(rules, events, JobFolders.fresh(spark, "live-follow-ups"), FOLLOW_UP_DELAY)


def orders_at_limit(rules: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose ``amount`` reaches the ``limit`` that a rule sets for their key at their time.

    A rule sets a limit by ``limit:N``, an order tells its amount by
    ``qty=N;price=P``; anything may follow after a semicolon. Other rules and
    orders have none.
    """
    x = match_events(rules, events, keep=[*MATCH_COLUMNS, "payload"])
    number = lambda column, pattern, group, kind: F.nullif(F.regexp_extract(column, pattern, group), F.lit("")).cast(kind)
    amount = number("payload", _ORDER, 1, "decimal(9,0)") * number("payload", _ORDER, 2, "decimal(11,2)")
    x = x.withColumns({"amount": amount.cast("decimal(20,2)"), "limit": number("rule_value", _LIMIT, 1, "long")})
    return x.where(F.col("amount") >= F.col("limit")).select(*MATCH_COLUMNS, "amount", "limit")


def run_order_alerts(spark: SparkSession, rules: str, events: str, folders: JobFolders) -> DataFrame:
    """Alert on every third order of a key at its limit, from the files at ``rules`` and ``events``; resumes from its checkpoint."""
    buffers = AlertBuffers(folders, keys=["order_key"], value="amount", time="event_ts", tiebreak="event_id", n=ORDERS_PER_ALERT,
                           payload=["amount", "limit"])
    run_with_rules(*_streams(spark, rules, events), folders,
                   lambda changes, new, batch_id: buffers.add(orders_at_limit(changes, new), batch_id))
    values = lambda name: F.transform("members", lambda m: m[name])
    return read_alerts(spark, folders).select("order_key", "alert_no", values("event_id").alias("event_ids"), values("amount").alias("amounts"),
                                              values("limit").alias("limits"), "fired_at")


def order_limit_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order key, an alert on every third order whose amount reaches the limit then set for the key."""
    folders = JobFolders.fresh(spark, "order-limit-alerts")
    return replay_in_order(spark, base_dir, TIMES, lambda rules, events: run_order_alerts(spark, rules, events, folders))


def order_hold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed while their key is on hold wait until a rule change lifts the hold; all others go at once."""
    folders = JobFolders.fresh(spark, "order-holds")
    return replay_in_order(spark, base_dir, TIMES, lambda rules, events: run_holds(*_streams(spark, rules, events), folders)).select(
        "event_id", "event_ts", "order_key", "payload", "hold_seq", "dispatched_at")
