"""Users whose consecutive actions follow a pattern, while the table of patterns changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.patterns import newest_per_key, pattern_matches
from eddy.sources.tables import SCHEMAS
from eddy.streaming.parts import BATCH_COLUMN, Arrivals, BatchTable
from eddy.streaming.runner import JobFolders, drain, replay, replay_in_order

#: Changes of the pattern table: name, time of the change (none: from the start), kinds of action in order.
PATTERNS = [
    ("bought", None, ["view", "click", "purchase"]),
    ("trouble", None, ["error", "error"]),
    ("trouble", dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc), ["error", "error", "error"]),
]
ACTION = ["user_id", "ts", "event_id", "event_type"]
MATCHES = "user_id long, pattern string, matched_at timestamp, event_id long, event_ids array<long>"


def run_action_patterns(spark: SparkSession, source: str, folders: JobFolders, patterns: list[tuple] = PATTERNS) -> DataFrame:
    """Find patterns in the event files at ``source``; resumes from its checkpoint.

    The job keeps the last actions of each user. ``patterns`` are shared by all
    users; a run may bring new ones, which see up to as many earlier actions as
    the longest pattern of the runs before had.
    """
    longest = max(len(types) for _, _, types in patterns)
    table = spark.createDataFrame(patterns, "pattern string, changed_at timestamp, types array<string>")
    events = replay(spark, source, SCHEMAS["events"]).withColumn("ts", F.col("ts").cast("timestamp")).select(*ACTION).dropna()
    found, last = BatchTable(spark, f"{folders.output}/matches", MATCHES), BatchTable(spark, f"{folders.output}-last", events.schema)
    taken = Arrivals(f"{folders.output}-arrived", ACTION, "ts")

    def each(batch: DataFrame, batch_id: int) -> None:
        actions = taken.take(batch, batch_id).withColumn("new", F.lit(True)).union(last.of(batch_id - 1).withColumn("new", F.lit(False)))
        matches = pattern_matches(actions, table, key="user_id", time="ts", row_id="event_id", kind="event_type", longest=longest)
        found.write(matches.where("new").withColumnRenamed("ids", "event_ids"), batch_id)
        last.write(newest_per_key(actions, "user_id", ACTION[1:], longest - 1), batch_id)

    drain(events.writeStream.foreachBatch(each), folders.checkpoint)
    return found.all().drop(BATCH_COLUMN)


def action_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches of all patterns in the events of each user, each written once."""
    folders = JobFolders.fresh(spark, "action-patterns")
    return replay_in_order(spark, base_dir, {"events": "ts"}, lambda source: run_action_patterns(spark, source, folders), span="16 days")
