"""Order events and the rules that change while they arrive, as two streams of one job.

Every micro-batch takes what has come on either stream. Rule changes go to a
log that all keys share; events are then handled with every change received so
far, by the batch operators of :mod:`eddy.operators.rules`. A change that comes
after an event was handled never matches that event anew.

What must wait -- a report that is due later, an order on hold -- is kept as a
table of pending rows from one micro-batch to the next. So a wait may span any
number of micro-batches and restarts, and sees all changes that come meanwhile.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import micros_of
from eddy.operators.rules import dispatched, follow_up_times, match_events, report_rules, rule_table
from eddy.streaming.parts import BATCH_COLUMN, Arrivals, BatchTable
from eddy.streaming.runner import JobFolders, drain

MATCH_COLUMNS = ["event_id", "event_ts", "order_key"]
MATCHES = "event_id long, event_ts timestamp, order_key string, rule_seq long, rule_value string"
TIMERS = "order_key string, fire_ts timestamp"
FOLLOW_UPS = f"{TIMERS}, rules_version long, rule_count long, rule_value string"
ORDERS = "event_id long, event_ts timestamp, order_key string, payload string, hold_seq long, dispatched_at timestamp"

#: Gets all rule changes so far, the new events and the micro-batch's id.
Handler = Callable[[DataFrame, DataFrame, int], None]


def _together(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Both streams as one, whose rows hold either a change or an event."""
    changes, events = changes.select(F.struct("*").alias("change")), events.select(F.struct("*").alias("event"))
    return changes.unionByName(events, allowMissingColumns=True)


def _on_each(spark: SparkSession, changes: DataFrame, events: DataFrame, folders: JobFolders, handle: Handler) -> Callable[[DataFrame, int], None]:
    """Takes a micro-batch of both streams apart, stores what is new and lets ``handle`` do the rest."""
    log = BatchTable(spark, f"{folders.output}-changes", changes.schema)
    taken = Arrivals(f"{folders.output}-arrived", "event_id", "event_ts")

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.where(F.col("change").isNotNull()).select("change.*"), batch_id)
        handle(log.all(batch_id), taken.take(batch.where(F.col("event").isNotNull()).select("event.*"), batch_id), batch_id)

    return each


def run_with_rules(changes: DataFrame, events: DataFrame, folders: JobFolders, handle: Handler) -> None:
    """Drain both streams; ``handle`` gets every event once, with the changes received up to then."""
    each = _on_each(changes.sparkSession, changes, events, folders, handle)
    drain(_together(changes, events).writeStream.foreachBatch(each), folders.checkpoint)


def _latest(changes: DataFrame, events: DataFrame, batch_id: int) -> int:
    """Latest time in a micro-batch, in microseconds."""
    times = changes.where(F.col(BATCH_COLUMN) == batch_id).select(F.unix_micros("changed_at").alias("t"))
    return times.union(events.select(F.unix_micros("event_ts"))).agg(F.max("t")).first()[0] or 0


def _reports(spark: SparkSession, folders: JobFolders) -> BatchTable:
    return BatchTable(spark, f"{folders.output}/follow_ups", FOLLOW_UPS)


def run_follow_ups(changes: DataFrame, events: DataFrame, folders: JobFolders, delay: str = "2 seconds") -> None:
    """Match events to rules, and report the rule table ``delay`` after each match.

    A report is made in the first micro-batch that reaches its time. Those that
    still wait when the input ends are left to :func:`flush_follow_ups`, or to a
    later run, which goes on from here.
    """
    spark = changes.sparkSession
    matches, reports = BatchTable(spark, f"{folders.output}/matches", MATCHES), _reports(spark, folders)
    pending = BatchTable(spark, f"{folders.output}-pending", TIMERS)

    def handle(rules: DataFrame, new: DataFrame, batch_id: int) -> None:
        matched = matches.write(match_events(rules, new, keep=MATCH_COLUMNS), batch_id)
        timers = pending.of(batch_id - 1).union(follow_up_times(matched, delay)).distinct()
        due = F.unix_micros("fire_ts") <= _latest(rules, new, batch_id)
        pending.write(timers.where(~due), batch_id)
        reports.write(report_rules(rules, timers.where(due)), batch_id)

    run_with_rules(changes, events, folders, handle)


def flush_follow_ups(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Make the reports that wait at the end of input, as things stand; returns all.

    A later run makes them again, with the changes that have come meanwhile.
    """
    waiting, received = BatchTable(spark, f"{folders.output}-pending", TIMERS).newest(), spark.read.parquet(f"{folders.output}-changes")
    report_rules(received, waiting).write.mode("overwrite").parquet(f"{folders.output}-last_follow_ups")
    return read_follow_ups(spark, folders)


def read_matches(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """All matches written by the job, one per event."""
    return BatchTable(spark, f"{folders.output}/matches", MATCHES).all().drop(BATCH_COLUMN)


def read_follow_ups(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """One follow-up per key and time: the first that was made, those of the end of input after all others."""
    last = spark.read.schema(FOLLOW_UPS).parquet(f"{folders.output}-last_follow_ups")
    rows = _reports(spark, folders).all().union(last.withColumn(BATCH_COLUMN, F.lit((1 << 63) - 1)))
    first = F.min(F.struct(BATCH_COLUMN, "rules_version", "rule_count", "rule_value"))
    return (rows.groupBy("order_key", "fire_ts").agg(first.alias("_f"))
            .select("order_key", "fire_ts", "_f.rules_version", "_f.rule_count", "_f.rule_value"))


def run_live_follow_ups(changes: DataFrame, events: DataFrame, folders: JobFolders, delay: str = "2 seconds") -> DataFrame:
    """Report the rule table ``delay`` of wall-clock time after each match was handled, as received by then.

    The job runs on until nothing new comes and nothing is due. A row of its own
    in each second keeps the micro-batches coming while timers are pending.
    Returns the reports.
    """
    spark, busy = changes.sparkSession, [True]
    pending, reports = BatchTable(spark, f"{folders.output}-pending", TIMERS), _reports(spark, folders)

    def handle(rules: DataFrame, new: DataFrame, batch_id: int) -> None:
        now = int(time.time() * 1_000_000)
        matched = match_events(rules, new, keep=MATCH_COLUMNS)
        timers = matched.select("order_key", F.timestamp_micros(F.lit(now + micros_of(delay))).alias("fire_ts")).distinct()
        due = F.unix_micros("fire_ts") <= now
        before = pending.of(batch_id - 1)
        waiting = pending.write(before.where(~due).union(timers), batch_id)
        reports.write(rule_table(rules, before.where(due)), batch_id)
        busy[0] = not (waiting.isEmpty() and new.isEmpty())

    rows = _together(changes, events)
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in rows.schema]
    each = _on_each(spark, changes, events, folders, handle)
    drain(rows.union(ticks.select(*nothing)).writeStream.foreachBatch(each), folders.checkpoint, every="1 second", done=lambda: not busy[0])
    return reports.all().drop(BATCH_COLUMN)


def run_holds(changes: DataFrame, events: DataFrame, folders: JobFolders, hold: str = "hold:") -> DataFrame:
    """Pass orders on at once, or when their key is no longer on hold; returns all with their time of dispatch.

    A key is on hold while its rule's value begins with ``hold``. Orders that
    wait are dispatched in the micro-batch that brings the change, whether or
    not it brings an order of that key. ``dispatched_at`` is null for orders
    that still wait.
    """
    orders = BatchTable(changes.sparkSession, f"{folders.output}/orders", ORDERS)
    waits = F.col("dispatched_at").isNull()

    def handle(rules: DataFrame, new: DataFrame, batch_id: int) -> None:
        waiting = orders.of(batch_id - 1).where(waits).select(*new.columns)
        orders.write(dispatched(rules, new.unionByName(waiting), hold), batch_id)

    run_with_rules(changes, events, folders, handle)
    return orders.all().where(~waits).drop(BATCH_COLUMN).union(orders.newest().where(waits))
