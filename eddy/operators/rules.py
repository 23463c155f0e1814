"""A rule table that changes over time, matched against keyed events.

The rule table is an append-only changelog of upserts ``(key, seq, ts, value)``:
a change sets its key's value (a null value is a value) and nothing is ever
deleted. The rule in force for key ``k`` at time ``t`` is the change to ``k``
with ``ts <= t`` and the highest ``seq`` (so a change applies to events at its
own instant, and ``seq`` breaks ties between changes at one instant).

Matching is an as-of join done as one ordered scan: changes and events of a
key are unioned, ordered by time (changes before events on a tie) and the
latest change is carried forward onto each event with
:func:`eddy.operators.scan.running_values`. Each key is cut into time buckets,
so a hot key or a key that changes often never lands in one task, and no
event is ever paired with more than the one change in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, floor_time, plus
from eddy.operators.scan import drop_repeats, grouped, next_values, running_values

BUCKET = "1 hour"


def distinct_changes(rules: DataFrame) -> DataFrame:
    """One row per change: repeated deliveries (identical rows) count once; a hash aggregate."""
    return rules.distinct()


def rule_history(rules: DataFrame, *, key: str = "rule_key", seq: str = "rule_seq", ts: str = "changed_at",
                 value: str = "rule_value", bucket: str = "1 hour") -> DataFrame:
    """Validity interval of every change: ``seq, key, value, valid_from, valid_to``.

    ``valid_to`` is the time of the key's next change, or null for the latest.
    The interval ``[valid_from, valid_to)`` is empty when the next change has
    the same time.
    """
    x = rules.withColumn("_bucket", bucket_index(F.col(ts), bucket))
    x = drop_repeats(grouped(x, [key], "_bucket"), [key], "_bucket", [ts, seq], [seq])
    x = next_values(x, [key], "_bucket", [ts, seq], firsts={"valid_to": F.col(ts)})
    return x.select(seq, key, value, F.col(ts).alias("valid_from"), "valid_to")


def _tagged(rules: DataFrame, events: DataFrame, rule_key: str, rule_seq: str, rule_ts: str, rule_value: str,
            event_key: str, event_ts: str, event_id: str, keep: Sequence[str]) -> DataFrame:
    """Changes (kind 0) and events (kind 1) of each key in one frame, ordered by (ts, kind, seq)."""
    r = rules.select(F.col(rule_key).alias("_key"), F.col(rule_ts).alias("_ts"), F.lit(0).alias("_kind"),
                     F.col(rule_seq).alias("_seq"),
                     F.struct(F.col(rule_seq).alias("rule_seq"), F.col(rule_value).alias("rule_value")).alias("_rule"))
    e = events.select(F.col(event_key).alias("_key"), F.col(event_ts).alias("_ts"), F.lit(1).alias("_kind"),
                      F.col(event_id).alias("_seq"), *[F.col(c) for c in keep])
    return r.unionByName(e, allowMissingColumns=True)


def rules_in_force(rules: DataFrame, probes: DataFrame, *, probe_key: str, probe_ts: str, probe_id: str,
                   keep: Sequence[str] = (), rule_key: str = "rule_key", rule_seq: str = "rule_seq",
                   rule_ts: str = "changed_at", rule_value: str = "rule_value", bucket: str = BUCKET,
                   distinct: bool = True) -> DataFrame:
    """Attach to each probe row the change in force for its key at its time (``rule`` struct, or null).

    Returns one row per probe (per distinct ``probe_id`` with ``distinct``)
    with the ``keep`` columns and ``rule = struct(rule_seq, rule_value)``.
    """
    keep = [c for c in dict.fromkeys([*keep])]
    # What orders the scan isn't shuffled a second time as a column to keep. With nothing else to keep,
    # both branches of the scan need the same columns and share one shuffle.
    ordering = {probe_id: "_seq", probe_ts: "_ts", probe_key: "_key"}
    u = _tagged(rules, probes, rule_key, rule_seq, rule_ts, rule_value, probe_key, probe_ts, probe_id,
                [c for c in keep if c not in ordering])
    u = u.withColumn("_bucket", bucket_index(F.col("_ts"), bucket))
    u = grouped(u, ["_key"], "_bucket")
    if distinct:
        u = drop_repeats(u, ["_key"], "_bucket", ["_ts", "_kind", "_seq"], ["_kind", "_seq"])
    u = running_values(u, ["_key"], "_bucket", ["_ts", "_kind", "_seq"], lasts={"rule": F.col("_rule")})
    return u.where(F.col("_kind") == 1).select(*[F.col(ordering.get(c, c)).alias(c) for c in keep], "rule")


def match_events(rules: DataFrame, events: DataFrame, *, key: str = "order_key", ts: str = "event_ts",
                 event_id: str = "event_id", keep: Sequence[str] = ("event_id", "event_ts", "order_key"),
                 bucket: str = BUCKET) -> DataFrame:
    """Events whose key has a rule in force at the event's time, with that rule's seq and value."""
    m = rules_in_force(rules, events, probe_key=key, probe_ts=ts, probe_id=event_id, keep=keep, bucket=bucket)
    return m.where(F.col("rule").isNotNull()).select(*keep, "rule.rule_seq", "rule.rule_value")


def known_from(rules: DataFrame, *, key: str = "rule_key", ts: str = "changed_at") -> DataFrame:
    """First change time of every rule key: one row per key (``key, known_from``)."""
    return rules.groupBy(key).agg(F.min(ts).alias("known_from"))


def events_with_rule(rules: DataFrame, events: DataFrame, *, key: str = "order_key", ts: str = "event_ts",
                     event_id: str = "event_id", rule_key: str = "rule_key") -> DataFrame:
    """Events whose key already had a rule at the event's time (a semi-join on first change time).

    The rule side has one row per key, so an event meets at most one row.
    """
    first = known_from(rules, key=rule_key).withColumnRenamed(rule_key, "_rk")
    joined = events.join(first, (F.col(key) == F.col("_rk")) & (F.col(ts) >= F.col("known_from")), "left_semi")
    # Repeated deliveries are identical rows: a hash distinct drops them.
    return joined.distinct()


def follow_up_times(matches: DataFrame, delay: str, *, key: str = "order_key", ts: str = "event_ts") -> DataFrame:
    """When the rule table is to be reported: ``delay`` after each match (``fire_ts``), with repeats."""
    return matches.select(key, plus(F.col(ts), delay).alias("fire_ts"))


def follow_ups(rules: DataFrame, matches: DataFrame, *, delay: str = "2 seconds", key: str = "order_key",
               ts: str = "event_ts", bucket: str = BUCKET) -> DataFrame:
    """The whole rule table as it stands ``delay`` after each match."""
    return report_rules(rules, follow_up_times(matches, delay, key=key, ts=ts), key=key, bucket=bucket)


def report_rules(rules: DataFrame, timers: DataFrame, *, key: str = "order_key", rule_key: str = "rule_key",
                 rule_seq: str = "rule_seq", rule_ts: str = "changed_at", rule_value: str = "rule_value",
                 bucket: str = BUCKET) -> DataFrame:
    """The rule table at each timer's ``fire_ts``; repeated timers count once.

    One row per ``(key, fire_ts)``: ``rules_version`` (highest seq in
    force anywhere at ``fire_ts``), ``rule_count`` (keys with a change by then)
    and ``rule_value`` (the value in force for the timer's key at ``fire_ts``).
    The per-key value comes from a keyed as-of scan. Its rows then pass through
    one time-ordered scan with all changes, bucketed by time, which adds the
    global figures.
    """
    timers = timers.select(F.col(key).alias("_fk"), "fire_ts", F.unix_micros("fire_ts").alias("_tid"))

    per_key = rules_in_force(rules, timers, probe_key="_fk", probe_ts="fire_ts", probe_id="_tid",
                             keep=["_fk", "fire_ts"], rule_key=rule_key, rule_seq=rule_seq, rule_ts=rule_ts,
                             rule_value=rule_value, bucket=bucket)

    changes = rules.select(F.col(rule_ts).alias("_ts"), F.lit(0).alias("_kind"), F.col(rule_seq).alias("_seq"),
                           F.lit(0).alias("_new_key"))
    firsts = known_from(rules, key=rule_key, ts=rule_ts).select(
        F.col("known_from").alias("_ts"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_seq"),
        F.lit(1).alias("_new_key"))

    def with_changes(probes: DataFrame, *cols) -> DataFrame:
        probes = probes.select(F.col("fire_ts").alias("_ts"), F.lit(1).alias("_kind"),
                               F.lit(None).cast("long").alias("_seq"), F.lit(0).alias("_new_key"), *cols)
        g = changes.unionByName(firsts).unionByName(probes, allowMissingColumns=True)
        return g.withColumn("_bucket", bucket_index(F.col("_ts"), bucket))

    g = with_changes(per_key, "_fk", F.col("rule.rule_value").alias("_value")).repartition("_bucket")
    g = running_values(g, [], "_bucket", ["_ts", "_kind", "_seq"],
                       sums={"rule_count": F.col("_new_key").cast("long")},
                       lasts={"rules_version": F.col("_seq")}, summarise=with_changes(timers))
    return g.where(F.col("_kind") == 1).select(F.col("_fk").alias(key), F.col("_ts").alias("fire_ts"), "rules_version",
                                               "rule_count", F.col("_value").alias("rule_value"))


def rule_table(rules: DataFrame, timers: DataFrame) -> DataFrame:
    """The rule table after all ``rules``, for each timer: the columns of :func:`report_rules`."""
    latest = rules.groupBy("rule_key").agg(F.max(F.struct("rule_seq", "rule_value")).alias("_m"))
    figures = latest.agg(F.max("_m.rule_seq").alias("rules_version"), F.count(F.lit(1)).alias("rule_count"))
    values = latest.select(F.col("rule_key").alias("order_key"), F.col("_m.rule_value").alias("rule_value"))
    return (timers.join(values, "order_key", "left").join(F.broadcast(figures))
            .select("order_key", "fire_ts", "rules_version", "rule_count", "rule_value"))


def dispatched(rules: DataFrame, orders: DataFrame, hold: str, bucket: str = BUCKET) -> DataFrame:
    """Orders with the hold they fell under (``hold_seq``) and the time from which they may go (``dispatched_at``).

    A key is on hold while the value in force begins with ``hold``. An order
    goes at its own time, or at the first change after it that puts another
    value in force; ``dispatched_at`` is null if there is none.
    """
    keep = ["event_id", "event_ts", "order_key", "payload"]
    own = rules_in_force(rules, orders, probe_key="order_key", probe_ts="event_ts", probe_id="event_id", keep=keep, bucket=bucket)
    held = F.coalesce(F.col("rule.rule_value").startswith(hold), F.lit(False))
    own = own.withColumn("hold_seq", F.when(held, F.col("rule.rule_seq"))).drop("rule")

    # Of changes at one instant only the last is ever in force.
    changes = rules.groupBy(F.col("rule_key").alias("order_key"), F.col("changed_at").alias("event_ts"))
    changes = changes.agg(F.max_by("rule_value", "rule_seq").alias("value"))
    lifts = changes.where(~F.coalesce(F.col("value").startswith(hold), F.lit(False))).select("order_key", "event_ts", F.lit(0).alias("_kind"))
    both = own.where(F.col("hold_seq").isNotNull()).withColumn("_kind", F.lit(1)).unionByName(lifts, allowMissingColumns=True)
    both = grouped(both.withColumn("_bucket", bucket_index(F.col("event_ts"), bucket)), ["order_key"], "_bucket")
    lifted = F.when(F.col("_kind") == 0, F.col("event_ts"))
    both = next_values(both, ["order_key"], "_bucket", ["event_ts", "_kind", "event_id"], firsts={"dispatched_at": lifted})
    free = own.where(F.col("hold_seq").isNull()).withColumn("dispatched_at", F.col("event_ts"))
    return free.unionByName(both.where(F.col("_kind") == 1).select(*free.columns))


def snapshot_at(rules: DataFrame, as_of, *, key: str = "rule_key", seq: str = "rule_seq", ts: str = "changed_at",
                value: str = "rule_value") -> DataFrame:
    """The rule table at instant ``as_of``: ``key, value, seq`` of each key's change in force.

    The time filter reaches the Parquet scan; the reduction is a partial
    aggregation, so a key that changes often costs one row per task.
    """
    latest = F.max(F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))
    return (rules.where(F.col(ts) <= F.lit(as_of)).groupBy(key).agg(latest.alias("_m"))
            .select(key, F.col("_m.v").alias(value), F.col("_m.s").alias(seq)))


def per_window_matches(matches: DataFrame, *, key: str = "order_key", ts: str = "event_ts",
                       size: str = "1 minute") -> DataFrame:
    """Matched events per key and window: ``key, window_start, matches, distinct_values``."""
    return (matches.groupBy(key, floor_time(F.col(ts), size).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("matches"), F.count_distinct("rule_value").alias("distinct_values")))
