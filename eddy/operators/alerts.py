"""Threshold alerts: every ``n``-th hit of a key (or shard, or the whole stream) fires.

A *hit* is a row whose value passes a threshold (``>=`` or ``>``; null never
hits). Hits are taken in a total order -- arrival time, then id -- into a
buffer per group; when the buffer holds ``n`` hits they are emitted as one
alert and the buffer empties. Alerts never overlap and an unfinished buffer
emits nothing. With a time-to-live, a buffered hit whose time plus ``ttl`` is
at or before the current hit's time is dropped first, so an alert's hits
always span less than ``ttl``.

Batch forms number the hits with :func:`eddy.operators.scan.number_rows`
(hot groups are cut into time buckets), so each alert is assembled from the
firing row and its ``n - 1`` predecessors without a second grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index, plus
from eddy.operators.scan import drop_repeats, grouped, number_rows

#: Text that follows the key in a keyed alert's label ("exceeded the given threshold").
KEYED_LABEL_SUFFIX = "超过指定阈值"


def hits(df: DataFrame, value: str, threshold: int | float | None, inclusive: bool) -> DataFrame:
    """Rows whose ``value`` passes the threshold, or has any value if there is none; the filter reaches the Parquet scan."""
    v = F.col(value)
    if threshold is None:
        return df.where(v.isNotNull())
    passes = v >= F.lit(threshold) if inclusive else v > F.lit(threshold)
    return df.where(v.isNotNull() & passes)


def _validate(n: int) -> None:
    if n < 1:
        raise ValueError("an alert needs at least one hit (n >= 1)")


def _numbered_hits(df: DataFrame, keys: Sequence[str], value: str, time: str, tiebreak: str,
                   threshold, inclusive: bool, n: int, bucket: str, payload: Sequence[str],
                   distinct: bool) -> DataFrame:
    h = hits(df, value, threshold, inclusive).withColumn("_bucket", bucket_index(F.col(time), bucket))
    h = grouped(h, keys, "_bucket")
    if distinct:
        h = drop_repeats(h, keys, "_bucket", [time, tiebreak], [tiebreak])
    cols = list(dict.fromkeys([*payload, time, tiebreak]))
    return number_rows(h, keys, "_bucket", [time, tiebreak], pos="_pos", lookback=n - 1, payload=cols)


def _members(n: int, payload: Sequence[str], time: str, tiebreak: str) -> Column:
    """The ``n`` hits of an alert, oldest first, as structs of the payload columns."""
    cols = list(dict.fromkeys([*payload, time, tiebreak]))
    me = F.struct(*[F.col(c) for c in cols])
    return F.array(*[F.col(f"prev_{i}") for i in range(n - 1, 0, -1)], me)


def threshold_alerts(df: DataFrame, *, keys: Sequence[str] = (), value: str, time: str, tiebreak: str,
                     threshold: int | float | None = 100, inclusive: bool = True, n: int = 3,
                     ttl: str | float | None = None, payload: Sequence[str] | None = None,
                     bucket: str = "1 minute", distinct: bool = True) -> DataFrame:
    """Alerts of ``n`` hits per group of ``keys`` (all rows form one group when empty).

    Returns one row per alert: the ``keys``, ``alert_no`` (0-based within the
    group), ``members`` (array of the hits' ``payload`` + time + tiebreak
    structs, in order) and ``fired_at`` (time of the last hit). With
    ``distinct=True`` rows repeating ``tiebreak`` within a group count once.
    ``bucket`` is the time slice used to split hot groups across tasks.
    """
    _validate(n)
    keys = list(keys)
    payload = list(payload if payload is not None else [value])
    x = _numbered_hits(df, keys, value, time, tiebreak, threshold, inclusive, n, bucket, payload, distinct)
    members = _members(n, payload, time, tiebreak)
    if ttl is None:
        fired = x.where(F.col("_pos") % n == 0).withColumn("alert_no", (F.col("_pos") / n - 1).cast("long"))
    else:
        fired = _expiring(x, keys, time, n, ttl)
    return fired.select(*keys, "alert_no", members.alias("members"), F.col(time).alias("fired_at"))


# --- expiry -----------------------------------------------------------------
#
# With a time-to-live the firing hits are chosen greedily: hit j fires when it
# is a *candidate* (its n-1 predecessors are all alive, i.e. the (n-1)-th
# previous hit is younger than ttl) and it lies at least n positions after the
# previous firing. The buffer can only ever hold hits after the last firing,
# so this is exactly the buffer semantics. The greedy pass is sequential, but
# its only state is how many positions at the start of a bucket are still
# blocked by a firing in an earlier bucket (0 .. n-1). Each bucket is reduced
# to its transfer function (entry state -> exit state). Some hundred buckets in
# a row are folded into the function of their span, the spans of a key are
# chained, and so every bucket gets its own entry state and chooses its firings.

#: Buckets whose functions are folded into one.
_SPAN = 1_000


def _expiring(x: DataFrame, keys: list[str], time: str, n: int, ttl) -> DataFrame:
    part = [*keys, "_bucket"]
    if n == 1:
        cand = F.lit(True)
    else:
        oldest = F.col(f"prev_{n - 1}")[time]
        cand = oldest.isNotNull() & (plus(oldest, ttl) > F.col(time))
    # The numbered hits feed the summary and the result; materialise them once in the
    # shared checkpoint folder instead of recomputing scan, shuffle and windows.
    x = x.withColumn("_cand", cand).checkpoint()

    buckets = x.groupBy(*part).agg(
        F.min("_pos").alias("_lo"), F.max("_pos").alias("_hi"),
        F.array_sort(F.collect_list(F.when(F.col("_cand"), F.col("_pos")))).alias("_cands"),
    )
    exits = [_exit_state(F.lit(entry), n) for entry in range(n)]
    buckets = buckets.withColumn("_exits", F.array(*exits))
    entered = buckets.join(_entry_states(buckets.select(*part, "_exits"), keys, n), part)
    fired = F.explode(_firings(F.col("_entry"), n))
    chosen = entered.select(*part, fired.alias("_pos"))
    # alert_no: firings before this one in the same key, counted across buckets.
    numbered = number_rows(chosen, keys, "_bucket", ["_pos"], pos="_k")
    return x.join(numbered, [*part, "_pos"]).withColumn("alert_no", F.col("_k") - 1).drop("_k")


def _exit_state(entry: Column, n: int) -> Column:
    """How many positions after a bucket its last firing blocks, if ``entry`` are blocked at its start."""
    free = F.aggregate("_cands", (F.col("_lo") + entry).cast("long"), lambda free, c: F.when(c >= free, c + F.lit(n)).otherwise(free))
    return F.greatest(free - F.col("_hi") - F.lit(1), F.lit(0)).cast("int")


def _firings(entry: Column, n: int) -> Column:
    """Positions of a bucket's firings, if ``entry`` are blocked at its start."""
    none = F.array().cast("array<long>")
    begin = F.struct((F.col("_lo") + entry).cast("long").alias("free"), none.alias("fired"))

    def step(state: Column, c: Column) -> Column:
        fires = F.struct((c + F.lit(n)).alias("free"), F.concat(state["fired"], F.array(c)).alias("fired"))
        return F.when(c >= state["free"], fires).otherwise(state)

    return F.aggregate("_cands", begin, step, lambda state: state["fired"])


def _entry_states(buckets: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The state in which each bucket of ``buckets(keys, _bucket, _exits)`` is entered (``_entry``)."""
    through = lambda functions, entry: F.aggregate(functions, entry.cast("int"), lambda state, exits: F.get(exits, state))
    spans = buckets.groupBy(*keys, F.floor(F.col("_bucket") / _SPAN).alias("_span"))
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("_bucket", "_exits"))).alias("_own"))
    own = F.transform("_own", lambda b: b["_exits"])
    spans = spans.withColumn("_through", F.array(*[through(own, F.lit(entry)) for entry in range(n)]))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_first", through(F.collect_list("_through").over(earlier), F.lit(0)))

    begin = F.struct(F.col("_first").alias("state"), F.array().cast("array<int>").alias("entries"))
    step = lambda s, b: F.struct(F.get(b["_exits"], s["state"]).alias("state"), F.concat(s["entries"], F.array(s["state"])).alias("entries"))
    entries = F.aggregate("_own", begin, step, lambda s: s["entries"])
    rows = F.arrays_zip(F.transform("_own", lambda b: b["_bucket"]).alias("_bucket"), entries.alias("_entry"))
    return spans.select(*keys, F.explode(rows).alias("_row")).select(*keys, F.col("_row")["_bucket"].alias("_bucket"), F.col("_row")["_entry"].alias("_entry"))
