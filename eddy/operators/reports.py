"""Per-key summaries of keyed readings: windows, latest values, lateness, skew and sketches.

Aggregations group with map-side partial aggregation, so a hot key costs one
partial row per task before the shuffle. Where repeated deliveries must count
once, rows are first deduplicated by their id -- a shuffle on a unique id,
which is evenly spread whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import floor_time, plus


def one_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per ``id_col``: redelivered copies of a row count once.

    Rows sharing an id are identical copies, so this is a ``distinct`` over
    the (already projected) columns: a hash aggregate that also drops copies
    on the map side, rather than a sort-based ``first()`` per column.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} is not a column")
    return df.distinct()


def tumbling_aggregate(df: DataFrame, time: str, size: str, keys: Sequence[str],
                       aggs: Sequence[Column], id_col: str | None = None) -> DataFrame:
    """Aggregates per key and epoch-aligned, half-open window of ``size`` on ``time``.

    With ``id_col`` repeats are dropped inside the same exchange as the
    aggregation: rows are hash-partitioned by ``(keys, window)`` -- a fine
    grain, so even a hot key spreads over its windows -- then deduplicated and
    aggregated without a second shuffle.
    """
    x = df.withColumn("window_start", floor_time(F.col(time), size))
    group = [*keys, "window_start"]
    if id_col:
        x = x.repartition(*group).distinct()
    out = x.groupBy(*group).agg(*aggs)
    return out.select(*keys, "window_start", plus(F.col("window_start"), size).alias("window_end"),
                      *[c for c in out.columns if c not in group])


def silences(df: DataFrame, keys: Sequence[str], time: str, row_id: str, gap: str) -> DataFrame:
    """When a key fell silent: ``keys, last_id, last_at, silent_at`` for each time that no row of it came for ``gap``.

    Every row restarts its key's timer, also one that comes exactly ``gap``
    after the one before. ``last_id`` is the greatest id among the last rows.
    The last silence of a key may lie in the future. Runs on batches and, with
    a watermark on ``time``, on streams.
    """
    last = F.max(F.struct(F.col(time).alias("at"), F.col(row_id).alias("id")))
    sessions = df.groupBy(*keys, F.session_window(time, f"{gap} 1 microsecond")).agg(last.alias("last"))
    return sessions.select(*keys, F.col("last.id").alias("last_id"), F.col("last.at").alias("last_at"), plus(F.col("last.at"), gap).alias("silent_at"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """For each key, the ``cols`` of its row that is greatest in ``order`` (ties broken by later order columns)."""
    best = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in cols]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def share_report(df: DataFrame, key: str, min_share: float, extra: Sequence[Column] = ()) -> DataFrame:
    """Keys holding at least ``min_share`` (above 0) of all rows: ``key, rows, share, *extra``.

    One rollup counts each key and all rows together, so ``df`` is computed
    once. No more than ``1 / min_share`` keys can qualify: only that many of
    the largest are gathered beside the total.
    """
    counts = df.rollup(key).agg(F.grouping(key).alias("_all"), F.count(F.lit(1)).alias("rows"), *extra)
    largest = counts.orderBy(F.desc("_all"), F.desc("rows")).limit(int(1 / min_share) + 2)
    total = F.max(F.when(F.col("_all") == 1, F.col("rows"))).over(Window.partitionBy())
    return (largest.withColumn("share", F.col("rows") / total)
            .where((F.col("_all") == 0) & (F.col("share") >= F.lit(min_share)))
            .select(key, "rows", "share", *[c for c in counts.columns if c not in (key, "_all", "rows")]))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per key (Greenwald-Khanna sketch).

    The returned quantiles are values of the input, within ``1/accuracy`` of
    the requested rank; sketches merge partially before the shuffle.
    """
    v = F.col(value)
    x = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias(f"{value}s"), F.percentile_approx(v, list(qs), accuracy).alias("_q"))
    return x.select(*keys, f"{value}s", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
