"""Ordered scans over keyed rows that never gather one key into one task.

Sequential questions ("the 7th hit of this sensor", "the rule in force at
this instant", "the next change to this key") need every row of a key in
order. A plain ``Window.partitionBy(key)`` puts a hot key -- which may hold a
third of all rows -- into one task. These scans cut each key into
``(key, bucket)`` groups, where ``bucket`` is a column that never decreases
along the order (an epoch-aligned time bucket of the ordering timestamp):

1. each group is scanned locally with a window (one shuffle, by group);
2. a summary of each group (row count, last value, last few rows) is scanned
   across the buckets of its key -- one row per non-empty bucket, so its size
   is bounded by the time span, not by the data volume;
3. the resulting carry-in is joined back to its group, on the partitioning
   the rows already have.

All steps are built-in expressions that Catalyst plans and codegens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def _across(keys: Sequence[str], bucket: str) -> Window:
    """Window over the per-bucket summary of one key, in bucket order."""
    if keys:
        return Window.partitionBy(*keys).orderBy(bucket)
    return Window.orderBy(bucket)


def grouped(df: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys + [bucket]``: the one shuffle the scans below share.

    Rows with a null key or bucket belong to no scan. Dropping them here keeps
    both branches of a scan equal, so that Spark reads and shuffles once. These
    are the filters that the join of the branches would add to one of them;
    ``dropna`` is another expression, so that the branches would differ.
    """
    for c in [*keys, bucket]:
        df = df.where(F.col(c).isNotNull())
    return df.repartition(*keys, bucket)


def drop_repeats(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 ids: Sequence[str]) -> DataFrame:
    """Drop rows that repeat the previous row's ``ids`` in ``order`` within ``(keys, bucket)``.

    Redelivered copies of a row are equal in every column, so when ``ids``
    are among the ``order`` columns the copies sit next to each other. This
    runs in the same sorted window as the scans: no shuffle, no extra sort
    and no sort-based aggregate over wide string columns.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    same = None
    for c in ids:
        eq = F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    return df.withColumn("_repeat", F.coalesce(same, F.lit(False))).where(~F.col("_repeat")).drop("_repeat")


def number_rows(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], *,
                pos: str = "pos", lookback: int = 0, payload: Sequence[str] = ()) -> DataFrame:
    """Number rows ``1, 2, ...`` within ``keys`` in ``order`` and attach earlier rows.

    ``order`` must be a total order within a key and ``bucket`` must not
    decrease along it. With ``lookback = L`` the columns ``prev_1 .. prev_L``
    hold the ``payload`` columns (as a struct) of the 1st .. L-th previous row
    of the same key, or null where there is none -- also across buckets.
    """
    keys, order, payload = _names(keys), _names(order), _names(payload)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    load = F.struct(*payload) if payload else None

    x = df.withColumn("_lrn", F.row_number().over(w))
    aggs = [F.max("_lrn").alias("_cnt")]
    if lookback:
        for i in range(1, lookback + 1):
            x = x.withColumn(f"_lag{i}", F.lag(load, i).over(w))
        x = x.withColumn("_tail", F.lead(F.lit(1), lookback).over(w).isNull())
        aggs.append(F.collect_list(F.when(F.col("_tail"), F.struct(F.col("_lrn"), load.alias("p")))).alias("_tl"))

    summary = x.groupBy(*part).agg(*aggs)
    ws = _across(keys, bucket)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_cnt").over(ws.rowsBetween(_UNB, -1)), F.lit(0)))
    carried = ["_off"]
    if lookback:
        tails = F.transform(F.array_sort(F.col("_tl")), lambda s: s["p"])
        summary = summary.withColumn("_tl", tails)
        halo = F.flatten(F.collect_list("_tl").over(ws.rowsBetween(-lookback, -1)))
        summary = summary.withColumn("_halo", F.slice(halo, F.greatest(F.size(halo) - lookback + 1, F.lit(1)), lookback))
        carried.append("_halo")

    out = x.join(summary.select(*part, *carried), on=part, how="inner")
    out = out.withColumn(pos, (F.col("_off") + F.col("_lrn")).cast("long"))
    for i in range(1, lookback + 1):
        idx = F.size("_halo") - F.lit(i) + F.col("_lrn")
        from_halo = F.when(idx >= 1, F.try_element_at(F.col("_halo"), idx.cast("int")))
        out = out.withColumn(f"prev_{i}", F.when(F.col("_lrn") > i, F.col(f"_lag{i}")).otherwise(from_halo))
    drop = ["_lrn", "_off", *carried]
    if lookback:
        drop += ["_tail", *[f"_lag{i}" for i in range(1, lookback + 1)]]
    return out.drop(*drop)


def running_values(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], *,
                   sums: dict[str, Column] | None = None,
                   lasts: dict[str, Column] | None = None,
                   summarise: DataFrame | None = None) -> DataFrame:
    """Running totals and last non-null values within ``keys`` in ``order``, current row included.

    ``sums`` maps an output name to a numeric column summed from the first row
    of the key; ``lasts`` maps an output name to a column whose latest non-null
    value is carried forward (null until the first one).

    ``df`` is computed twice unless both branches can share its shuffle. Where
    they can't, ``summarise`` gives rows with the same groups, order and values
    that are cheaper to compute; only the summary of the groups is made of them.
    """
    keys, order = _names(keys), _names(order)
    sums, lasts = dict(sums or {}), dict(lasts or {})
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(_UNB, 0)
    values = {f"_v_{name}": col for name, col in {**sums, **lasts}.items()}
    aggs = [F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums]
    for name in lasts:
        latest = F.max(F.when(F.col(f"_v_{name}").isNotNull(),
                              F.struct(*[F.col(o) for o in order], F.col(f"_v_{name}").alias("_v"))))
        aggs.append(latest["_v"].alias(f"_s_{name}"))
    x = df.withColumns(values)
    for name in sums:
        x = x.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(w))
    for name in lasts:
        x = x.withColumn(f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(w))

    summary = (x if summarise is None else summarise.withColumns(values)).groupBy(*part).agg(*aggs)
    ws = _across(keys, bucket).rowsBetween(_UNB, -1)
    for name in sums:
        summary = summary.withColumn(f"_c_{name}", F.sum(f"_s_{name}").over(ws))
    for name in lasts:
        summary = summary.withColumn(f"_c_{name}", F.last(f"_s_{name}", ignorenulls=True).over(ws))
    summary = summary.select(*part, *[f"_c_{n}" for n in [*sums, *lasts]])

    out = x.join(summary, on=part, how="inner")
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_c_{name}"), F.lit(0)) + F.col(f"_l_{name}"))
    for name in lasts:
        out = out.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    tmp = [f"_{p}_{n}" for n in [*sums, *lasts] for p in ("v", "l", "c")]
    return out.drop(*tmp)


def next_values(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], *,
                firsts: dict[str, Column]) -> DataFrame:
    """The next non-null value of each column after the current row, within ``keys`` in ``order``.

    The mirror image of :func:`running_values`: ``lead`` that also looks past
    the end of the row's bucket. Null where no later row has a value.
    """
    keys, order = _names(keys), _names(order)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(1, _UNF)
    x = df
    aggs = []
    for name, col in firsts.items():
        x = x.withColumn(f"_v_{name}", col)
        earliest = F.min(F.when(F.col(f"_v_{name}").isNotNull(),
                                F.struct(*[F.col(o) for o in order], F.col(f"_v_{name}").alias("_v"))))
        aggs.append(earliest["_v"].alias(f"_s_{name}"))
        x = x.withColumn(f"_l_{name}", F.first(f"_v_{name}", ignorenulls=True).over(w))
    summary = x.groupBy(*part).agg(*aggs)
    ws = _across(keys, bucket).rowsBetween(1, _UNF)
    for name in firsts:
        summary = summary.withColumn(f"_c_{name}", F.first(f"_s_{name}", ignorenulls=True).over(ws))
    summary = summary.select(*part, *[f"_c_{n}" for n in firsts])
    out = x.join(summary, on=part, how="inner")
    for name in firsts:
        out = out.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    return out.drop(*[f"_{p}_{n}" for n in firsts for p in ("v", "l", "c")])


def number_all(df: DataFrame, order: str, pos: str = "pos") -> DataFrame:
    """Number all rows ``1, 2, ...`` in ascending ``order`` without gaps; equal rows are neighbours, nulls come first.

    Rows are cut into ranges of about equal size. Each range is numbered by
    itself, then moved by the number of rows in the ranges before it.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)] or [0.5])).first()[0] or []
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut <= F.col(order))) if cuts else F.lit(0)
    ranged = df.withColumn("_range", F.when(F.col(order).isNull(), -1).otherwise(above)).repartition("_range")
    return number_rows(ranged, [], "_range", [order], pos=pos).drop("_range")
