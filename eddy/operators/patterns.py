"""Patterns in the consecutive actions of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import bucket_index
from eddy.operators.scan import grouped, number_rows

BUCKET = "1 hour"


def pattern_versions(patterns: DataFrame) -> DataFrame:
    """From and until when each version of a pattern holds, from the changes ``(pattern, changed_at, types)``.

    A version without a time holds from the start.
    """
    later = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy(F.col("changed_at").asc_nulls_first()))
    return patterns.withColumn("until", later)


def pattern_matches(actions: DataFrame, patterns: DataFrame, *, key: str, time: str, row_id: str, kind: str, longest: int,
                    bucket: str = BUCKET) -> DataFrame:
    """One row for each action that completes a pattern as it stands then: ``key, pattern, matched_at, row_id, ids, *rest``.

    An action and those of its key directly before it, in order of time, id and
    kind, must have exactly the pattern's kinds. Matches may overlap. ``longest``
    is the number of actions in the longest pattern. Actions are distinct;
    rows with a null in ``key`` or ``time`` are ignored.
    """
    x = grouped(actions.withColumn("_bucket", bucket_index(F.col(time), bucket)), [key], "_bucket")
    x = number_rows(x, [key], "_bucket", [time, row_id, kind], pos="_pos", lookback=longest - 1, payload=[row_id, kind])
    last = F.array(*[F.col(f"prev_{i}") for i in range(longest - 1, 0, -1)], F.struct(row_id, kind))
    x = x.withColumn("_last", last).drop("_pos", "_bucket", *[f"prev_{i}" for i in range(1, longest)])
    # The last kind is an equality, so that actions meet only patterns which they may complete.
    versions = pattern_versions(patterns).withColumn("_kind", F.element_at("types", -1))
    holds = (F.col("changed_at").isNull() | (F.col(time) >= F.col("changed_at"))) & (F.col("until").isNull() | (F.col(time) < F.col("until")))
    own = F.slice("_last", F.lit(longest + 1) - F.size("types"), F.size("types"))
    x = x.join(versions, (F.col(kind) == F.col("_kind")) & holds & (F.transform(own, lambda a: a[kind]) == F.col("types")))
    rest = [c for c in actions.columns if c not in (key, time, row_id, kind)]
    return x.select(key, "pattern", F.col(time).alias("matched_at"), row_id, F.transform(own, lambda a: a[row_id]).alias("ids"), *rest)


def newest_per_key(rows: DataFrame, key: str, order: Sequence[str], n: int, bucket: str = BUCKET) -> DataFrame:
    """The last ``n`` rows of each key in ``order``, whose first column is a time.

    Each time bucket of a key is reduced first, so that no task sorts all rows of a hot key.
    """
    newest = [F.desc(c) for c in order]
    rows = rows.withColumn("_bucket", bucket_index(F.col(order[0]), bucket))
    for part in ([key, "_bucket"], [key]):
        rows = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*part).orderBy(*newest))).where(F.col("_place") <= n)
    return rows.drop("_bucket", "_place")
