"""Lookups against a dimension: latest row per key, single-entry maps, whole-table maps and enrichment.

A dimension key may repeat; the row greatest in the load order wins, even
when its value is null, so repeats never multiply probe rows. A null key is a
key like any other (a probe with a null name finds a dimension row with a
null name), so joins use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.reports import latest_per_key

#: Most entries of a dimension that is returned as one map value.
MAP_MAX_ENTRIES = 2_000_000


def entries(df: DataFrame, key: str, value: str) -> Column:
    """A single-entry map ``{key: value}`` per row; null when the key is null (maps take no null keys)."""
    return F.when(F.col(key).isNotNull(), F.create_map(F.col(key), F.col(value)))


def single_map(df: DataFrame, key: str, value: str, *, name: str = "map", extra: Sequence[Column] = (),
               max_entries: int = MAP_MAX_ENTRIES) -> DataFrame:
    """All ``key -> value`` pairs of ``df`` (one per key) as one map in a one-row frame.

    The pairs are counted first and the call fails above ``max_entries``:
    the result is one value that every consumer holds whole.
    """
    pairs = df.where(F.col(key).isNotNull())
    n = pairs.count()
    if n > max_entries:
        raise ValueError(f"{n} entries exceed the map limit of {max_entries}")
    return df.agg(
        F.map_from_entries(F.collect_list(F.when(F.col(key).isNotNull(),
                                                 F.struct(F.col(key), F.col(value))))).alias(name),
        *extra,
    )


def dimension(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key (null keys together), taken from the row greatest in ``order``."""
    return latest_per_key(df, [key], order, cols)


def enrich(probes: DataFrame, dim: DataFrame, *, on: str, dim_key: str | None = None) -> DataFrame:
    """Left-join ``probes`` to a deduplicated dimension on a null-safe key; adds ``found``.

    Spark sends the dimension whole to every task when its measured size is
    below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
    """
    dim_key = dim_key or on
    d = dim.withColumnRenamed(dim_key, "_dk").withColumn("_found", F.lit(True))
    out = probes.join(d, probes[on].eqNullSafe(d["_dk"]), "left")
    return out.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_dk", "_found")
