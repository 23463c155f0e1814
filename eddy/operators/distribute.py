"""Control over where rows go: keyed, routed, gathered, scattered, rebalanced, resized and replicated.

Each function returns the repartitioned frame; :func:`with_partition` tags
rows with the partition that holds them and :func:`partition_report` measures
placement and skew. Explicit partition counts are kept as given (adaptive
execution does not coalesce an explicit count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of ``monotonically_increasing_id`` that hold the row's position within its partition.
_ROW_BITS = (1 << 33) - 1


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Tag each row with the id of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """Hash-partition into ``n`` partitions so that equal keys share one."""
    return df.repartition(n, *keys)


def route(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Send each row to partition ``pmod(target, n)`` exactly (no hashing)."""
    return df.repartitionById(n, F.pmod(target, F.lit(n)).cast("int"))


def gather(df: DataFrame) -> DataFrame:
    """All rows in one partition, for a single writer of already reduced results."""
    return df.repartition(1)


def scatter(df: DataFrame, n: int, seed: int, cols: Sequence[str]) -> DataFrame:
    """Spread rows over ``n`` partitions pseudo-randomly: a seeded hash of ``cols``, stable across reruns and retries."""
    return route(df, n, F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Deal rows round-robin over ``n`` partitions (each input partition starts at its own offset)."""
    return df.repartition(n)


def resize_down(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions without a shuffle: each output partition takes whole input partitions."""
    return df.coalesce(n)


def resize_up(df: DataFrame, current: int, factor: int) -> DataFrame:
    """``factor`` times the ``current`` partitions: input partition ``s`` feeds outputs ``s*factor ..
    s*factor+factor-1`` in turn, so no output mixes rows of two inputs."""
    n = current * factor
    pos = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    target = F.spark_partition_id() * F.lit(factor) + F.pmod(pos, F.lit(factor)).cast("int")
    return df.withColumn("_target", target).repartitionById(n, F.col("_target")).drop("_target")


def replicate(df: DataFrame, n: int, name: str = "replica") -> DataFrame:
    """Every row once for each of ``n`` consumers; replica ``r`` is delivered to partition ``r``."""
    out = df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    out = out.withColumn(name, F.col(name).cast("int"))
    return out.repartitionById(n, F.col(name))


def partition_report(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows, distinct keys and rows of the largest key in each of ``n`` partitions, empty ones included,
    were ``df`` partitioned by ``key``.

    Rows are counted per key first; only the counts go to the ``n`` partitions,
    where :func:`by_key` puts them as it would put the rows.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = with_partition(by_key(per_key, n, key))
    per_part = per_key.groupBy("partition").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).alias("key_count"),
        F.max("_rows").cast("long").alias("max_key_rows"))
    spark = df.sparkSession
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return (slots.join(per_part, on="partition", how="left")
            .select("partition", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("row_count", "key_count", "max_key_rows")]))
