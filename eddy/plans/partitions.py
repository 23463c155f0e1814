"""Placement of order events and readings across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.distribute import (by_key, gather, partition_report as report, rebalance, replicate,
                                       resize_down, resize_up, route, scatter, with_partition)
from eddy.functions.time import floor_time
from eddy.operators.scan import number_all
from eddy.session import new_folder
from eddy.sources.tables import load_table

COLUMNS = ["event_id", "order_key", "payload"]
SCATTER_SEED = 42


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "order_events").select(*COLUMNS)


def hash_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events in eight partitions by order key."""
    return with_partition(by_key(_events(spark, base_dir), 8, "order_key"))


def route_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events in partition ``event_id mod 2``."""
    return with_partition(route(_events(spark, base_dir), 2, F.col("event_id")))


def gather_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """All order events in a single partition."""
    return with_partition(gather(_events(spark, base_dir)))


def scatter_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events spread over four partitions by a seeded hash, regardless of key."""
    return with_partition(scatter(_events(spark, base_dir), 4, SCATTER_SEED, COLUMNS))


def rebalance_round_robin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events dealt round-robin over four partitions."""
    return with_partition(rebalance(_events(spark, base_dir), 4))


def resize_partitions_down(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events in four partitions merged into two without a shuffle."""
    return with_partition(resize_down(rebalance(_events(spark, base_dir), 4), 2))


def resize_partitions_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events in two partitions, each split into its own two output partitions."""
    return with_partition(resize_up(rebalance(_events(spark, base_dir), 2), 2, 2))


def replication_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order event delivered to each of four consumers, one partition per consumer."""
    return with_partition(replicate(_events(spark, base_dir), 4))


def sequence_replicas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order events numbered 1, 2, 3, ... by event id, the whole sequence delivered to each of four consumers."""
    numbered = number_all(load_table(spark, base_dir, "order_events").select("event_id"), "event_id", "value")
    return with_partition(replicate(numbered.select("value", "event_id"), 4))


def hourly_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events per hour; the counts are gathered and written as one file, from which they are read."""
    events = load_table(spark, base_dir, "order_events").select("event_id", floor_time(F.col("event_ts"), "1 hour").alias("hour_start"))
    counts = events.distinct().groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"))
    folder = new_folder(spark, "hourly-order-counts")
    gather(counts).write.parquet(folder)
    return with_partition(spark.read.schema(counts.schema).parquet(folder))


def partition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events keyed by event id over two workers, projected to their order key, with the worker.

    The rows handled by each worker are also written as a report under the
    session's working folder.
    """
    rows = by_key(load_table(spark, base_dir, "order_events"), 2, "event_id")
    rows = with_partition(rows.select("event_id", F.col("order_key").alias("label"))).checkpoint()
    rows_per_worker(rows).write.parquet(new_folder(spark, "rows-per-worker"))
    return rows


def rows_per_worker(rows: DataFrame) -> DataFrame:
    """How many rows each worker of :func:`partition_job` handled."""
    return rows.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


def partition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, keys and largest key per partition after keying readings by sensor over eight partitions."""
    return report(load_table(spark, base_dir, "readings"), "sensor_key", 8)
