"""Reports over device readings: windows, latest value, lateness, skew and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from eddy.functions.time import floor_time, utc_day
from eddy.operators.reports import approx_quantiles, latest_per_key, one_per_id, share_report, tumbling_aggregate
from eddy.sources.tables import load_table

WINDOW = "5 seconds"
THRESHOLD = 100
LATE_AFTER_SECONDS = 3600
HOT_SHARE = 0.01


def hit_count(v: str = "reading"):
    """Number of non-null values at or above the alert threshold."""
    return F.count(F.when(F.col(v) >= THRESHOLD, True))


def window_counts(readings: DataFrame) -> DataFrame:
    """Readings, hits and total per sensor and 5-second window of measurement time."""
    return tumbling_aggregate(
        readings.select("reading_id", "sensor_key", "reading", "recorded_at"), "recorded_at", WINDOW, ["sensor_key"],
        [F.count(F.lit(1)).alias("readings"), hit_count().alias("hits"), F.sum("reading").alias("total")],
        id_col="reading_id",
    )


def tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, threshold hits and sum in 5-second windows of measurement time."""
    return window_counts(load_table(spark, base_dir, "readings"))


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-arrived reading of each sensor (ties: greatest reading_id)."""
    r = load_table(spark, base_dir, "readings")
    return latest_per_key(r, ["sensor_key"], ["arrived_at", "reading_id"], ["reading_id", "reading", "arrived_at"])


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and arrival day: readings that arrived over an hour late, and the worst delay."""
    r = load_table(spark, base_dir, "readings")
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("recorded_at")
    late = r.where(delay_us > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    late = one_per_id(late.select("reading_id", "sensor_key", "recorded_at", "arrived_at"), "reading_id")
    return (late.groupBy("sensor_key", utc_day(F.col("arrived_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("late_readings"),
                 F.max(F.floor((F.unix_micros("arrived_at") - F.unix_micros("recorded_at")) / 1_000_000))
                 .cast("long").alias("max_delay_s")))


def key_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors holding at least one percent of all distinct readings, with their share and hits."""
    r = one_per_id(load_table(spark, base_dir, "readings").select("reading_id", "sensor_key", "reading"), "reading_id")
    return share_report(r, "sensor_key", HOT_SHARE, [hit_count().alias("hits")])


def approx_reading_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each sensor's readings."""
    r = one_per_id(load_table(spark, base_dir, "readings").select("reading_id", "sensor_key", "reading")
                   .where(F.col("reading").isNotNull()), "reading_id")
    return approx_quantiles(r, ["sensor_key"], "reading", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_sensors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and estimated distinct sensors per hour of measurement time."""
    r = one_per_id(load_table(spark, base_dir, "readings").select("reading_id", "sensor_key", "recorded_at"),
                   "reading_id")
    return (r.groupBy(floor_time(F.col("recorded_at"), "1 hour").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("sensor_key", 0.01).cast("double").alias("distinct_sensors")))
