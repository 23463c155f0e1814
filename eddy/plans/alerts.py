"""Threshold alerts over device readings.

Readings that repeat a ``reading_id`` are one reading. Hits are taken in order
of ``arrived_at``, then ``reading_id``. Keyed alerts use ``reading >= 100`` per
``sensor_key``; unkeyed alerts use ``reading > 100`` over all sensors, or per
shard ``reading_id mod 4``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import join_longs
from eddy.functions.time import floor_time
from eddy.operators.alerts import KEYED_LABEL_SUFFIX, threshold_alerts
from eddy.session import new_folder
from eddy.sources.lines import read_lines, write_lines
from eddy.sources.tables import load_table

THRESHOLD = 100
HITS_PER_ALERT = 3
TTL = "1 second"
SHARDS = 4


#: Readings of at least the threshold, by sensor.
KEYED = {"keys": ["sensor_key"], "value": "reading", "time": "arrived_at", "tiebreak": "reading_id",
         "threshold": THRESHOLD, "inclusive": True, "n": HITS_PER_ALERT}
#: Readings above the threshold, of all sensors together.
UNKEYED = {**KEYED, "keys": [], "inclusive": False, "payload": ["sensor_key", "reading"]}
#: The same, by shard.
SHARDED = {**UNKEYED, "keys": ["shard"]}


def with_shard(readings: DataFrame) -> DataFrame:
    """Readings with their shard, ``reading_id mod 4``."""
    return readings.withColumn("shard", F.pmod(F.col("reading_id"), F.lit(SHARDS)).cast("int"))


def keyed_columns(alerts: DataFrame) -> DataFrame:
    """Keyed alerts with the values and ids of their readings."""
    return alerts.select(
        "sensor_key", "alert_no",
        F.transform("members", lambda m: m["reading"]).alias("readings"),
        F.transform("members", lambda m: m["reading_id"]).alias("reading_ids"),
        "fired_at",
    )


def unkeyed_columns(alerts: DataFrame, *keys: str) -> DataFrame:
    """Unkeyed alerts with the sensors, values and ids of their readings."""
    return alerts.select(
        *keys, "alert_no",
        F.transform("members", lambda m: F.struct(m["sensor_key"].alias("sensor_key"),
                                                  m["reading"].alias("reading"))).alias("records"),
        F.transform("members", lambda m: m["reading_id"]).alias("reading_ids"),
        "fired_at",
    )


def keyed_reading_alerts(readings: DataFrame, ttl: str | None = None) -> DataFrame:
    """Per sensor: every third reading ``>= 100`` fires an alert (optionally expiring after ``ttl``)."""
    return keyed_columns(threshold_alerts(readings, **KEYED, ttl=ttl))


def unkeyed_reading_alerts(readings: DataFrame) -> DataFrame:
    """Across all sensors: every third reading ``> 100`` fires an alert."""
    return unkeyed_columns(threshold_alerts(readings, **UNKEYED))


def keyed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every third reading of at least 100 per sensor; nothing expires."""
    return keyed_reading_alerts(load_table(spark, base_dir, "readings"))


def expiring_keyed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed alerts whose buffered readings expire one second after their arrival."""
    return keyed_reading_alerts(load_table(spark, base_dir, "readings"), ttl=TTL)


def global_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every third reading above 100 across all sensors, in arrival order."""
    return unkeyed_reading_alerts(load_table(spark, base_dir, "readings"))


def sharded_global_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed alerts with one buffer per shard ``reading_id mod 4``."""
    return unkeyed_columns(threshold_alerts(with_shard(load_table(spark, base_dir, "readings")), **SHARDED), "shard")


def alert_counts_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keyed alerts each sensor fired in each hour."""
    a = keyed_reading_alerts(load_table(spark, base_dir, "readings"))
    return (a.groupBy("sensor_key", floor_time(F.col("fired_at"), "1 hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """The printed form of keyed alerts: ``(key超过指定阈值,[v1, v2, v3])``."""
    return alerts.select(F.concat(F.lit("("), F.col("sensor_key"), F.lit(KEYED_LABEL_SUFFIX), F.lit(","),
                                  join_longs(F.col("readings")), F.lit(")")).alias("line"))


def alert_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed alerts written as text files, one printed line per alert, and read back."""
    folder = new_folder(spark, "alert-lines")
    write_lines(alert_lines(keyed_alerts(spark, base_dir)), folder)
    return read_lines(spark, folder)
