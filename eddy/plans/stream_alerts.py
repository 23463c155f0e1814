"""Threshold alerts run as streaming jobs over the readings in the order of their arrival.

The buffers outlive each run, so a stopped job goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.alerts import KEYED_LABEL_SUFFIX
from eddy.plans.alerts import KEYED, SHARDED, TTL, UNKEYED, keyed_columns, unkeyed_columns, with_shard
from eddy.sources.tables import SCHEMAS
from eddy.streaming.alerts import read_alerts, run_alerts
from eddy.streaming.runner import JobFolders, replay, replay_in_order


#: How often the unkeyed job saves its buffer.
SAVED_EVERY = "1 second"


def run_keyed_alerts(spark: SparkSession, source: str, folders: JobFolders, ttl: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain keyed alerts from the readings files at ``source`` into ``folders``; resumes from its checkpoint."""
    run_alerts(replay(spark, source, SCHEMAS["readings"], max_files_per_trigger), folders, **KEYED, ttl=ttl)
    return keyed_columns(read_alerts(spark, folders))


def run_global_alerts(spark: SparkSession, source: str, folders: JobFolders) -> DataFrame:
    """Drain unkeyed alerts from the readings files at ``source``, saving the buffer every second; resumes like the keyed job."""
    run_alerts(replay(spark, source, SCHEMAS["readings"]), folders, **UNKEYED, every=SAVED_EVERY)
    return unkeyed_columns(read_alerts(spark, folders))


def _replayed(spark: SparkSession, base_dir: str, name: str, rule: dict, ttl: str | None = None) -> DataFrame:
    """Alerts of a job that gets the readings table slice by slice."""
    folders = JobFolders.fresh(spark, name)
    replay_in_order(spark, base_dir, {"readings": "arrived_at"},
                    lambda source: run_alerts(with_shard(replay(spark, source, SCHEMAS["readings"])), folders, **rule, ttl=ttl))
    return read_alerts(spark, folders)


def stream_keyed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed alerts without expiry, run as a stream."""
    return keyed_columns(_replayed(spark, base_dir, "stream-keyed-alerts", KEYED))


def stream_expiring_alerts_by_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed alerts whose readings expire one second after arrival; open buffers go from one micro-batch to the next."""
    return keyed_columns(_replayed(spark, base_dir, "expiring-alerts", KEYED, TTL))


def keyed_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming keyed alerts whose buffered readings expire one second after arrival, with labels."""
    alerts = stream_expiring_alerts_by_batches(spark, base_dir)
    return alerts.withColumn("label", F.concat(F.col("sensor_key"), F.lit(KEYED_LABEL_SUFFIX)))


def global_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One checkpointed buffer for the whole stream: every third reading above 100.

    The job stops after each slice of the table and goes on with the buffer it left.
    """
    folders = JobFolders.fresh(spark, "global-alert-job")
    return replay_in_order(spark, base_dir, {"readings": "arrived_at"}, lambda source: run_global_alerts(spark, source, folders))


def stream_sharded_global_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four shard buffers (``reading_id mod 4``) carried from one micro-batch to the next."""
    return unkeyed_columns(_replayed(spark, base_dir, "sharded-alerts", SHARDED), "shard")
