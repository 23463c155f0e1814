"""Keyed alerts whose buffered hits expire by the wall clock of processing, as state TTL does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.alerts import hits
from eddy.streaming.processors import WallClockAlerts, alert_schema


def wall_clock_alerts(stream: DataFrame, *, keys: Sequence[str], value: str, time: str, tiebreak: str,
                      threshold: int | float, inclusive: bool, n: int, ttl_ms: int,
                      label: str | None = None) -> DataFrame:
    """Alerts of ``n`` hits per key; a buffered hit is forgotten ``ttl_ms`` after the micro-batch that stored it."""
    x = hits(stream, value, threshold, inclusive).dropDuplicates([tiebreak])
    x = x.select(*keys, F.unix_micros(F.col(time)).alias("hit_t"), F.col(tiebreak).alias("hit_id"),
                 F.col(value).cast("long").alias("hit_value"),
                 (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("hit_label"))
    out_schema = alert_schema([x.schema[k] for k in keys])
    return x.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=WallClockAlerts(n, ttl_ms, keys), outputStructType=out_schema,
        outputMode="Append", timeMode="ProcessingTime")
