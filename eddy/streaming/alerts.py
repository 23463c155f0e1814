"""Stream form of the threshold alerts: each micro-batch runs the batch operator on what is open and what is new.

Between micro-batches a small table holds, per group, the number of alerts so
far and the open hits: the newest ``n - 1`` at most since the last alert. They
go before the hits of the next micro-batch, so a hot group is spread over its
time buckets in a stream as well. Alerts and table are written under the
batch's id; a repeated batch overwrites its own and reads the table before it.

Within a micro-batch hits are in order of time and id; across micro-batches
arrival order rules. Repeated deliveries are dropped however late they come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.time import plus
from eddy.operators.alerts import hits, threshold_alerts
from eddy.streaming.parts import BATCH_COLUMN, Arrivals
from eddy.streaming.runner import JobFolders, drain

#: Group of all rows where alerts have no keys.
EVERYTHING = "all_rows"


class AlertBuffers:
    """Open hits of every group of ``keys``, kept between micro-batches of hits under ``folders``."""

    def __init__(self, folders: JobFolders, *, keys: Sequence[str] = (), value: str, time: str, tiebreak: str, n: int,
                 ttl: str | None = None, payload: Sequence[str] | None = None):
        self.folders, self.keys, self.group, self.n, self.ttl = folders, list(keys), list(keys) or [EVERYTHING], n, ttl
        self.value, self.time, self.tiebreak, self.payload = value, time, tiebreak, payload
        self.own = list(dict.fromkeys([*(payload or []), value, time, tiebreak]))

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Write the alerts that the hits ``new`` complete, and what they leave open."""
        spark, group, time, before = new.sparkSession, self.group, self.time, None
        rows = new.dropna(subset=[*self.keys, time])
        rows = rows.select(*self.keys, *self.own) if self.keys else rows.select(F.lit(0).alias(EVERYTHING), *self.own)
        if batch_id:
            before = spark.read.parquet(f"{self.folders.output}-open/{batch_id - 1}")
            rows = rows.unionByName(before.select(*group, F.inline("open")))

        fired = threshold_alerts(rows, keys=group, value=self.value, time=time, tiebreak=self.tiebreak, threshold=None,
                                 n=self.n, ttl=self.ttl, payload=self.payload, distinct=False)
        if before is not None:
            fired = fired.join(before.select(*group, "fired"), group, "left")
            fired = fired.withColumn("alert_no", F.col("alert_no") + F.coalesce("fired", F.lit(0))).drop("fired")
        output = f"{self.folders.output}/{BATCH_COLUMN}={batch_id}"
        fired.write.mode("overwrite").parquet(output)

        last = F.struct("fired_at", F.element_at("members", -1)[self.tiebreak].alias("id"))
        done = spark.read.parquet(output).groupBy(*group).agg(F.count(F.lit(1)).alias("fired"), F.max(last).alias("last"))
        place = F.struct(F.col(time).alias("fired_at"), F.col(self.tiebreak).alias("id"))
        if self.ttl is not None:
            # Of all hits since the last alert only the few that are still alive are ordered below.
            newest = rows.groupBy(*group).agg(F.max(time).alias("newest"))
            rows = rows.join(newest, group).where(plus(F.col(time), self.ttl) > F.col("newest")).drop("newest")
        rest = rows.join(done.select(*group, "last"), group, "left").where(F.col("last").isNull() | (place > F.col("last")))
        newest = Window.partitionBy(*group).orderBy(F.desc(time), F.desc(self.tiebreak))
        rest = rest.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") < self.n)
        rest = rest.select(*group, F.lit(0).cast("long").alias("fired"), F.struct(*self.own).alias("hit"))
        no_hit = F.lit(None).cast(rest.schema["hit"].dataType).alias("hit")
        for counted in [done, before] if before is not None else [done]:
            rest = rest.unionByName(counted.select(*group, "fired", no_hit))
        state = rest.groupBy(*group).agg(F.sum("fired").alias("fired"), F.collect_list("hit").alias("open"))
        state.write.mode("overwrite").parquet(f"{self.folders.output}-open/{batch_id}")


def run_alerts(stream: DataFrame, folders: JobFolders, *, keys: Sequence[str] = (), value: str, time: str, tiebreak: str,
               threshold: int | float, inclusive: bool, n: int, ttl: str | None = None,
               payload: Sequence[str] | None = None, every: str | None = None) -> None:
    """Drain ``stream`` into alerts of ``n`` hits per group of ``keys``; resumes from the checkpoint in ``folders``.

    With ``every`` the open hits are saved at that interval of time while the
    job runs. The alerts have the columns of
    :func:`eddy.operators.alerts.threshold_alerts` and are read with
    :func:`read_alerts`.
    """
    buffers = AlertBuffers(folders, keys=keys, value=value, time=time, tiebreak=tiebreak, n=n, ttl=ttl, payload=payload)
    taken = Arrivals(f"{folders.output}-hits", tiebreak, time)
    x = hits(stream, value, threshold, inclusive).select(*dict.fromkeys([*keys, *buffers.own]))

    def each(batch: DataFrame, batch_id: int) -> None:
        buffers.add(taken.take(batch, batch_id), batch_id)

    drain(x.writeStream.foreachBatch(each), folders.checkpoint, every=every)


def read_alerts(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """All alerts that a job has written."""
    return spark.read.parquet(folders.output).drop(BATCH_COLUMN, EVERYTHING)
