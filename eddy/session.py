"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them. Nothing here falls back to a folder that
is local to one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job in this package relies on. They are safe to set on a
#: running session and only describe semantics (time zone) or let Spark
#: re-plan at run time (adaptive execution, skew handling).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Sessions of a hot key shrink before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

#: State store able to hold list and map state for stateful stream processors.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a running session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; a folder set with
    ``SparkContext.setCheckpointDir`` is used when the setting is absent.
    Raises when neither is set, rather than guessing a machine-local path.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all "
            "executors, e.g. --conf spark.checkpoint.dir=hdfs:///tmp/eddy"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
