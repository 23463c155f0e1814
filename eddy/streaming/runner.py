"""Stream sources, sinks and runs that end by themselves.

Tables are replayed as file streams with their declared schema. Jobs write to
a folder under the session's working folder with a checkpoint beside it, so a
stopped run resumes where it ended and a rerun over the same input adds
nothing: the Parquet file sink commits each micro-batch exactly once, and
``foreachBatch`` writers overwrite the partition of their batch id.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eddy.functions.time import bucket_index
from eddy.operators.reports import latest_per_key
from eddy.session import ROCKSDB_PROVIDER, new_folder
from eddy.sources.tables import SCHEMAS, load_table, table_path
from eddy.streaming.parts import BATCH_COLUMN

Result = TypeVar("Result")


@dataclass(frozen=True)
class JobFolders:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> JobFolders:
        root = new_folder(spark, name)
        return cls(f"{root}/output", f"{root}/checkpoint")


def use_state_store(spark: SparkSession) -> None:
    """Stateful processors keep list and map state, which needs the RocksDB state store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def replay(spark: SparkSession, path: str, schema: T.StructType,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with a declared ``schema``.

    ``path`` may be a folder of files or a single file; files are taken in
    the order the source lists them, ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def replay_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` under ``base_dir``, with its declared schema."""
    return replay(spark, table_path(base_dir, name), SCHEMAS[name], max_files_per_trigger)


def replay_in_order(spark: SparkSession, base_dir: str, times: Mapping[str, str], run: Callable[..., Result],
                    span: str = "4 days") -> Result:
    """Feed tables to a resumable job as they arrived, however their files are ordered.

    ``times`` names each table with its column of arrival. The tables are read
    once and cut into slices of ``span``. These are added to one folder per
    table, oldest first and all tables together; after each slice ``run`` gets
    the folders and drains what is new in them. Its last result is returned.
    Copies of a row share their time and so their slice. Rows without a time
    never arrived.
    """
    cut, feeds = {}, {name: new_folder(spark, f"{name}-feed") for name in times}
    for name, time in times.items():
        sliced = load_table(spark, base_dir, name).withColumn("slice", bucket_index(F.col(time).cast("timestamp"), span)).dropna(subset=["slice"])
        path = new_folder(spark, f"{name}-slices")
        sliced.write.partitionBy("slice").parquet(path)
        cut[name] = spark.read.schema(sliced.schema).parquet(path)
    numbers = {row["slice"] for rows in cut.values() for row in rows.select("slice").distinct().collect()}
    result = None
    for number in sorted(numbers) or [0]:
        for name, rows in cut.items():
            rows.where(F.col("slice") == number).drop("slice").write.mode("append").parquet(feeds[name])
        result = run(*feeds.values())
    return result


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None, every: str | None = None,
          done: Callable[[], bool] | None = None) -> StreamingQuery:
    """Run ``writer`` until every file present at start is processed and committed, then stop it.

    Waiting for the data rather than for the query to end also covers
    processing-time state, whose runs would otherwise keep scheduling empty
    micro-batches. With ``every`` (e.g. ``"1 second"``) micro-batches run on
    that processing-time cadence instead of as one bounded run, until ``done``
    says so where it is given.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    try:
        if done:
            while query.isActive and not done():
                time.sleep(0.2)
        elif every:
            _until_idle(query)
        else:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def _until_idle(query: StreamingQuery, poll: float = 0.5) -> None:
    """Wait until a micro-batch has run and the sources report no further data.

    Processing-time state keeps running clean-up batches without input, so
    the query never goes quiet on its own.
    """
    while query.isActive:
        status = query.status
        if not status["isDataAvailable"] and query.lastProgress is not None:
            return
        if query.exception() is not None:
            return
        time.sleep(poll)


def write_files(stream: DataFrame, folders: JobFolders, mode: str = "append",
                partition_by: Sequence[str] = (), every: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files at ``folders.output`` and drain it."""
    writer = stream.writeStream.format("parquet").outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return drain(writer, folders.checkpoint, folders.output, every)


def write_batches(stream: DataFrame, folders: JobFolders, handle: Callable[[DataFrame, int], DataFrame],
                  mode: str = "update", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Run ``handle`` on each micro-batch and store its result under the batch's id.

    A replayed batch overwrites its own ``batch_id`` partition, so the stored
    result is the same however often a batch runs.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        out = handle(batch, batch_id).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN, *partition_by).parquet(folders.output))

    return drain(stream.writeStream.outputMode(mode).foreachBatch(each), folders.checkpoint)


def read_output(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Everything a job has written (batch-partition columns included when present)."""
    return spark.read.parquet(folders.output)


def current_view(spark: SparkSession, folders: JobFolders, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Latest row per key over batches written by :func:`write_batches` (an update-mode result table)."""
    rows = spark.read.parquet(folders.output)
    return latest_per_key(rows, keys, [BATCH_COLUMN], cols).select(*keys, *cols)
