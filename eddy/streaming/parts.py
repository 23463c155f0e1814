"""Tables that a job keeps from one micro-batch to the next.

Each micro-batch writes under its own id and reads only what those before it
have written. A micro-batch that is repeated after a failure therefore starts
from the same rows and replaces its own, and nothing is lost or doubled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.time import bucket_index

BATCH_COLUMN = "batch_id"


class BatchTable:
    """Rows with the columns of ``schema``, stored under the id of the micro-batch that wrote them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a micro-batch; returns them as stored."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        return self.of(batch_id)

    def of(self, batch_id: int) -> DataFrame:
        """Rows of one micro-batch; none for the one before the first."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def all(self, last: int | None = None) -> DataFrame:
        """Rows of all micro-batches up to ``last``, with their :data:`BATCH_COLUMN`."""
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(self.path)
        return rows if last is None else rows.where(F.col(BATCH_COLUMN) <= last)

    def newest(self) -> DataFrame:
        """Rows of the last micro-batch that wrote, also if it wrote none."""
        return self.of(max(int(re.search(f"{BATCH_COLUMN}=([0-9]+)", file)[1]) for file in self.all().inputFiles()))


class Arrivals:
    """The rows that a job has taken, each id once, however late a copy comes.

    Copies of a row have its time. So a micro-batch is compared only with the
    stored days on which its own rows fall, and no operator state grows.
    """

    def __init__(self, path: str, row_id: str | Sequence[str], time: str):
        self.path, self.time = path, time
        self.row_id = [row_id] if isinstance(row_id, str) else list(row_id)

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` that are new to the job, stored."""
        rows = batch.distinct().withColumn("day", bucket_index(F.col(self.time), "1 day"))
        if batch_id:
            days = [row["day"] for row in rows.select("day").distinct().collect()]
            stored = [rows.schema[name] for name in [*self.row_id, "day"]]
            stored = T.StructType([*stored, T.StructField(BATCH_COLUMN, T.LongType())])
            earlier = batch.sparkSession.read.schema(stored).parquet(self.path)
            earlier = earlier.where((F.col(BATCH_COLUMN) < batch_id) & F.col("day").isin(days))
            rows = rows.join(earlier.drop(BATCH_COLUMN), ["day", *self.row_id], "left_anti")
        own = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").partitionBy("day").parquet(own)
        return batch.sparkSession.read.schema(batch.schema).parquet(own).select(*batch.columns)
