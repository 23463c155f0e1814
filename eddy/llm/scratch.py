"""Intermediate tables of one run, in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.session import new_folder


class Scratch:
    """Writes tables to a folder of its own, which cuts their lineage and survives lost executors."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.number = spark, new_folder(spark, name), 0

    def save(self, df: DataFrame) -> DataFrame:
        """The same rows, read back from a written table."""
        self.number += 1
        path = f"{self.folder}/{self.number}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
