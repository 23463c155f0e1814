"""A persisted table kept current by upserts, stored as numbered snapshots.

Each merge writes the full current table to a folder of its own, then adds a
row to the commit log; readers take the folder of the highest version there.
What a merge that fails midway has written is never read. Merging is ``latest row per key by order`` over the union of the
current table and the batch, so merging a batch twice, or any split of the
changes in order, gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eddy.operators.reports import latest_per_key


class VersionedTable:
    """Current-state table at ``path``: one row per ``key``, the greatest in ``order`` winning."""

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = list(order)

    def _newest(self) -> Row | None:
        """The last row of the commit log, or None for a table never written."""
        try:
            log = self.spark.read.schema("version long, folder string").parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return log.orderBy(F.desc("version")).first()

    def version(self) -> int | None:
        """Highest committed version, or None for a table never written."""
        newest = self._newest()
        return None if newest is None else newest["version"]

    def current(self) -> DataFrame:
        """The table at its highest version (raises for a table never written)."""
        newest = self._newest()
        if newest is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{newest['folder']}")

    def merge(self, batch: DataFrame) -> int:
        """Upsert ``batch`` and commit it as the next version; returns that version."""
        v = self.version()
        cols = batch.columns
        rows = batch if v is None else self.current().select(*cols).unionByName(batch)
        merged = latest_per_key(rows, self.keys, self.order, [c for c in cols if c not in self.keys])
        nxt, folder = 0 if v is None else v + 1, f"data-{uuid.uuid4().hex}"
        merged.select(*cols).write.parquet(f"{self.path}/{folder}")
        commit = self.spark.range(1).select(F.lit(nxt).cast("long").alias("version"), F.lit(folder).alias("folder"))
        commit.write.mode("append").parquet(f"{self.path}/commits")
        return nxt
