"""Spreading documents over numbered shards by jump consistent hashing.

The shard of a document follows from its key and the number of shards alone,
without a table of ring positions. When a shard is appended, the only
documents that move are those that go to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered side by side.
PARTS = 256

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key (Lamping and Veach, 2014)."""
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        shard[going] = ahead[going]
        state[going] = state[going] * _STEP + np.uint64(1)
        stride = float(1 << 31) / ((state[going] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[going] = ((shard[going] + 1) * stride).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; a null key has a shard as any other."""

    @F.pandas_udf("int")
    def jump(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in parts:
            yield pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", content: Column | None = None, grown: bool = False) -> DataFrame:
    """The rows of ``docs`` with ``shard`` and ``slot``, their place in the shard, gapless from 0.

    With ``grown`` there is also ``grown_shard``, the shard if one more existed.

    ``id_column`` alone decides the shard. Slots follow a hash of the id and
    ``content`` (anything that tells rows with the same id apart), so a rerun
    gives the same slots. Each shard is numbered in parts whose sizes are
    counted first, so that no task orders a whole shard. Columns of ``docs``
    with the names of added ones are replaced. Rows with a null id share a
    shard; an empty table gives an empty table.
    """
    salt = F.xxhash64(F.col(id_column), content if content is not None else F.lit(0), F.lit("slot"))
    added = {"shard": shard_of(F.col(id_column), shards)}
    if grown:
        added["grown_shard"] = shard_of(F.col(id_column), shards + 1)
    # A row is one column meanwhile, so that no name can clash.
    row = F.struct(*[c for c in docs.columns if c not in {*added, "slot"}])
    rows = docs.select(row.alias("row"), F.col(id_column).alias("id"), salt.alias("order"), *[c.alias(name) for name, c in added.items()])
    rows = rows.withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int"))
    sizes = rows.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order", "id"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "part"])
        .select("row.*", *added, (F.col("start") + F.col("place") - 1).alias("slot"))
    )
