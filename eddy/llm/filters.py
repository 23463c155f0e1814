"""Filters of fixed size that keep most needless rows out of a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter in bits, as a power of two; fixed, so that it can be sent to all tasks.
FILTER_BITS = 26
_PART_BITS = 15


def fixed_filter(hashes: DataFrame):
    """A broadcast bitmap of ``hashes(hash)``, 8 MB at most. Other hashes may pass, none of these is lost."""

    def bits(rows: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy()
        part = np.zeros(1 << _PART_BITS, bool)
        part[place & ((1 << _PART_BITS) - 1)] = True
        packed = np.packbits(part, bitorder="little").tobytes()
        return pa.table({"part": pa.array([int(place[0]) >> _PART_BITS], pa.int64()), "bits": pa.array([packed], pa.binary())})

    places = hashes.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place")).dropna().distinct()
    parts = places.groupBy(F.shiftright("place", _PART_BITS).alias("of")).applyInArrow(bits, "part long, bits binary").toArrow()
    out = np.zeros((1 << (FILTER_BITS - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for part, data in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        out[part] = np.frombuffer(data, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(out.ravel())


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes the bitmap lets through."""
    place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7) & 1).astype(bool)


def may_hold(made, hashes: Column) -> Column:
    """Whether the filter lets a row's hash through."""

    @F.pandas_udf("boolean")
    def test(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(passes(made.value, part.to_numpy(np.int64).view(np.uint64)))

    return test(hashes)
