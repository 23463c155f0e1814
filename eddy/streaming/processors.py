"""Stateful processors that run inside Python workers.

This module depends only on pandas and PySpark and is registered with
cloudpickle to be shipped by value, so executors run these processors without
having the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER = T.StructType([
    T.StructField("t", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("value", T.LongType()), T.StructField("label", T.StringType()),
])
_COUNT = T.StructType([T.StructField("fired", T.LongType())])


def alert_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    """Output of :class:`WallClockAlerts`: group columns, then the alert."""
    return T.StructType([
        *key_fields,
        T.StructField("alert_no", T.LongType()),
        T.StructField("values", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.LongType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("fired_at", T.TimestampType()),
    ])


class WallClockAlerts(StatefulProcessor):
    """Buffer hits per group; every ``n`` live hits become one alert and the buffer empties.

    Input rows carry ``hit_t`` (time in microseconds), ``hit_id``, ``hit_value`` and ``hit_label`` (a text
    kept with the alert). Buffered hits expire ``ttl_ms`` of processing time after being stored.

    The buffer is list state with a time-to-live, so the state store itself
    never returns an expired hit. Hits kept from earlier micro-batches are
    never rewritten, which would restart their clocks.
    """

    def __init__(self, n: int, ttl_ms: int, key_names: Sequence[str] = ()):
        self.n = n
        self.ttl_ms = ttl_ms
        self.key_names = list(key_names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffer = handle.getListState("buffer", _BUFFER, self.ttl_ms)
        self.count = handle.getValueState("count", _COUNT)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["hit_t", "hit_id"], kind="stable")
        kept = [tuple(x) for x in self.buffer.get()] if self.buffer.exists() else []
        fired = int(self.count.get()[0]) if self.count.exists() else 0
        fresh, emitted, out = [], False, []
        for t, i, v, label in zip(batch["hit_t"], batch["hit_id"], batch["hit_value"], batch["hit_label"]):
            fresh.append((int(t), int(i), int(v), label))
            if len(kept) + len(fresh) == self.n:
                hits = kept + fresh
                out.append((*key, fired, [h[2] for h in hits], [h[1] for h in hits], [h[3] for h in hits],
                            pd.Timestamp(int(t), unit="us", tz="UTC")))
                fired += 1
                kept, fresh, emitted = [], [], True
        if emitted:
            self.buffer.clear()
            if fresh:
                self.buffer.put(fresh)
        elif fresh:
            self.buffer.appendList(fresh)
        self.count.update((fired,))
        cols = [*self.key_names, "alert_no", "values", "ids", "labels", "fired_at"]
        yield pd.DataFrame(out, columns=cols)

    def close(self) -> None:
        pass
