"""Sequential reference models: the buffer semantics written as plain loops over sorted rows."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd


def alerts_model(rows: pd.DataFrame, key_fn, value: str, time: str, tiebreak: str,
                 threshold, inclusive: bool, n: int, ttl_us: int | None = None) -> list[tuple]:
    """Run one buffer per key over rows in (time, tiebreak) order; return (key, alert_no, ids, fired_at)."""
    rows = rows.drop_duplicates(subset=[tiebreak]).sort_values([time, tiebreak])
    buffers: dict = defaultdict(list)
    count: dict = defaultdict(int)
    out = []
    for r in rows.itertuples(index=False):
        v = getattr(r, value)
        if pd.isna(v):
            continue
        if not (v >= threshold if inclusive else v > threshold):
            continue
        k = key_fn(r)
        t = getattr(r, time).value // 1000
        buf = buffers[k]
        if ttl_us is not None:
            buf[:] = [h for h in buf if h[0] + ttl_us > t]
        buf.append((t, getattr(r, tiebreak)))
        if len(buf) == n:
            out.append((k, count[k], [h[1] for h in buf], t))
            count[k] += 1
            buf.clear()
    return out
