"""Run reference SQL in DuckDB over the same Parquet tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["readings", "text_lines", "order_events", "rule_updates", "events", "people", "name_probes"]


def duck(base_dir: str, files: str = "") -> duckdb.DuckDBPyConnection:
    """A connection with the tables of a folder as views; ``files`` tells which files a table has if it is a folder itself."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if not p.exists():
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}{files}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 3) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only {only_a}\nsql-only {only_b}"
