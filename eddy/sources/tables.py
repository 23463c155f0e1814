"""Declared schemas of the event tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

#: Declared schema of each raw table. Times are UTC instants; those of events are stored without a zone.
SCHEMAS: dict[str, T.StructType] = {
    "readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_key", T.StringType()),
        T.StructField("reading", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("recorded_at", _TS),
        T.StructField("arrived_at", _TS),
        T.StructField("gateway", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", _TS),
        T.StructField("channel", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "order_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", _TS),
        T.StructField("order_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "rule_updates": T.StructType([
        T.StructField("rule_seq", T.LongType()),
        T.StructField("changed_at", _TS),
        T.StructField("rule_key", T.StringType()),
        T.StructField("rule_value", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
    "people": T.StructType([
        T.StructField("person_seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("registered_at", _TS),
    ]),
    "name_probes": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("probed_at", _TS),
        T.StructField("name", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless the files at ``path`` carry exactly the declared columns and types.

    Only file footers are read. Nullability is not compared: Parquet writers
    differ in what they record.
    """
    found = _shape(spark.read.parquet(path).schema)
    wanted = _shape(schema)
    if found != wanted:
        raise ValueError(f"schema mismatch at {path}: found {found}, declared {wanted}")


def load_table(spark: SparkSession, base_dir: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    With ``strict=True`` the file schema is checked first and a mismatch raises.
    Filters and projections applied later are pushed into the Parquet scan.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
