"""Ingest raw event files into clean tables.

Files are read with the table's declared schema and the job fails when the
files carry other columns or types. Repeated deliveries of an id are kept
once. Rows are split by the quarantine rule *before* deduplication (copies
are identical, so they fall on the same side), and each side is
deduplicated on its own: the input is shuffled once in total. Outputs are
written in overwrite mode, so rerunning on the same input leaves both tables
as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import new_folder
from eddy.sources.tables import SCHEMAS, load_table


def ingest(spark: SparkSession, base_dir: str, name: str, id_col: str, clean_path: str,
           quarantine_path: str | None = None, quarantine_when: Column | None = None) -> DataFrame:
    """Write table ``name`` with one row per ``id_col`` to ``clean_path``; rows matching
    ``quarantine_when`` go, one per id too, to ``quarantine_path``. Returns the clean table.

    Rows sharing an id are identical copies, so a hash ``distinct`` keeps one.
    """
    raw = load_table(spark, base_dir, name, strict=True)
    clean = raw if quarantine_when is None else raw.where(~quarantine_when)
    clean.distinct().write.mode("overwrite").parquet(clean_path)
    if quarantine_when is not None and quarantine_path:
        raw.where(quarantine_when).distinct().write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(SCHEMAS[name]).parquet(clean_path)


def ingest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings table (one row per reading_id with a value); null readings go to quarantine."""
    root = new_folder(spark, "ingest-readings")
    return ingest(spark, base_dir, "readings", "reading_id", f"{root}/clean", f"{root}/quarantine",
                  F.col("reading").isNull())


def ingest_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order event table: one row per event_id, everything else unchanged."""
    root = new_folder(spark, "ingest-order-events")
    return ingest(spark, base_dir, "order_events", "event_id", f"{root}/clean")
