"""Readers and writers: declared-schema tables, text lines, generated sequences and replays."""

from eddy.sources.tables import SCHEMAS, check_schema, load_table, table_path

__all__ = ["SCHEMAS", "check_schema", "load_table", "table_path"]
