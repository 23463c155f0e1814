"""Text-line sources and sinks.

A line ends at a line feed; one carriage return before it is removed. No other
character (vertical tab, form feed, a lone carriage return) ends a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "value string"


def _strip_cr(df: DataFrame) -> DataFrame:
    return df.select(F.regexp_replace("value", "\\r\\z", "").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the UTF-8 text files under ``path``, one row each (column ``line``)."""
    return _strip_cr(spark.read.option("lineSep", "\n").option("wholetext", "false").text(path))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of :func:`read_lines`: new files under ``path`` become new lines."""
    reader = spark.readStream.schema(_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _strip_cr(reader.format("text").load(path))


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as UTF-8 text, each line ended by a line feed."""
    if len(df.columns) != 1:
        raise ValueError("write_lines takes exactly one string column")
    df.write.mode(mode).option("lineSep", "\n").text(path)
