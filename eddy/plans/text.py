"""Word counts and text round trips over received text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import floor_time
from eddy.operators.words import (busy_windows, count_words, distinct_lines, distinct_words, heavy_hitters,
                                  tokenize, top_k, windowed_counts, with_text)
from eddy.session import new_folder
from eddy.sources.lines import read_lines, write_lines
from eddy.sources.tables import load_table

WINDOW = "5 seconds"
HOUR = "1 hour"
#: Report words holding at least this share of all words (anything from 0.4% to 0.5% is acceptable).
HEAVY_SHARE = 0.0045


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_lines(load_table(spark, base_dir, "text_lines"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of every distinct line with its 0-based position."""
    return tokenize(_lines(spark, base_dir))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines, with the ``word : count`` text form."""
    return with_text(count_words(tokenize(_lines(spark, base_dir))))


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second window of line arrival."""
    busy = busy_windows(load_table(spark, base_dir, "text_lines"), "arrived_at", WINDOW)
    return windowed_counts(_lines(spark, base_dir), "arrived_at", WINDOW, busy)


def top_words_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of each hour of arrival."""
    lines = _lines(spark, base_dir).withColumn("window_start", floor_time(F.col("arrived_at"), HOUR))
    counts = count_words(tokenize(lines, keep=["window_start"]), by=["window_start"])
    return top_k(counts, ["window_start"], 10).select("window_start", F.col("rank").cast("int"), "word", "count")


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words holding about half a percent or more of all words, with their counts."""
    return heavy_hitters(tokenize(_lines(spark, base_dir), keep=[]), HEAVY_SHARE)


def approx_distinct_words_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences and estimated vocabulary size per hour of arrival."""
    lines = _lines(spark, base_dir).withColumn("window_start", floor_time(F.col("arrived_at"), HOUR))
    return distinct_words(tokenize(lines, keep=["window_start"]), ["window_start"])


def text_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the distinct lines as text files and read them back with the line source."""
    folder = new_folder(spark, "lines")
    write_lines(_lines(spark, base_dir).select("line"), folder)
    return read_lines(spark, folder)
