"""Word operators over text lines: tokenize, count, window, rank and sketch.

Lines repeating a ``line_id`` are one line and null lines give no words.
Words follow :func:`eddy.functions.text.words`. Counting aggregates combine
on the map side before the shuffle, so a word holding a large share of all
words costs one partial count per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.text import words
from eddy.functions.time import floor_time, plus

#: A window with more lines than this is too much for one task.
BUSY_LINES = 10_000
#: Most windows treated as busy, so that their list stays small however many lines there are.
BUSY_WINDOWS = 10_000


def distinct_lines(lines: DataFrame, id_col: str = "line_id", line: str = "line",
                   cols: Sequence[str] = ("arrived_at",)) -> DataFrame:
    """One row per ``id_col`` among rows with a non-null ``line`` (copies of a line are identical rows)."""
    return lines.where(F.col(line).isNotNull()).select(id_col, *cols, line).distinct()


def tokenize(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",),
             drop_empty: bool = False) -> DataFrame:
    """One row per word of each line: the ``keep`` columns, ``position`` (0-based int) and ``word``."""
    return lines.select(*keep, F.posexplode(words(F.col(line), drop_empty)).alias("position", "word"))


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word, per group of ``by`` columns: ``*by, word, count``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def with_text(counts: DataFrame) -> DataFrame:
    """Add the printed form ``word : count``."""
    return counts.withColumn("text", F.concat(F.col("word"), F.lit(" : "), F.col("count").cast("string")))


def busy_windows(lines: DataFrame, time: str, size: str) -> DataFrame:
    """The ``window_start`` of windows with over :data:`BUSY_LINES` lines, at most the :data:`BUSY_WINDOWS` largest."""
    sizes = lines.groupBy(floor_time(F.col(time), size).alias("window_start")).agg(F.count(F.lit(1)).alias("_lines"))
    return sizes.where(F.col("_lines") > BUSY_LINES).orderBy(F.desc("_lines")).limit(BUSY_WINDOWS).select("window_start")


def windowed_counts(lines: DataFrame, time: str, size: str, busy: DataFrame | None = None) -> DataFrame:
    """Word counts per epoch-aligned window of ``size`` on ``time``: ``window_start, window_end, word, count``.

    Few words come twice in a short window, so counts are hardly fewer than
    words, and larger than the lines. Given the :func:`busy_windows`, the lines
    of every other window are therefore sent to one task and counted there. In
    busy windows words do repeat: they are counted where they are, then sent.
    """
    lines = lines.withColumn("window_start", floor_time(F.col(time), size))
    parts = [lines]
    if busy is not None:
        # Both steps of a count hold the words of a task, so a task gets half as many lines.
        tasks = 2 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parts = [lines.join(F.broadcast(busy), "window_start", "left_anti").repartition(tasks, "window_start"),
                 lines.join(F.broadcast(busy), "window_start", "left_semi")]
    counts = [count_words(tokenize(part, keep=["window_start"]), by=["window_start"]) for part in parts]
    return reduce(DataFrame.union, counts).select(
        "window_start", plus(F.col("window_start"), size).alias("window_end"), "word", "count")


def top_k(counts: DataFrame, group: Sequence[str], k: int, count: str = "count", item: str = "word") -> DataFrame:
    """The ``k`` largest counts per group, ties broken by ``item`` ascending, with ``rank`` 1..k.

    Catalyst inserts a partial per-task limit before the shuffle
    (``WindowGroupLimit``), so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def heavy_hitters(tokens: DataFrame, share: float) -> DataFrame:
    """Words whose count is at least ``share`` of all words: ``word, est_count``.

    Counts are exact (partial aggregation before the shuffle) and the total is
    a scalar subquery over the same counts, so nothing passes the driver.
    """
    counts = count_words(tokens)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= total * F.lit(share))
            .select("word", F.col("count").cast("double").alias("est_count")))


def distinct_words(tokens: DataFrame, by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per group: ``words`` (exact occurrences) and ``distinct_words`` (HyperLogLog++ estimate)."""
    return tokens.groupBy(*by).agg(
        F.count(F.lit(1)).alias("words"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )
