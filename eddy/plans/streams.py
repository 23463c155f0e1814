"""Streaming jobs over replays of the tables: words, windows, lookups, routing and replay itself.

Each job drains its input (every file present at start), writes under a fresh
folder in the session's working folder with a checkpoint beside it, and
returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.time import floor_time, plus
from eddy.operators.alerts import KEYED_LABEL_SUFFIX
from eddy.operators.distribute import route, with_partition
from eddy.operators.words import count_words, tokenize, with_text
from eddy.plans.alerts import HITS_PER_ALERT, THRESHOLD
from eddy.plans.people import enriched_probes
from eddy.plans.readings import hit_count
from eddy.sources.tables import SCHEMAS, load_table
from eddy.streaming.runner import (JobFolders, current_view, read_output, replay, replay_in_order, replay_table,
                                   use_state_store, write_batches, write_files)
from eddy.streaming.wallclock import wall_clock_alerts
from eddy.streaming.windows import flush_tail, read_windows, unfinished

#: How far arrival times may run backwards in a replay before rows count as late.
ARRIVAL_SLACK = "1 minute"
WINDOW = "5 seconds"


def _distinct_lines(stream: DataFrame) -> DataFrame:
    """Non-null lines, repeated deliveries dropped however late they come; the ids seen are kept as state."""
    return stream.where(F.col("line").isNotNull()).dropDuplicates(["line_id"])


def table_replay_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table replayed as a bounded stream into an output table, every row unchanged."""
    folders = JobFolders.fresh(spark, "readings-replay")
    write_files(replay_table(spark, base_dir, "readings"), folders)
    return read_output(spark, folders)


def stream_word_count(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of every word over a stream of text lines, kept current after each micro-batch."""
    folders = JobFolders.fresh(spark, "stream-word-count")
    counts = count_words(tokenize(_distinct_lines(replay_table(spark, base_dir, "text_lines", max_files_per_trigger)), keep=[]))
    write_batches(counts, folders, lambda batch, _: batch, mode="update")
    return current_view(spark, folders, ["word"], ["count"])


def _window_words(lines: DataFrame) -> DataFrame:
    tokens = tokenize(lines.withColumn("window_start", floor_time(F.col("arrived_at"), WINDOW)),
                      keep=["window_start"])
    counts = count_words(tokens, by=["window_start"])
    return with_text(counts.select("window_start", plus(F.col("window_start"), WINDOW).alias("window_end"),
                                   "word", "count"))


def count_window_words(spark: SparkSession, source: str, folders: JobFolders) -> StreamingQuery:
    """Append the word counts of every 5-second arrival window that the line files at ``source`` complete."""
    lines = replay(spark, source, SCHEMAS["text_lines"]).where(F.col("line").isNotNull())
    lines = lines.withWatermark("arrived_at", ARRIVAL_SLACK).dropDuplicatesWithinWatermark(["line_id"])
    tokens = tokenize(lines.withColumn("window", F.window("arrived_at", WINDOW)), keep=["window"])
    counts = tokens.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count")
    return write_files(with_text(out), folders)


def flush_window_words(spark: SparkSession, source: str, folders: JobFolders, query: StreamingQuery) -> DataFrame:
    """Write the windows still open after a run of :func:`count_window_words`; returns all windows."""
    count = lambda lines: _window_words(lines.where(F.col("line").isNotNull()).distinct())
    lines = spark.read.schema(SCHEMAS["text_lines"]).parquet(source)
    flush_tail(folders, unfinished(query, lines, "arrived_at", WINDOW, count))
    return read_windows(spark, folders)


def run_word_count(spark: SparkSession, source: str, folders: JobFolders) -> DataFrame:
    """Word counts per 5-second window of the line files at ``source``.

    Run again on the same ``folders`` after new files have come, it goes on
    from its checkpoint; windows that were open then are replaced.
    """
    return flush_window_words(spark, source, folders, count_window_words(spark, source, folders))


def socket_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second arrival window, appended as each window closes; the tail is flushed at the end."""
    folders = JobFolders.fresh(spark, "socket-word-count")
    source, query = replay_in_order(spark, base_dir, {"text_lines": "arrived_at"},
                                    lambda source: (source, count_window_words(spark, source, folders)))
    return flush_window_words(spark, source, folders, query)


def _window_counts(readings: DataFrame, window: str, time: str) -> DataFrame:
    return readings.groupBy("sensor_key", floor_time(F.col(time), window).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), hit_count().alias("hits"), F.sum("reading").alias("total"))


def stream_tumbling_counts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor 5-second window counts of measurement time, updated whenever a late reading arrives."""
    folders = JobFolders.fresh(spark, "stream-tumbling")
    r = replay_table(spark, base_dir, "readings", max_files_per_trigger).dropDuplicates(["reading_id"])
    write_batches(_window_counts(r, WINDOW, "recorded_at"), folders, lambda batch, _: batch, mode="update")
    view = current_view(spark, folders, ["sensor_key", "window_start"], ["readings", "hits", "total"])
    return view.select("sensor_key", "window_start", plus(F.col("window_start"), WINDOW).alias("window_end"),
                       "readings", "hits", "total")


def watermarked_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor 5-second window counts of measurement time; readings behind a 10-minute watermark are dropped."""
    folders = JobFolders.fresh(spark, "watermarked-tumbling")

    def count(source: str) -> StreamingQuery:
        r = replay(spark, source, SCHEMAS["readings"]).withWatermark("recorded_at", "10 minutes").dropDuplicatesWithinWatermark(["reading_id"])
        counts = r.groupBy("sensor_key", F.window("recorded_at", WINDOW).alias("window")).agg(
            F.count(F.lit(1)).alias("readings"), hit_count().alias("hits"), F.sum("reading").alias("total"))
        return write_files(counts.select("sensor_key", F.col("window.start").alias("window_start"),
                                         F.col("window.end").alias("window_end"), "readings", "hits", "total"), folders)

    replay_in_order(spark, base_dir, {"readings": "arrived_at"}, count)
    return read_output(spark, folders)


def stream_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stream of name probes enriched from the static people table."""
    folders = JobFolders.fresh(spark, "stream-lookup")
    people = load_table(spark, base_dir, "people")
    write_files(enriched_probes(people, replay_table(spark, base_dir, "name_probes")), folders)
    return read_output(spark, folders)


def stream_route_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each micro-batch of order events routed to partition ``event_id mod 2`` and written by partition."""
    folders = JobFolders.fresh(spark, "stream-route")
    events = replay_table(spark, base_dir, "order_events").select("event_id", "order_key", "payload")
    write_batches(events, folders, lambda batch, _: with_partition(route(batch, 2, F.col("event_id"))),
                  mode="append", partition_by=["partition"])
    return read_output(spark, folders).select("event_id", "order_key", "payload", "partition")


def processing_time_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second window of the wall clock at processing time, as a live socket job counts."""
    folders = JobFolders.fresh(spark, "processing-time-words")
    lines = _distinct_lines(replay_table(spark, base_dir, "text_lines"))
    lines = lines.withColumn("processed_at", F.current_timestamp())
    tokens = tokenize(lines.withColumn("window", F.window("processed_at", WINDOW)), keep=["window"])
    counts = tokens.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                           "word", "count")
    write_batches(counts, folders, lambda batch, _: batch, mode="update")
    return current_view(spark, folders, ["window_start", "word"], ["window_end", "count"])


def wall_clock_expiring_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed alerts whose buffered readings expire one second of processing time after being stored."""
    use_state_store(spark)
    folders = JobFolders.fresh(spark, "wall-clock-alerts")
    alerts = wall_clock_alerts(replay_table(spark, base_dir, "readings"), keys=["sensor_key"], value="reading",
                               time="arrived_at", tiebreak="reading_id", threshold=THRESHOLD, inclusive=True,
                               n=HITS_PER_ALERT, ttl_ms=1000)
    out = alerts.select("sensor_key", "alert_no", F.col("values").alias("readings"),
                        F.col("ids").alias("reading_ids"), "fired_at",
                        F.concat(F.col("sensor_key"), F.lit(KEYED_LABEL_SUFFIX)).alias("label"))
    write_files(out, folders, every="1 second")
    return read_output(spark, folders)
