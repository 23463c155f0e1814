"""Text-line sink and sources: lines survive a round trip; only a line feed ends a line."""

from __future__ import annotations

from collections import Counter

from eddy.session import new_folder
from eddy.sources.lines import read_lines, stream_lines, write_lines
from eddy.streaming.runner import JobFolders, read_output, write_files

# Made-up lines with awkward separators and endings.
LINES = ["a b", "ends with cr\r", "", "   ", "tab\there", "vt\x0bff\x0c", "lone\rcr inside", "ünï cödé 字"]
EXPECTED = Counter(x[:-1] if x.endswith("\r") else x for x in LINES)


def test_batch_round_trip(spark):
    folder = new_folder(spark, "lines-test")
    write_lines(spark.createDataFrame([(x,) for x in LINES], "line string"), folder)
    assert Counter(r["line"] for r in read_lines(spark, folder).collect()) == EXPECTED


def test_stream_source_reads_the_same_lines(spark):
    folder = new_folder(spark, "lines-test")
    write_lines(spark.createDataFrame([(x,) for x in LINES], "line string"), folder)
    out = JobFolders.fresh(spark, "lines-stream")
    write_files(stream_lines(spark, folder), out)
    assert Counter(r["line"] for r in read_output(spark, out).collect()) == EXPECTED
