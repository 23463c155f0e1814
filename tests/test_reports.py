"""Reports over small tables written for the test: null keys, repeated deliveries, empty input."""

from __future__ import annotations

from eddy.plans import readings
from eddy.sources.tables import SCHEMAS
from tests.test_plans import plan_text


def skew(spark, folder, rows):
    """The skew report over readings given as ``(reading_id, sensor_key, reading)``, and its physical plan."""
    full = [(i, key, value, None, None, None, None, None) for i, key, value in rows]
    spark.createDataFrame(full, SCHEMAS["readings"]).write.parquet(f"{folder}/readings.parquet")
    report = readings.key_skew_report(spark, str(folder))
    return {(r.sensor_key, r.rows, r.share, r.hits) for r in report.collect()}, plan_text(report)


def test_skew_counts_copies_once_and_null_keys_as_one_key(spark, tmp_path):
    got, plan = skew(spark, tmp_path, [(1, "a", 100), (1, "a", 100), (2, "a", 5), (3, None, 200), (4, "b", None)])
    assert got == {("a", 2, 0.5, 1), (None, 1, 0.25, 1), ("b", 1, 0.25, 0)}
    assert plan.count("\nLocation:") == 1 and "Subquery" not in plan, "the readings must be read and compared once"


def test_skew_keeps_every_key_that_reaches_the_share(spark, tmp_path):
    got, _ = skew(spark, tmp_path, [(i, f"s{i % 100}", i) for i in range(1000)])
    assert got == {(f"s{k}", 10, 0.01, 9) for k in range(100)}


def test_skew_of_no_readings_is_empty(spark, tmp_path):
    assert skew(spark, tmp_path, [])[0] == set()
