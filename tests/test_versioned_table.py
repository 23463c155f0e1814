"""Versioned tables show committed merges only."""

from eddy.sources.snapshots import VersionedTable


def test_unfinished_merge_is_not_read(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/rules", "key", ["seq"])
    rows = lambda *values: spark.createDataFrame(list(values), "key string, seq long, value string")
    assert table.version() is None
    assert table.merge(rows(("a", 1, "x"), ("b", 1, "y"))) == 0
    rows(("a", 9, "half")).write.parquet(f"{tmp_path}/rules/data-unfinished")
    assert table.merge(rows(("a", 2, "z"))) == 1
    assert table.merge(rows(("a", 1, "x"))) == 2
    assert sorted(map(tuple, table.current().collect())) == [("a", 2, "z"), ("b", 1, "y")]


def test_table_of_no_rows_can_be_read(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/rules", "key", ["seq"])
    table.merge(spark.createDataFrame([], "key string, seq long"))
    assert table.version() == 0 and table.current().count() == 0
