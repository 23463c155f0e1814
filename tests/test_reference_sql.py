"""Each named query equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from eddy.plans.catalog import QUERIES
from eddy.plans.reference_sql import all_reference_sql
from tests.oracle import diff, duck, duck_rows, spark_rows

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, dataset):
    base = f"{data_root}/{dataset}"
    got = spark_rows(QUERIES[name](spark, base))
    want = duck_rows(duck(base), SQL[name])
    assert sum(want.values()) > 0
    assert got == want, diff(got, want)
