"""Every query that has expected-result SQL returns the same rows as that SQL."""

import os

import pytest

from dockstat import jobs, oracles
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = sorted(oracles.by_query())
SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    result = getattr(jobs, name)(spark, tables_dir)
    expected = duckdb_rows(tables_dir, oracles.by_query()[name])
    assert_same_rows(result.collect(), expected)
