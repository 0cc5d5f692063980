"""Test that every query with a SQL equivalent returns the same rows as DuckDB, on both sample and dirty data."""

import pytest

from ordermill.queries.duckdb_sql import build_duckdb_sql, list_sql_queries
from tests.builders import write_dirty_tables
from tests.duck import assert_rows_match_sql


@pytest.fixture(scope="module", params=["sample", "dirty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    dirty_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(dirty_dir)
    return dirty_dir


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_duckdb_sql(query_result, data_dir, name):
    assert_rows_match_sql(
        *query_result(name, data_dir), data_dir, build_duckdb_sql(name)
    )
