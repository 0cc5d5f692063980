"""Test that every query handles empty input tables."""

import pytest

from ordermill.cli import named_queries
from ordermill.schema import INPUT_SCHEMAS
from tests.builders import write_rows

# Reports with a fixed row count. All other queries return no rows on empty input.
FIXED_ROW_COUNTS = {
    "approx_snapshot_overview": 15,
    "check_source_counts": 6,
    "check_summary": 65,
    "materialize_marts": 8,
    "profile_columns": 16,
    "profile_exact_mismatches": 1,
    "profile_invalid_emails": 1,
    "profile_overview": 1,
    "profile_repeated_products": 1,
    "profile_snapshot": 1,
    "profile_source": 1,
    "profile_tied_weeks": 1,
    "profile_total_mismatches": 1,
    "stage_candidate": 1,
    "verify_marts": 9,
    "verify_missing_contacts": 1,
    "verify_row_counts": 5,
    "verify_week_coverage": 1,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        write_rows(directory, table, [])
    return directory


@pytest.mark.parametrize("name", named_queries())
def test_query_on_empty_tables(query_result, data_dir, name):
    dtypes, rows = query_result(name, data_dir)
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    count_columns = [
        column
        for column, dtype in dtypes
        if dtype == "bigint" and column not in ("failures", "fact_count")
    ]
    assert all(row[column] == 0 for row in rows for column in count_columns)
