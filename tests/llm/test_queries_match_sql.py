from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.duckdb_sql import duckdb_sql
from tests.builders import collect_multiset
from tests.llm.corpus import fetch_sql_rows


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, sample, name):
    assert collect_multiset(getattr(queries, name)(spark, str(sample))) == Counter(
        fetch_sql_rows(sample, duckdb_sql(name))
    )
