"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import pytest

from ordermill.schema import INPUT_SCHEMAS


def run_sql(data_dir: Path, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = data_dir / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.execute(statement)


def assert_matches_sql(df, data_dir: Path, statement: str) -> None:
    assert_rows_match_sql(df.dtypes, df.collect(), data_dir, statement)


def assert_rows_match_sql(
    dtypes: list[tuple[str, str]], rows: list, data_dir: Path, statement: str
) -> None:
    """Assert that column names and rows match the SQL result, ignoring row order. Floats use a small tolerance."""
    cursor = run_sql(data_dir, statement)
    assert [name for name, _ in dtypes] == [column[0] for column in cursor.description]

    def sort_key(row) -> list:
        return [
            (value is None, value)
            for value, (_, dtype) in zip(row, dtypes)
            if dtype != "double"
        ]

    actual, expected = (
        sorted(map(tuple, side), key=sort_key) for side in (rows, cursor.fetchall())
    )
    expected_approx = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    assert len(actual) == len(expected_approx)
    assert [pair for pair in zip(actual, expected_approx) if pair[0] != pair[1]][
        :3
    ] == []
