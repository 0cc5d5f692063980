"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests to verify the Spark results."""

from importlib.resources import files


def duckdb_sql(query_name: str) -> str:
    """Return the SQL for a query. It expects views with the same names as the input tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text()
