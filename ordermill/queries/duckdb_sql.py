"""DuckDB SQL reference implementations of the queries, used by the tests to verify the Spark results.

Each file in ``sql/`` implements the query of the same name, reading from views named after the input tables. It
may use the CTEs defined in ``sql/shared/``. DuckDB evaluates only the CTEs that a statement references.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"

# The model CTEs come from one template, rendered once per prefix against the corresponding source relation.
_SOURCE_BY_MODEL_PREFIX = {
    "": "raw_orders",
    "prior_": "raw_orders_prior",
    "feed_": "distinct_messages",
    "live_": "surviving_rows",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_duckdb_sql(query_name: str) -> str:
    """Build the complete SQL statement for a query, including the shared CTEs."""
    return prepend_model_ctes((_SQL_DIR / f"{query_name}.sql").read_text())


def prepend_model_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` statement."""
    model_ctes = {
        prefix: Template(_read_shared_sql("models")).safe_substitute(
            p=prefix, source=source
        )
        for prefix, source in _SOURCE_BY_MODEL_PREFIX.items()
    }
    ctes = [
        "distinct_messages AS (SELECT DISTINCT * FROM order_feed)",
        model_ctes[""],
        model_ctes["prior_"],
        model_ctes["feed_"],
        _read_shared_sql("feed"),
        model_ctes["live_"],
        _read_shared_sql("deliveries"),
        _read_shared_sql("checks"),
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{select_sql}\n)"


def _read_shared_sql(name: str) -> str:
    return (_SQL_DIR / "shared" / f"{name}.sql").read_text().strip()
