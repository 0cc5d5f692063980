"""Registers a warehouse's tables and views in the Spark catalog so that they can be queried with SQL."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ordermill.descriptions import RELATION_DESCRIPTIONS, describe_column

# Maps a relation's name prefix to its namespace.
LAYER_BY_PREFIX = {
    "raw": "raw",
    "stg": "staging",
    "dim": "marts",
    "fct": "marts",
    "agg": "marts",
}


class Catalog:
    """Manages the ``raw``, ``staging`` and ``marts`` namespaces, each prefixed with ``prefix``.

    Tables are external, so catalog operations never modify their data files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if prefix and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(f"{prefix!r} can't begin the name of a namespace")
        self._spark = spark
        self._root = root
        self._prefix = prefix

    def name(self, relation: str) -> str:
        """Return the qualified name of a relation, such as ``marts.dim_product``."""
        return f"{self._namespace(relation)}.{relation}"

    def point_table(self, relation: str, schema: StructType, location: str) -> None:
        """Set the table's location, creating it if needed. An existing table is never missing or empty mid-update."""
        table_name = self.name(relation)
        if self._spark.catalog.tableExists(table_name):
            self._spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        self._create_namespace(relation)
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()} {_column_comment(relation, field.name)}"
            for field in schema
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"COMMENT {_quote_sql_string(RELATION_DESCRIPTIONS[relation])} LOCATION {_quote_sql_string(location)}"
        )

    def define_view(self, relation: str, columns: Sequence[str], query: str) -> None:
        self._create_namespace(relation)
        columns_ddl = ", ".join(
            f"{column} {_column_comment(relation, column)}" for column in columns
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(relation)} ({columns_ddl}) "
            f"COMMENT {_quote_sql_string(RELATION_DESCRIPTIONS[relation])} AS {query}"
        )

    def _namespace(self, relation: str) -> str:
        return self._prefix + LAYER_BY_PREFIX[relation.partition("_")[0]]

    def _create_namespace(self, relation: str) -> None:
        namespace = self._namespace(relation)
        location = _quote_sql_string(f"{self._root}/{namespace}")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )


def _column_comment(relation: str, column: str) -> str:
    return f"COMMENT {_quote_sql_string(describe_column(relation, column))}"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
