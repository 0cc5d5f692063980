"""Compact grouping keys for order and customer ids."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, when

from ordermill.schema import ID


def id_keys(id_column: str) -> dict[str, Column]:
    """Encode an id losslessly as two columns: ``short_id`` if it fits a bigint, otherwise ``long_id`` as a string.

    Together they use less memory and shuffle space than a 38-digit decimal. Both are null for a null id.
    """
    short_id = col(id_column).try_cast("bigint")
    return {
        "short_id": short_id,
        "long_id": when(short_id.isNull(), col(id_column).cast("string")),
    }


def has_id() -> Column:
    """Check whether a row's :func:`id_keys` columns encode a non-null id."""
    return isnotnull("short_id") | isnotnull("long_id")


def id_from_keys() -> Column:
    """Reconstruct the typed id from a row's :func:`id_keys` columns."""
    return coalesce(col("short_id").cast(ID), col("long_id").cast(ID))
