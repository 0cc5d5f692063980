"""Document keys, and helpers that filter documents by key to avoid shuffling their text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnull, struct, xxhash64

from ordermill.frames import join_null_safe
from ordermill.sources.scratch import (
    broadcast_if_small,
    materialize_for_join,
    materialize_observing,
)

# The hash distinguishes different texts with equal or null ids. Rows that match on both columns are duplicates.
DOCUMENT_KEY = ("doc_id", "text_hash")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, followed by ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct, to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def dedup_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Return a struct sort key whose minimum selects the row with the smallest id, with nulls last."""
    return struct(isnull(id_column).alias("unnamed"), id_column, *tie_breakers)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return docs.join(materialize_for_join(ids.select("doc_id")), "doc_id", "left_semi")


def remove_by_keys(
    df: DataFrame, keys_to_remove: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Remove the rows that match ``keys_to_remove``. Keys with ``spare_one`` set are deduplicated to one row instead.

    If ``keys_to_remove`` is small, it is broadcast to avoid shuffling ``df``.
    """
    keys_to_remove, metrics = materialize_observing(
        keys_to_remove, rows=count("*"), spared=count_if("spare_one")
    )
    unmatched_df = join_null_safe(
        df,
        broadcast_if_small(keys_to_remove, metrics["rows"]),
        key_columns,
        "left_anti",
    )
    if not metrics["spared"]:
        return unmatched_df
    keys_to_dedup = broadcast_if_small(
        keys_to_remove.filter("spare_one"), metrics["spared"]
    )
    return unmatched_df.unionByName(
        join_null_safe(df, keys_to_dedup, key_columns, "left_semi").dropDuplicates(
            list(key_columns)
        )
    )
