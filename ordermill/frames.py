"""DataFrame helpers that preserve parallelism under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_literal_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns, to identify the source of each row after a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def combine_aggregates(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row, without a join."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing Catalyst's predicate pushdown.

    Pushing a filter below a projection inlines the projected expressions into it, once per reference. For a
    condition on parsed JSON or CSV, that would repeat the most expensive step of the job several times.
    """
    return df.select("*", explode(when(condition, array(lit(0)))).alias("_kept")).drop(
        "_kept"
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using :func:`filter_without_pushdown`."""
    return filter_without_pushdown(df, reduce(and_, map(isnotnull, columns)))


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of skew.
    """
    latest = F.max(struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping one copy of each key column."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    )
    joined_df = left.join(right, join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined_df.drop(*[f"_right_{key}" for key in keys])


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key. Null keys never match.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a shuffle.
    A plain join to a ``groupBy`` result prevents this by reusing its partitioning. A null-safe join uses different
    key expressions, so the lookup table is shuffled and AQE can choose a broadcast or skew join based on its size.
    """
    return join_null_safe(df, lookup_df.dropna(subset=list(keys)), keys, how)
