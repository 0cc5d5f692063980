"""A skew-aware join that prevents hot keys from creating oversized tasks, regardless of the session configuration."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from ordermill.frames import join_null_safe
from ordermill.sources import scratch

# Maximum number of narrow rows to broadcast from a large lookup table.
HOT_ROWS = 100_000


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    load: Column,
    how: Literal["inner", "left"] = "inner",
    row_weight: Column | float = 1,
) -> DataFrame:
    """Null-safe join ``rows`` to a ``lookup`` table with one row per key. ``load`` is each key's count in ``rows``.

    The lookup table is materialized and measured, then broadcast if it is small. Otherwise only its hot keys are
    broadcast: those holding more than ``1 / HOT_ROWS`` of the total load, so there are fewer than ``HOT_ROWS`` of
    them. Rows with hot keys are never shuffled, and the rest are shuffled evenly. In that case ``rows`` is read twice.

    ``row_weight`` is the size of each lookup row as a multiple of a narrow row. It scales the hot key threshold, so
    the broadcast is bounded in bytes too.
    """
    weight = coalesce(lit(row_weight), lit(1)).cast("double")
    lookup, metrics = scratch.materialize_observing(
        lookup, weight=F.sum(weight), load=F.sum(load)
    )
    if (metrics["weight"] or 0) <= scratch.BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    is_hot = coalesce(load, lit(0)) > weight * (metrics["load"] or 0) / HOT_ROWS
    hot_lookup = broadcast(lookup.filter(is_hot))
    cold_rows = join_null_safe(rows, hot_lookup.select(*keys), keys, "left_anti")
    return join_null_safe(rows, hot_lookup, keys, "inner").unionByName(
        join_null_safe(cold_rows, lookup.filter(~is_hot), keys, how)
    )


def estimate_row_weight(*columns: Column | str) -> Column:
    """Estimate the size of a row with these string or binary columns, as a multiple of a narrow row."""
    return 1 + sum(coalesce(octet_length(column), lit(0)) / 100 for column in columns)
