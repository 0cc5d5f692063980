"""Running totals and ranks over a whole table, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from ordermill.sources.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
    **values: Column
) -> DataFrame:
    """Add a column per named value with its sum over the group's preceding rows. ``order_by`` must have no ties.

    An ordered window would sort a whole group in one task. Instead, the rows are range-partitioned and
    summed in parallel, and each partition is offset by the total of the preceding ones. ``groups`` is meant
    for low-cardinality keys. ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    partitioned = df.withColumns(values).repartitionByRange(*groups, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))

    def sum_preceding(name: str, window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    # One row per group and shuffle partition, so both the window and the broadcast are bounded.
    totals = partitioned.groupBy(*groups, "_range").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    offset_window = Window.partitionBy(*groups).orderBy("_range")
    offsets = totals.select(
        *groups,
        "_range",
        struct(
            *[sum_preceding(name, offset_window).alias(name) for name in values]
        ).alias("_offset")
    )
    local_window = Window.partitionBy(*groups, "_range").orderBy(*order_by)
    return (
        partitioned.join(broadcast(offsets), [*groups, "_range"])
        .withColumns(
            {
                name: col("_offset")[name] + sum_preceding(name, local_window)
                for name in values
            }
        )
        .select(*df.columns, *values)
    )
