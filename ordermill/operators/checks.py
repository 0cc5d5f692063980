"""Data quality checks. Each returns its violations, so an empty result means the check passes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    stack,
    struct,
    weekday,
    when,
    xxhash64,
)

from ordermill.frames import (
    filter_without_pushdown,
    join_null_safe,
    lookup_join,
    combine_aggregates,
)
from ordermill.functions.ids import id_keys
from ordermill.functions.items import item_count
from ordermill.functions.rules import (
    TOTAL_TOLERANCE,
    invalid_item_flags,
    has_invalid_header,
    has_no_items,
    has_total_mismatch,
)
from ordermill.operators.weekly import (
    WEEKLY_KEY,
    subtotal_aggregates,
    weekly_aggregates,
)
from ordermill.sources.scratch import materialize


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, labelled with ``column_name``. Checks all columns in one scan."""
    null_columns = array_compact(
        array(*[when(col(name).isNull(), name) for name in columns])
    )
    has_null = greatest(lit(False), *[col(name).isNull() for name in columns])
    return rows.withColumn("column_name", explode(when(has_null, null_columns)))


def check_grain(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate keys with their row count ``n``. Nulls are treated as equal."""
    return rows.groupBy(*key_columns).agg(count("*").alias("n")).filter(col("n") > 1)


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row count ``n``."""
    return check_grain(rows.filter(col(column).isNotNull()), column)


def check_order_item_grain(order_items: DataFrame) -> DataFrame:
    """Return duplicate (order id, line number) pairs in the line fact table."""
    return check_grain(order_items, "order_id", "line_number")


def check_weekly_grain(weekly: DataFrame) -> DataFrame:
    """Return duplicate (week, product) pairs in the weekly report, such as those caused by a duplicate product."""
    return check_grain(weekly, *WEEKLY_KEY)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return non-null foreign keys that have no parent row, with their ``child_rows`` count.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    child_keys = (
        child.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("child_rows"))
    )
    parent_keys = parent.select(col(parent_column or column).alias(column)).distinct()
    return child_keys.join(parent_keys, column, "left_anti")


def check_accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return non-null values that are not in ``values``, with their row count ``n``."""
    return (
        rows.filter(~col(column).isin(*values))
        .groupBy(column)
        .agg(count("*").alias("n"))
    )


def check_raw_contract(raw: DataFrame) -> DataFrame:
    """Return raw rows whose ids, name, date or total violate the source's data contract."""
    return raw.filter(has_invalid_header())


def check_items_are_arrays(orders: DataFrame) -> DataFrame:
    """Return the ids of staged orders that produce no line items."""
    return filter_without_pushdown(orders, has_no_items("order_items")).select(
        "order_id"
    )


def check_item_contract(orders: DataFrame) -> DataFrame:
    """Return the order id and line number of each item with invalid JSON types or values."""
    flags = posexplode(invalid_item_flags("order_items")).alias("line_number", "is_bad")
    return orders.select("order_id", flags).filter("is_bad").drop("is_bad")


def check_order_totals(
    orders: DataFrame, order_items: DataFrame, tolerance: Decimal = TOTAL_TOLERANCE
) -> DataFrame:
    """Return orders whose total is missing or differs by more than ``tolerance`` from the line total for their id."""
    item_totals = order_items.groupBy("order_id").agg(
        F.sum("line_revenue").alias("item_total")
    )
    orders_with_totals = lookup_join(
        orders.select("order_id", "order_total"), item_totals, ["order_id"]
    )
    return orders_with_totals.filter(
        has_total_mismatch("order_total", "item_total", tolerance)
    )


def source_count_aggregates(items_per_order: Column | None = None) -> list[Column]:
    """Return the aggregates over staged orders that :func:`reconcile_counts` compares with the fact tables."""
    total_items = F.sum(
        item_count("order_items") if items_per_order is None else items_per_order
    )
    return [
        count("*").alias("source_orders"),
        coalesce(total_items, lit(0)).alias("source_items"),
    ]


def reconcile_counts(
    source_counts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    lines_per_row: Column | int = 1,
) -> DataFrame:
    """Like :func:`check_source_counts`, but takes a precomputed row of :func:`source_count_aggregates`."""
    counts = combine_aggregates(
        source_counts.select("source_orders", "source_items"),
        orders.agg(count("*").alias("fact_orders")),
        order_items.agg(
            coalesce(F.sum(lit(lines_per_row)), lit(0)).alias("fact_items")
        ),
    )
    entities = stack(
        lit(3),
        *(lit("orders"), "source_orders", "fact_orders"),
        *(lit("items"), "source_items", "fact_items"),
        *(lit("source_empty"), "source_orders", lit(None).cast("bigint")),
    )
    failed = coalesce(
        col("source_count") != col("fact_count"), col("source_count") == 0
    )
    return counts.select(
        entities.alias("entity", "source_count", "fact_count")
    ).withColumn("failed", failed)


def check_source_counts(
    staged_orders: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Check that the row counts of both fact tables match the source, and that the source is not empty.

    Unlike the other checks, this returns all three entities with their counts; ``failed`` flags the violations.
    """
    return reconcile_counts(
        staged_orders.agg(*source_count_aggregates()), orders, order_items
    )


def check_weekly_results(order_items: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return keys where the weekly report disagrees with the line fact: ``missing``, ``unexpected`` or ``differs``.

    Weeks and top sellers are computed with different logic from the report's, so the two don't share a bug.
    A null week or product never matches and is therefore always reported. Names are not compared.

    Order ids are shuffled as sets rather than as individual rows. They are hashed into one bucket per shuffle
    partition, so a hot product is spread across tasks and its set sizes sum to the distinct order count.
    """
    monday = date_sub("order_date", weekday("order_date"))
    id_columns = id_keys("order_id")
    lines = order_items.withColumns({"week_start": monday, **id_columns})
    bucket = pmod(
        xxhash64(*id_columns),
        lit(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    order_count = sum(size(collect_set(key)) for key in id_columns)
    subtotals = lines.groupBy("product_id", "week_start", bucket).agg(
        *subtotal_aggregates(), order_count.alias("orders")
    )
    sales = materialize(
        subtotals.groupBy(*WEEKLY_KEY).agg(*weekly_aggregates(F.sum("orders")))
    )
    revenue_rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc_nulls_last("revenue"))
    )
    top_ranked = sales.withColumn("place", revenue_rank).filter(col("place") == 1)
    max_revenue = top_ranked.select("week_start", col("revenue").alias("to_beat"))
    expected = join_null_safe(
        sales, broadcast(max_revenue), ["week_start"], "left"
    ).withColumn("is_top_seller", col("revenue").eqNullSafe(col("to_beat")).cast("int"))
    metrics = struct("units_sold", "order_count", "revenue", "is_top_seller")
    joined = expected.select(*WEEKLY_KEY, metrics.alias("expected")).join(
        weekly.select(*WEEKLY_KEY, metrics.alias("reported")), list(WEEKLY_KEY), "full"
    )
    mismatch_type = (
        when(col("reported").isNull(), "missing")
        .when(col("expected").isNull(), "unexpected")
        .when(col("expected") != col("reported"), "differs")
    )
    return joined.select(*WEEKLY_KEY, mismatch_type.alias("problem")).filter(
        col("problem").isNotNull()
    )
