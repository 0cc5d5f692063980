"""Product-level reports. Lines are pre-aggregated by product and week before any window to avoid hot-key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    try_multiply,
    when,
)

from ordermill.frames import filter_without_pushdown, drop_null_rows
from ordermill.functions.periods import week_start
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.operators.weekly import latest_line_aggregate, aggregate_weekly_sales
from ordermill.schema import REVENUE_SUM
from ordermill.sources.scratch import materialize_observing


def product_price_history(order_items: DataFrame) -> DataFrame:
    """Return each product's runs of sales weeks with the same modal price (the price on the most lines that week)."""
    price_counts = (
        drop_null_rows(order_items, "product_id", "order_date", "unit_price")
        .groupBy("product_id", week_start("order_date").alias("week"), "unit_price")
        .count()
    )
    weekly_prices = price_counts.groupBy("product_id", "week").agg(
        F.sum("count").alias("lines"),
        F.max(struct("count", "unit_price")).alias("usual"),
    )
    window = Window.partitionBy("product_id").orderBy("week")
    modal_price = col("usual.unit_price")
    runs = weekly_prices.withColumn(
        "repriced", modal_price != lag(modal_price).over(window)
    ).withColumn("run", count_if("repriced").over(window))
    return (
        runs.groupBy("product_id", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.max(modal_price).alias("usual_price"),
            F.sum("lines").alias("lines"),
            F.sum(col("lines") - col("usual.count")).alias("other_price_lines"),
        )
        .drop("run")
    )


def product_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products in staged lines by revenue and assign ABC classes by the revenue share of higher-ranked products.

    Products with zero or negative revenue are excluded.
    """
    product_revenue = (
        drop_null_rows(lines, "product_id")
        .groupBy("product_id")
        .agg(latest_line_aggregate(), F.sum("line_revenue").alias("revenue"))
        .filter(col("revenue") > 0)
        .select("product_id", "latest_line.product_name", "revenue")
    )
    products, metrics = materialize_observing(product_revenue, revenue=F.sum("revenue"))
    ranked = with_exclusive_prefix_sums(
        products, [desc("revenue"), "product_id"], places=lit(1), earned=col("revenue")
    )

    def prior_share_below(percent: int) -> Column:
        return col("earned") * 100 < lit(metrics["revenue"]) * percent

    return ranked.select(
        *products.columns,
        (col("places") + 1).alias("place"),
        (col("earned") + col("revenue")).cast(REVENUE_SUM).alias("cumulative_revenue"),
        when(prior_share_below(a_percent), "A")
        .when(prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_elasticity(
    order_items: DataFrame, min_weeks: int = 8, min_spread_percent: int = 1
) -> DataFrame:
    """Estimate price elasticity per product with a log-log least-squares fit of weekly units on mean price paid.

    A product needs at least ``min_weeks`` weeks with sales, and a maximum price more than ``min_spread_percent``
    above its minimum.
    """
    is_valid_sale = (
        col("order_date").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    weekly_sales = aggregate_weekly_sales(
        filter_without_pushdown(order_items, is_valid_sale)
    ).withColumn(
        "price", col("revenue").cast("double") / col("units_sold").cast("double")
    )
    price_point = struct("price", "revenue", "units_sold")
    regressions = weekly_sales.groupBy("product_id").agg(
        count("*").alias("weeks"),
        regr_slope(log("units_sold"), log("price")).alias("elasticity"),
        regr_intercept(log("units_sold"), log("price")).alias("intercept"),
        F.min(price_point).alias("low"),
        F.max(price_point).alias("high"),
    )
    # Cross-multiply in decimal: a spread of exactly 1% is common, and floating-point error would decide the result.
    high = try_multiply(col("high.revenue") * 100, col("low.units_sold"))
    low = try_multiply(
        col("low.revenue") * (100 + min_spread_percent), col("high.units_sold")
    )
    has_spread = coalesce(
        high > low,
        col("high.price") * 100 > col("low.price") * (100 + min_spread_percent),
    )
    return regressions.filter((col("weeks") >= min_weeks) & has_spread).drop(
        "low", "high"
    )
