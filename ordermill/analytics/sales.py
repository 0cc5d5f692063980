"""Sales trend and top-seller reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    row_number,
    stack,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from ordermill.frames import drop_null_rows, join_null_safe, lookup_join
from ordermill.functions.ids import has_id, id_keys
from ordermill.functions.periods import month_start, week_start
from ordermill.operators.weekly import (
    WEEKLY_KEY,
    filter_top_sellers,
    weekly_aggregates,
    aggregate_weekly_revenue,
)
from ordermill.schema import QUANTITY_SUM, REVENUE_SUM
from ordermill.sources.scratch import materialize


def weekly_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders, customers and sales per week. Each fact table is aggregated before the join to avoid fan-out."""
    week = week_start("order_date").alias("week_start")
    order_stats = orders.groupBy(week).agg(
        count("*").alias("order_rows"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("order_total").alias("header_total"),
    )
    line_stats = order_items.groupBy(week).agg(
        count("*").alias("lines"), F.sum("line_revenue").alias("line_total")
    )
    return join_null_safe(order_stats, line_stats, ["week_start"], "left").fillna(
        0, subset=["lines"]
    )


def monthly_top_sellers(order_items: DataFrame) -> DataFrame:
    """Return each month's top products by ``revenue``, ``units`` and ``orders``, including ties."""
    sales = (
        drop_null_rows(order_items, "order_date", "product_id")
        .groupBy(month_start("order_date").alias("month_start"), "product_id")
        .agg(*weekly_aggregates())
    )
    measures = {"revenue": "revenue", "units": "units_sold", "orders": "order_count"}
    value_cols = [
        col(col_name).cast(REVENUE_SUM).alias(measure)
        for measure, col_name in measures.items()
    ]
    unpivoted = sales.unpivot(
        ["month_start", "product_id"], value_cols, "measure", "best"
    )
    top_sellers = filter_top_sellers(
        unpivoted, "best", within=["month_start", "measure"]
    )
    return top_sellers.select("month_start", "measure", "product_id", "best")


def sales_rollup(order_items: DataFrame) -> DataFrame:
    """Roll up sales by month, year and all time, both overall and per product (six values of ``grain``).

    Distinct order and customer counts are not additive across months, but *first occurrences* per year or overall are.
    Flagging those once gives exact counts for every period, whereas grouping sets would shuffle each line 18 times.

    Each line is unpivoted into three rows: its order, its customer and its amounts. The amount rows have no id, so
    they are partially aggregated by month and product before the shuffle instead of being shuffled with every id.
    """
    lines = drop_null_rows(order_items, "order_date", "product_id").withColumn(
        "month", month_start("order_date")
    )
    null = lit(None)
    stacked = stack(
        lit(3),
        *(lit(True), "order_id", null, null, null),
        *(lit(False), "customer_id", null, null, null),
        *(null, null, lit(1), "quantity", "line_revenue"),
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "units", "revenue")]
    id_cols = id_keys("id")
    occurrences = (
        lines.select(
            "month",
            "product_id",
            stacked.alias("is_order", "id", "lines", "units", "revenue"),
        )
        .withColumns(id_cols)
        .withColumn("product_id", explode(array("product_id", null)))
        .groupBy("short_id", "month", "is_order", "product_id", "long_id")
        .agg(*sums)
    )
    last_seen = lag("month").over(
        Window.partitionBy(*id_cols, "product_id", "is_order").orderBy("month")
    )
    # The coarsest period in which this is the id's first occurrence: 0 = month, 1 = year, 2 = all time.
    first_seen_level = (
        when(last_seen.isNull(), 2)
        .when(year(last_seen) < year("month"), 1)
        .otherwise(0)
    )
    is_order = col("is_order")
    monthly_totals = (
        occurrences.withColumn("first_in", first_seen_level)
        .groupBy("month", "product_id", "first_in")
        .agg(
            count_if(has_id() & is_order).alias("orders"),
            count_if(has_id() & ~is_order).alias("buyers"),
            *sums,
        )
    )
    period_starts = array("month", trunc("month", "year"), lit(None))
    grains = when(isnull("product_id"), lit(["month", "year", "all"])).otherwise(
        lit(["month_product", "year_product", "product"])
    )

    def sum_first_occurrences(col_name: str) -> Column:
        return F.sum(when(col("first_in") >= col("period"), col(col_name)))

    return (
        monthly_totals.select(
            "*", posexplode(period_starts).alias("period", "period_start")
        )
        .groupBy(get(grains, "period").alias("grain"), "period_start", "product_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").cast(QUANTITY_SUM).alias("units_sold"),
            F.sum("revenue").cast(REVENUE_SUM).alias("revenue"),
            sum_first_occurrences("orders").alias("order_count"),
            sum_first_occurrences("buyers").alias("customer_count"),
        )
    )


def weekly_leader_margin(weekly_revenue: DataFrame) -> DataFrame:
    """Return the number of products tied for each week's highest revenue and their margin over the runner-up."""
    revenue_levels = (
        weekly_revenue.dropna(subset=["week_start", "revenue"])
        .groupBy("week_start", "revenue")
        .agg(count("*").alias("products"), F.min("product_id").alias("first_product"))
    )
    revenue_rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("revenue"))
    )
    top_two = revenue_levels.withColumn("place", revenue_rank).filter(col("place") <= 2)

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("place") == rank, col(col_name)))

    return top_two.groupBy("week_start").agg(
        value_at_rank(1, "revenue").alias("top_revenue"),
        value_at_rank(1, "products").alias("leaders"),
        value_at_rank(1, "first_product").alias("first_leader"),
        value_at_rank(2, "revenue").alias("next_revenue"),
        (value_at_rank(1, "revenue") - value_at_rank(2, "revenue")).alias("margin"),
    )


def top_seller_streaks(weekly_revenue: DataFrame) -> DataFrame:
    """Return each product's streaks of consecutive calendar weeks as top seller."""
    top_sellers = filter_top_sellers(
        weekly_revenue.filter(col("week_start").isNotNull())
    )
    row_num = row_number().over(Window.partitionBy("product_id").orderBy("week_start"))
    # Gaps and islands: subtracting one week per row number maps all weeks of a streak to the same date.
    streaks = top_sellers.withColumn(
        "run", date_sub("week_start", 7 * row_num)
    ).groupBy("product_id", "run")
    return streaks.agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        count("*").alias("weeks"),
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"),
    ).drop("run")


def weekly_product_trend(weekly_revenue: DataFrame) -> DataFrame:
    """Return each product's weekly revenue with lagged and rolling revenue and its share of the week's total.

    Calendar weeks without sales count as 0.
    """
    zero = lit(0).cast(REVENUE_SUM)
    dated_revenue = weekly_revenue.filter(col("week_start").isNotNull())
    sales = materialize(
        dated_revenue.select(*WEEKLY_KEY, coalesce("revenue", zero).alias("revenue"))
    )
    weekly_totals = sales.groupBy("week_start").agg(
        F.sum("revenue").alias("week_revenue")
    )
    window = Window.partitionBy("product_id").orderBy(unix_date("week_start"))

    def trailing_revenue(start_weeks_ago: int, end_weeks_ago: int) -> Column:
        total = F.sum("revenue").over(
            window.rangeBetween(-7 * start_weeks_ago, -7 * end_weeks_ago)
        )
        return coalesce(total.cast(REVENUE_SUM), zero)

    return sales.join(broadcast(weekly_totals), "week_start").select(
        *sales.columns,
        trailing_revenue(1, 1).alias("previous_revenue"),
        trailing_revenue(52, 52).alias("year_ago_revenue"),
        trailing_revenue(3, 0).alias("revenue_4_weeks"),
        try_divide(
            col("revenue").cast("double"), col("week_revenue").cast("double")
        ).alias("week_share"),
    )


def order_lines_wide(
    order_items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize order lines with current customer and product attributes and a weekly top-seller flag.

    Every join is many-to-one, so the row count and revenue match the fact table. The header total is deliberately
    omitted because it is not additive across lines.
    """
    top_sellers = filter_top_sellers(aggregate_weekly_revenue(order_items)).select(
        *WEEKLY_KEY, lit(1).alias("is_top_seller")
    )
    enriched = order_items.withColumn("week_start", week_start("order_date"))
    for lookup, join_keys in (
        (top_sellers, WEEKLY_KEY),
        (products, ["product_id"]),
        (customers, ["customer_id"]),
    ):
        enriched = lookup_join(enriched, lookup, join_keys)
    return enriched.fillna(0, subset=["is_top_seller"]).select(
        "order_item_id",
        "order_date",
        "week_start",
        "customer_id",
        "customer_name",
        "customer_email",
        "product_id",
        "product_name",
        "quantity",
        "line_revenue",
        "is_top_seller",
    )
