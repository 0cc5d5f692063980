"""Customer-level reports.

Orders are pre-aggregated by customer and day, month or product before any window or join. This bounds data skew,
even when a single reseller accounts for a third of all orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    when,
)

from ordermill.frames import latest_by
from ordermill.functions.periods import month_start
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.operators.staging import CUSTOMER_ATTRIBUTES, clean_contacts
from ordermill.schema import MONEY_SUM, REVENUE_SUM
from ordermill.sources.scratch import materialize_observing


def customer_contact_history(staged_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and contacts, which the dimension overwrites.

    Each day uses the values from its latest order. ``valid_to`` is the first day of the next version, or null for
    the current version.
    """
    orders = clean_contacts(staged_orders.dropna(subset=["customer_id", "order_date"]))
    daily_latest = latest_by(
        orders, ["customer_id", "order_date"], ["order_id", *CUSTOMER_ATTRIBUTES]
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    changes = daily_latest.withColumn(
        "is_new", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("is_new")
    return changes.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        row_number().over(window).alias("version_number"),
        col("order_date").alias("valid_from"),
        lead("order_date").over(window).alias("valid_to"),
    )


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return each customer's order count, total spend, distinct product count and top product by revenue."""
    order_stats = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("order_total").alias("header_total"),
    )
    product_revenue = order_items.groupBy("customer_id", "product_id").agg(
        F.sum("line_revenue").alias("revenue")
    )
    is_candidate = col("product_id").isNotNull() & col("revenue").isNotNull()
    top_product = F.min(when(is_candidate, struct(-col("revenue"), "product_id")))
    line_stats = product_revenue.groupBy("customer_id").agg(
        F.sum("revenue").cast(REVENUE_SUM).alias("line_total"),
        count("product_id").alias("products"),
        top_product["product_id"].alias("top_product_id"),
    )
    customer_names = customers.filter(col("customer_id").isNotNull()).select(
        "customer_id", "customer_name"
    )
    summary = customer_names.join(order_stats, "customer_id", "left").join(
        line_stats, "customer_id", "left"
    )
    return summary.fillna(0, subset=["orders", "products"])


def rfm_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from orders placed before ``as_of``.

    Orders with a null or negative total are excluded.
    """
    is_eligible = (
        col("customer_id").isNotNull()
        & (col("order_date") < as_of)
        & (col("order_total") >= 0)
    )
    return (
        orders.filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum("order_total").alias("monetary"),
        )
    )


def customer_rfm(orders: DataFrame, as_of: date, num_buckets: int = 5) -> DataFrame:
    """Score each of :func:`rfm_measures` by the fraction of customers ranked strictly lower, so ties score the same.

    Only distinct values are ranked, to find the lower bound of each bucket. These few cut points are then applied
    to all customers, which avoids a skewed join on common values.
    """
    measures, metrics = materialize_observing(
        rfm_measures(orders, as_of), customers=count("*")
    )
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    value_cols = [
        expr.cast(MONEY_SUM).alias(score) for score, expr in rank_exprs.items()
    ]
    value_counts = (
        measures.unpivot([], value_cols, "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = with_exclusive_prefix_sums(
        value_counts, ["merit"], groups=["score"], worse=col("count")
    )
    bucket = call_function(
        "div", col("worse") * num_buckets, lit(metrics["customers"])
    ).alias("step")
    cut_points = (
        ranked.groupBy("score", bucket).agg(F.min("merit").alias("merit")).collect()
    )

    def assign_bucket(score: str) -> Column:
        candidates = [
            when(rank_exprs[score] >= cut.merit, cut.step)
            for cut in cut_points
            if cut.score == score
        ]
        return (array_max(array(lit(0), *candidates)) + 1).cast("int")

    return measures.withColumns({score: assign_bucket(score) for score in rank_exprs})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and spend by first-order month and number of months since."""
    active_months = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("order_total").alias("header_total"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = active_months.groupBy(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"),
        F.sum("header_total").cast(MONEY_SUM).alias("header_total"),
    )
    # Every customer in a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "header_total",
    )
