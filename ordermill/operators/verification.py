"""The acceptance report for built marts: metrics for a reviewer to reconcile with the source profile."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
)

from ordermill.frames import join_null_safe, with_literal_columns, union_all
from ordermill.functions.periods import week_start
from ordermill.operators.models import Models
from ordermill.operators.profiling import CONTROL_PROFILES
from ordermill.operators.ranking import with_exclusive_prefix_sums
from ordermill.operators.weekly import WEEKLY_COLUMNS, agg_weekly_product
from ordermill.schema import REVENUE_SUM
from ordermill.sources.scratch import materialize

COUNTED_RELATIONS = {
    "raw": "raw_orders",
    "customers": "dim_customer",
    "products": "dim_product",
    "orders": "fct_orders",
    "items": "fct_order_items",
}

# Maps mart metric names to their corresponding control metric names.
CONTROL_METRIC_MAPPING = {
    "orders": "orders",
    "customers": "customers",
    "products": "products",
    "week_product_rows": "week_product_rows",
    "items": "line_items",
    "weeks": "monday_weeks",
}
COMPARISON_SCHEMA = "figure string, product_id string, control_value decimal(30,2), mart_value decimal(30,2), agrees boolean"


def verify_row_counts(models: Models) -> DataFrame:
    """Return the row counts of the raw table and the four mart tables."""
    return union_all(
        with_literal_columns(
            models[relation].agg(count("*").alias("row_count")), object_name=name
        )
        for name, relation in COUNTED_RELATIONS.items()
    )


def verify_week_coverage(weekly: DataFrame) -> DataFrame:
    """Return a single row with the weekly report's distinct week count and row count."""
    return weekly.agg(
        count_distinct("week_start").alias("weeks"),
        count("*").alias("week_product_rows"),
    )


def verify_missing_contacts(customers: DataFrame) -> DataFrame:
    """Return a single row with the counts of customers (not orders) missing a phone and missing an email."""
    return customers.agg(
        count_if(isnull("customer_phone")).alias("missing_phones"),
        count_if(isnull("customer_email")).alias("missing_emails"),
    )


def verify_marts(models: Models) -> DataFrame:
    """Return row counts, week coverage and missing contacts in long format, as ``figure`` and ``n``."""
    one_row_reports = [
        verify_week_coverage(models.agg_weekly_product),
        verify_missing_contacts(models.dim_customer),
    ]
    metrics = [report.unpivot([], None, "figure", "n") for report in one_row_reports]
    return union_all([verify_row_counts(models).toDF("figure", "n"), *metrics])


def verify_winning_weeks(weekly: DataFrame) -> DataFrame:
    """Count the weeks in which the weekly report flags each product as a top seller."""
    top_sellers = weekly.filter(col("is_top_seller") == 1)
    return (
        top_sellers.groupBy("product_id")
        .agg(count("*").alias("weeks_as_top_seller"))
        .orderBy("product_id")
    )


def compare_winning_weeks(
    weekly: DataFrame, profiled_top_weeks: DataFrame
) -> DataFrame:
    """Compare each product's top-seller week count in the weekly report with the raw snapshot's profile."""
    raw_top_weeks = profiled_top_weeks.withColumnRenamed(
        "weeks_as_top_seller", "raw_weeks"
    )
    joined = (
        verify_winning_weeks(weekly).join(raw_top_weeks, "product_id", "full").fillna(0)
    )
    return joined.withColumn("agrees", col("weeks_as_top_seller") == col("raw_weeks"))


def compare_with_controls(
    models: Models, profiles: Mapping[str, DataFrame], week: date
) -> DataFrame:
    """Reconcile mart counts, top-seller weeks and one week's revenue with ``profiling.build_control_profiles``.

    A product missing from one side is reported as 0 on that side.
    """
    control_counts, control_top_weeks, control_week = (
        profiles[name] for name in CONTROL_PROFILES
    )
    weekly = models.agg_weekly_product

    def union_metrics(
        value_column: str,
        counts: DataFrame,
        top_weeks: DataFrame,
        week_revenue: DataFrame,
    ) -> DataFrame:
        return union_all(
            [
                counts.toDF("figure", value_column),
                with_literal_columns(
                    top_weeks.toDF("product_id", value_column),
                    figure="top_revenue_weeks",
                ),
                with_literal_columns(
                    week_revenue.select(
                        "product_id", col("revenue").alias(value_column)
                    ),
                    figure="example_week",
                ),
            ]
        )

    mart_counts = (
        verify_marts(models)
        .filter(col("figure").isin(*CONTROL_METRIC_MAPPING))
        .replace(CONTROL_METRIC_MAPPING)
    )
    mart_week = weekly.filter(col("week_start") == week_start(lit(week)))
    sources = {
        "control_value": (
            control_counts.unpivot(
                [], list(CONTROL_METRIC_MAPPING.values()), "figure", "n"
            ),
            control_top_weeks,
            control_week,
        ),
        "mart_value": (mart_counts, verify_winning_weeks(weekly), mart_week),
    }
    grouped = union_all(
        union_metrics(column, *dfs) for column, dfs in sources.items()
    ).groupBy("figure", "product_id")
    comparison = grouped.agg(
        *[
            coalesce(F.max(column), lit(0)).cast(REVENUE_SUM).alias(column)
            for column in sources
        ]
    )
    return comparison.withColumn("agrees", col("control_value") == col("mart_value"))


def filter_lines_by_week(order_items: DataFrame, day: date) -> DataFrame:
    """Filter lines to the week containing ``day``, using a date range predicate that allows file skipping."""
    monday = day - timedelta(days=day.weekday())
    return order_items.filter(
        col("order_date").between(monday, monday + timedelta(days=6))
    )


def verify_week_leaderboard(
    order_items: DataFrame, products: DataFrame, week: date
) -> DataFrame:
    """Return the report for the week containing the given day, ranked by descending revenue. Ties share a ``place``.

    Takes the fact and dimension tables rather than the weekly report, because only a filter on ``order_date``
    itself is pushed down to the scan.
    """
    report = materialize(
        agg_weekly_product(filter_lines_by_week(order_items, week), products)
    )
    revenue_counts = report.groupBy("revenue").count()
    rank_offsets = with_exclusive_prefix_sums(
        revenue_counts, [desc_nulls_last("revenue")], ahead=col("count")
    )
    ranked = join_null_safe(report, rank_offsets, ["revenue"], "left")
    rank = (col("ahead") + 1).cast("int").alias("place")
    return ranked.select(*WEEKLY_COLUMNS, rank).orderBy("place", "product_id")
