"""Data profiles of the raw snapshots, and acceptance reports for reconciling a build against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import profiling, verification
from ordermill.operators.weekly import compute_weekly_flags, aggregate_weekly_sales
from ordermill.plans import build, reports
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    PRIOR_SNAPSHOT,
    open_store,
    open_warehouse,
    read_lines,
    read_orders,
    read_raw,
    read_unmaterialized_models,
)
from ordermill.queries.modelling import stg_customers
from ordermill.sources.tables import read_table, table_path

SPOT_CHECK_WEEK = date(2024, 5, 27)


def profile_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a new snapshot's four profiles, and return the summary of volumes, dates and data quality issues."""
    return reports.publish_source_profiles(
        read_raw(spark, data_dir), open_store(spark, target)
    )["profile_source"]


def verify_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    week: date = SPOT_CHECK_WEEK,
) -> DataFrame:
    """Build the marts, write their three acceptance reports, and return the counts and coverage report."""
    warehouse = open_warehouse(
        spark, target, raw_path=table_path(data_dir, CURRENT_SNAPSHOT)
    )
    build.publish_marts(warehouse)
    return reports.publish_acceptance_reports(warehouse, week)["verify_marts"]


def profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a build's control totals directly from the raw snapshot."""
    return profiling.profile_snapshot(read_raw(spark, data_dir))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, order and customer counts, and the date range."""
    return profiling.profile_overview(read_table(spark, data_dir, CURRENT_SNAPSHOT))


def profile_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent raw phone values."""
    return profiling.profile_top_phones(read_table(spark, data_dir, CURRENT_SNAPSHOT))


def profile_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a missing or invalid email."""
    return profiling.profile_invalid_emails(
        read_table(spark, data_dir, CURRENT_SNAPSHOT)
    )


def profile_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose total differs by more than a cent from the sum of all lines with the same order ID."""
    return profiling.profile_total_mismatches(read_raw(spark, data_dir))


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and distinct prices per raw product code and name."""
    return profiling.profile_products(read_raw(spark, data_dir))


def profile_winning_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product code's weeks as top seller without building any marts."""
    return profiling.profile_winning_weeks(read_raw(spark, data_dir))


def profile_exact_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose total does not exactly match the sum of their own items."""
    return profiling.profile_exact_mismatches(read_raw(spark, data_dir))


def profile_repeated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that list a product code more than once."""
    return profiling.profile_repeated_products(read_raw(spark, data_dir))


def profile_tied_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks with more than one top seller."""
    return profiling.profile_tied_weeks(read_raw(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the current and prior snapshots, to detect drift in the export."""
    return profiling.profile_columns(
        {
            snapshot: read_raw(spark, data_dir, snapshot)
            for snapshot in (CURRENT_SNAPSHOT, PRIOR_SNAPSHOT)
        }
    )


def exact_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose total does not exactly match the sum of their own items, with the difference."""
    return profiling.exact_total_gaps(read_orders(spark, data_dir))


def repeated_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that appear on multiple lines of an order, with their distinct price counts."""
    return profiling.repeated_product_orders(read_orders(spark, data_dir))


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw snapshot, both dimensions and both fact tables."""
    models = read_unmaterialized_models(spark, data_dir)
    return verification.verify_row_counts(
        models.prepared("dim_product", "dim_customer")
    )


def verify_week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks and rows in the weekly report."""
    return verification.verify_week_coverage(
        aggregate_weekly_sales(read_lines(spark, data_dir))
    )


def verify_missing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers missing a phone number and those missing an email."""
    return verification.verify_missing_contacts(stg_customers(spark, data_dir))


def verify_winning_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's count of top-seller weeks between the weekly report and the raw snapshot."""
    weekly_df = compute_weekly_flags(read_lines(spark, data_dir))
    return verification.compare_winning_weeks(
        weekly_df, profile_winning_weeks(spark, data_dir)
    )


def verify_week_leaderboard(
    spark: SparkSession, data_dir: str, week: date = SPOT_CHECK_WEEK
) -> DataFrame:
    """Return one week of the weekly report, ordered by descending revenue."""
    models = read_unmaterialized_models(spark, data_dir)
    return verification.verify_week_leaderboard(
        models.fct_order_items, models.dim_product, week
    )
