"""Data quality checks and screening for ``raw_orders``. Some compare against the models of ``raw_orders_prior``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.frames import with_literal_columns
from ordermill.operators import check_suite, checks, screening
from ordermill.operators.feed import CHANGE_TYPES
from ordermill.operators.models import Models
from ordermill.operators.weekly import compute_weekly_flags, build_weekly_report
from ordermill.plans import quarantine
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    PRIOR_SNAPSHOT,
    open_store,
    read_headers,
    read_lines,
    read_models,
    read_orders,
    read_raw,
    read_unmaterialized_models,
)
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_table


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 65 data quality checks on the snapshot and its models, and count the failures per check."""
    return check_suite.check_summary(Models(read_raw(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null in a required column of the snapshot and its models."""
    return check_suite.find_null_values(read_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values of keys that should be unique."""
    return check_suite.repeated_keys(read_models(spark, data_dir))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys that are orphaned when checked against the prior snapshot's parent tables."""
    child_models = Models(read_raw(spark, data_dir))
    parent_models = read_unmaterialized_models(spark, data_dir, PRIOR_SNAPSHOT)
    run_in_parallel(
        spark,
        lambda: child_models.prepared("agg_weekly_product"),
        lambda: parent_models.prepared("dim_product", "dim_customer"),
    )
    return check_suite.find_orphaned_keys(child_models, parent_models)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-seller flags and feed change types that are not among the accepted values."""
    models = Models(
        read_raw(spark, data_dir),
        agg_weekly_product=compute_weekly_flags(read_lines(spark, data_dir)),
    )
    unknown_types_df = checks.check_accepted_values(
        read_table(spark, data_dir, "order_feed"), "change_type", CHANGE_TYPES
    )
    feed_violations_df = check_suite.to_violation_rows(
        unknown_types_df, "order_feed", "change_type", "bad_value"
    )
    return check_suite.find_unaccepted_values(models).unionByName(feed_violations_df)


def check_raw_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows with a malformed ID, name, date or total."""
    return checks.check_raw_contract(read_table(spark, data_dir, CURRENT_SNAPSHOT))


def check_items_are_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders without a valid items array."""
    return checks.check_items_are_arrays(read_orders(spark, data_dir))


def check_item_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items with invalid JSON types or values."""
    return checks.check_item_contract(read_orders(spark, data_dir))


def check_order_item_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate (order, position) keys in the order lines."""
    return checks.check_order_item_grain(read_lines(spark, data_dir))


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose total differs from the sum of their lines by more than a cent."""
    return checks.check_order_totals(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def check_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot's row counts against its own fact tables and the prior snapshot's stale ones."""
    source_counts_df = materialize(
        read_orders(spark, data_dir).agg(*checks.source_count_aggregates())
    )

    def reconcile_with(snapshot: str) -> DataFrame:
        fact_dfs = read_headers(spark, data_dir, snapshot), read_lines(
            spark, data_dir, snapshot
        )
        return checks.reconcile_counts(source_counts_df, *fact_dfs)

    return with_literal_columns(
        reconcile_with(CURRENT_SNAPSHOT), facts="current"
    ).unionByName(with_literal_columns(reconcile_with(PRIOR_SNAPSHOT), facts="prior"))


def check_weekly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the prior snapshot's weekly report and metrics recomputed from the current lines."""
    return checks.check_weekly_results(
        read_lines(spark, data_dir),
        build_weekly_report(read_lines(spark, data_dir, PRIOR_SNAPSHOT)),
    )


def quarantine_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the snapshot into accepted and quarantined rows, write both, and return the latter with reasons."""
    return quarantine.quarantine_orders(
        read_raw(spark, data_dir), open_store(spark, target)
    )


def weekly_product_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue and top sellers with and without the quarantined rows."""
    return screening.weekly_product_accepted(
        screening.flag_invalid_orders(read_raw(spark, data_dir))
    )


def weekly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type and order week, to show when each first appeared."""
    return screening.weekly_quality_trend(
        screening.flag_invalid_orders(read_raw(spark, data_dir))
    )
