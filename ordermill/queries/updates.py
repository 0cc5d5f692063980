"""Change detection and incremental mart updates from ``raw_orders_prior``, ``raw_orders`` and ``order_feed``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import changes
from ordermill.operators.marts import dim_customer
from ordermill.operators.staging import stg_customers
from ordermill.operators.weekly import aggregate_weekly_revenue
from ordermill.plans import merge, stored_weekly
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    PRIOR_SNAPSHOT,
    open_store,
    read_headers,
    read_lines,
    read_raw,
)
from ordermill.sources.tables import read_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders inserted, deleted or updated in the current snapshot, and the fields that changed."""
    return changes.snapshot_diff(
        read_table(spark, data_dir, PRIOR_SNAPSHOT),
        read_table(spark, data_dir, CURRENT_SNAPSHOT),
    )


def weekly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the past weeks restated by the current snapshot, with their revenue deltas and top sellers."""
    prior_df, current_df = (
        aggregate_weekly_revenue(read_lines(spark, data_dir, snapshot))
        for snapshot in (PRIOR_SNAPSHOT, CURRENT_SNAPSHOT)
    )
    return changes.weekly_restatement(prior_df, current_df)


def line_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line keys that map to different products in the prior and current snapshots."""
    return changes.line_key_drift(
        read_table(spark, data_dir, PRIOR_SNAPSHOT),
        read_table(spark, data_dir, CURRENT_SNAPSHOT),
    )


def merge_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the current snapshot's customers into the prior dimension, and report the merge action for each."""
    prior_df, current_df = (
        dim_customer(stg_customers(read_headers(spark, data_dir, snapshot)))
        for snapshot in (PRIOR_SNAPSHOT, CURRENT_SNAPSHOT)
    )
    store = open_store(spark, target)
    if store.is_empty():
        store.replace(dim_customer=prior_df)
    return merge.merge_dim_customer(store, current_df)


def merge_order_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the snapshot's order fact table, and read it back."""
    return _merge_and_read_fact(spark, data_dir, target, "fct_orders")


def merge_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the lines of every order changed by the feed in the order line fact table, and read it back."""
    return _merge_and_read_fact(spark, data_dir, target, "fct_order_items")


def refresh_weekly_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored weekly report from the prior snapshot to the current one, recomputing only changed weeks."""
    store = open_store(spark, target)
    stored_weekly.initialize_weekly_report(
        store, read_raw(spark, data_dir, PRIOR_SNAPSHOT)
    )
    return stored_weekly.refresh_weekly_incremental(
        store, read_table(spark, data_dir, PRIOR_SNAPSHOT), read_raw(spark, data_dir)
    )


def _merge_and_read_fact(
    spark: SparkSession, data_dir: str, target: str | None, fact: str
) -> DataFrame:
    store = open_store(spark, target)
    merge.initialize_facts(store, read_raw(spark, data_dir), [fact])
    merge.merge_feed(store, read_table(spark, data_dir, "order_feed"))
    return store.read(fact)
