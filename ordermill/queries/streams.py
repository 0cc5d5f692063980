"""Streaming jobs that run until all available data in ``order_feed`` or ``snapshot_files`` is processed.

When rerun with the same ``target``, a job processes only the Parquet files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.stored_weekly import read_weekly_report
from ordermill.queries.inputs import CURRENT_SNAPSHOT, open_store, read_raw
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import read_table, stream_table
from ordermill.streaming import deliveries, orders, quality, weekly


def stream_snapshot_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and stage CSV files as they arrive, and return the progress counts for each load."""
    store = open_store(spark, target)
    deliveries.stream_snapshot_files(
        stream_table(spark, data_dir, "snapshot_files"), store
    ).awaitTermination()
    return deliveries.read_load_progress(store)


def stream_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate feed messages and append the typed lines of every order version to a log."""
    target = target or new_scratch_path(spark, "log")
    orders.stream_order_items(
        _read_feed_stream(spark, data_dir), target
    ).awaitTermination()
    return orders.read_line_log(spark, target)


def stream_current_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest state of every order in the feed, handling late and duplicate changes."""
    store = open_store(spark, target)
    orders.stream_current_orders(
        _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return orders.read_current_orders(store)


def stream_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the snapshot's customer dimension as orders arrive."""
    store = open_store(spark, target)
    orders.stream_dim_customer(
        read_table(spark, data_dir, CURRENT_SNAPSHOT),
        _read_feed_stream(spark, data_dir),
        store,
    ).awaitTermination()
    return orders.read_current_customers(store)


def stream_weekly_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the snapshot's weekly report, retracting the sales of corrected and deleted orders."""
    store = open_store(spark, target)
    weekly.stream_weekly_product(
        read_raw(spark, data_dir), _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return read_weekly_report(store.current())


def stream_feed_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the feed's received messages, duplicates, late arrivals and data quality issues per day."""
    store = open_store(spark, target)
    quality.stream_feed_quality(
        _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(quality.FEED_QUALITY)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed")
