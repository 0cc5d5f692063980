"""Streaming tables built from the order feed: an order line log, current orders and current customers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ordermill.frames import latest_by, create_local_dataframe, union_all
from ordermill.operators import feed, staging
from ordermill.operators.marts import LINE_FACT_COLUMNS
from ordermill.plans.merge import INVALID_MESSAGES
from ordermill.schema import FEED_SCHEMA
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Draft, TableStore
from ordermill.streaming.runner import (
    empty_batch_like,
    start_stream_to_store,
    create_stream_writer,
)

CURRENT_ORDERS = "current_orders"
CURRENT_CUSTOMERS = "dim_customer"

_ORDER_VALUES = ("customer_id", "order_date", "order_total")

# Sort by order date and ID first, so that a late correction to an old order can't override a newer order.
_OBSERVATION_DEDUP_ORDER = (
    "order_date",
    "order_id",
    *feed.VERSION_ORDER,
    *staging.CUSTOMER_ATTRIBUTES,
)


def stream_order_items(
    messages: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append the line items of every order version to a Parquet log, deduplicating messages by ``feed_id``.

    The state holds one ID per message seen. The file sink's commit log hides files from incomplete batches.
    """
    upserts_df = messages.filter(
        feed.is_valid_message() & feed.is_upsert()
    ).dropDuplicates(["feed_id"])
    return create_stream_writer(
        _build_line_log_rows(upserts_df), f"{target}/checkpoint", interval
    ).start(f"{target}/lines", "parquet")


def read_line_log(spark: SparkSession, target: str) -> DataFrame:
    """Read the order line log written by :func:`stream_order_items`."""
    schema = _build_line_log_rows(create_local_dataframe(spark, [], FEED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{target}/lines")


def stream_current_orders(
    messages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain each order's latest version and version count, and quarantine invalid messages.

    A deleted order is kept as a tombstone, so that an older, late-arriving upsert doesn't restore it.
    """
    if store.is_empty():
        store.replace(
            **{
                CURRENT_ORDERS: _get_latest_versions(
                    _extract_order_versions(empty_batch_like(messages))
                )
            }
        )
    return start_stream_to_store(
        messages.dropDuplicates(["feed_id"]),
        store,
        _upsert_orders,
        interval,
        stateful=True,
    )


def read_current_orders(store: TableStore) -> DataFrame:
    """Read the orders table maintained by :func:`stream_current_orders`."""
    return store.read(CURRENT_ORDERS).drop("changed_at")


def stream_dim_customer(
    raw_df: DataFrame,
    messages: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Seed the customer dimension from a snapshot, then upsert names and contact details from later orders.

    An order still counts if it is later corrected or deleted, and deleting an order never deletes a customer.
    """
    if store.is_empty():
        snapshot_orders_df = staging.stg_orders(
            union_all([raw_df, empty_batch_like(messages)])
        )
        with store.draft() as draft:
            draft.write(
                CURRENT_CUSTOMERS,
                _get_latest_observations(
                    _extract_customer_observations(snapshot_orders_df)
                ),
                "customer_id",
            )
            draft.publish()
    return start_stream_to_store(messages, store, _upsert_customers, interval)


def read_current_customers(store: TableStore) -> DataFrame:
    """Read the customers maintained by :func:`stream_dim_customer`. ``feed_id`` is null for rows from the snapshot."""
    return store.read(CURRENT_CUSTOMERS).select(
        "customer_id", *staging.CUSTOMER_ATTRIBUTES, "feed_id"
    )


def _build_line_log_rows(upserts_df: DataFrame) -> DataFrame:
    return staging.stg_order_items(staging.stg_orders(upserts_df), "feed_id").select(
        "feed_id", *LINE_FACT_COLUMNS
    )


def _extract_order_versions(deduplicated_df: DataFrame) -> DataFrame:
    return feed.parse_valid_messages(deduplicated_df).select(
        "order_id",
        *feed.VERSION_ORDER,
        (~feed.is_upsert()).alias("is_deleted"),
        *[when(feed.is_upsert(), col(name)).alias(name) for name in _ORDER_VALUES],
        lit(1).cast("bigint").alias("versions"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct(*feed.VERSION_ORDER, "is_deleted", *_ORDER_VALUES)).alias(
        "latest"
    )
    per_order_df = versions.groupBy("order_id").agg(
        latest, F.sum("versions").alias("versions")
    )
    return per_order_df.select("order_id", "latest.*", "versions")


def _upsert(
    draft: Draft,
    table: str,
    key: str,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``updates_df`` into the table, using ``merge_fn`` to merge new and existing rows with the same key."""
    updates_df = materialize(merge_fn(updates_df))
    existing_df = draft.matching(table, updates_df.select(key))
    draft.replace_keys(
        table, updates_df.select(key), merge_fn(existing_df.unionByName(updates_df))
    )


def _upsert_orders(draft: Draft, new_messages: DataFrame) -> None:
    run_in_parallel(
        new_messages.sparkSession,
        lambda: _upsert(
            draft,
            CURRENT_ORDERS,
            "order_id",
            _extract_order_versions(new_messages),
            _get_latest_versions,
        ),
        lambda: draft.append(INVALID_MESSAGES, feed.get_invalid_messages(new_messages)),
    )


def _extract_customer_observations(orders_df: DataFrame) -> DataFrame:
    return staging.clean_contacts(orders_df.filter(col("customer_id").isNotNull()))


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    return latest_by(observations, ["customer_id"], _OBSERVATION_DEDUP_ORDER)


def _upsert_customers(draft: Draft, messages: DataFrame) -> None:
    upserts_df = feed.parse_valid_messages(messages).filter(feed.is_upsert())
    _upsert(
        draft,
        CURRENT_CUSTOMERS,
        "customer_id",
        _extract_customer_observations(upserts_df),
        _get_latest_observations,
    )
