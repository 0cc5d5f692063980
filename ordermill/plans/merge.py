"""Incremental merges that update the stored marts without a full rebuild."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.operators import feed, marts, staging
from ordermill.operators.changes import customer_changes
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Draft, TableStore

# Last applied version of each order, including deletes, so a stale late-arriving message can't overwrite it.
ORDER_VERSIONS = "order_versions"
INVALID_MESSAGES = "unusable_messages"

# Maps each fact table that supports feed merges to the function that builds its rows from staged orders.
FACT_BUILDERS = {
    "fct_orders": lambda orders: marts.fct_orders(orders, "feed_id"),
    "fct_order_items": lambda orders: marts.fct_order_items(
        staging.stg_order_items(orders)
    ),
}


def merge_dim_customer(store: TableStore, customers: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to the store's ``dim_customer`` so that it matches ``customers``.

    Returns the merge action for each customer, which is also published as ``customer_changes``.
    """
    with store.draft() as draft:
        draft.write(
            "customer_changes", customer_changes(draft.read("dim_customer"), customers)
        )
        changes = draft.read("customer_changes")
        changed = changes.filter(col("merge_action") != "keep")
        upserts = changed.filter(col("merge_action") != "delete").drop("merge_action")
        draft.replace_keys("dim_customer", changed.select("customer_id"), upserts)
        draft.publish()
    return changes


def initialize_facts(
    store: TableStore, raw: DataFrame, facts: Sequence[str] = tuple(FACT_BUILDERS)
) -> None:
    """Bootstrap the fact tables for :func:`merge_feed` from a snapshot. Does nothing if the store is not empty."""
    orders = staging.stg_orders(raw).withColumn("feed_id", lit(None).cast("bigint"))
    if store.is_empty():
        with store.draft() as draft:
            writes = [
                partial(draft.write, fact, FACT_BUILDERS[fact](orders), "order_id")
                for fact in facts
            ]
            run_in_parallel(store.spark, *writes)
            draft.publish()


def merge_feed(store: TableStore, messages: DataFrame) -> None:
    """Merge feed messages into the store's fact tables in a single atomic release.

    An order's latest message replaces all of its stored rows, so removed items leave no stale lines. The merge is
    idempotent: messages may be out of order, duplicated or split across calls. Invalid messages are written to a
    dead-letter table.
    """
    with scratch_scope(store.spark), store.draft() as draft:
        winners = get_unapplied_messages(draft, messages)
        keys = winners.select("order_id")
        orders = feed.stage_upserted_orders(winners)
        run_in_parallel(
            store.spark,
            partial(record_versions, draft, winners),
            partial(set_aside_unusable, draft, messages),
            *[
                partial(draft.replace_keys, fact, keys, build_fact(orders))
                for fact, build_fact in FACT_BUILDERS.items()
                if fact in draft
            ],
        )
        draft.publish()


def get_unapplied_messages(draft: Draft, messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each order, unless that version or a newer one was already applied."""
    winners = materialize(feed.get_latest_messages(messages))
    if ORDER_VERSIONS not in draft.base:
        return winners
    return materialize(
        feed.filter_newer_than_applied(
            winners, draft.base.matching(ORDER_VERSIONS, winners.select("order_id"))
        )
    )


def record_versions(draft: Draft, winners: DataFrame) -> None:
    """Upsert each message in ``winners`` as the last applied version of its order."""
    draft.replace_keys(
        ORDER_VERSIONS,
        winners.select("order_id"),
        winners.select("order_id", *feed.VERSION_ORDER),
    )


def set_aside_unusable(draft: Draft, messages: DataFrame) -> None:
    """Upsert invalid messages into the dead-letter table by ``feed_id`` for manual review."""
    invalid_messages = feed.get_invalid_messages(messages)
    draft.replace_keys(
        INVALID_MESSAGES, invalid_messages.select("feed_id"), invalid_messages
    )
