"""Incrementally maintain the weekly top-seller report by adding new order versions and retracting old ones.

The snapshot's order lines are immutable. Once the feed changes an order, its row in ``order_versions`` masks its
snapshot lines, and its current lines, if any, are stored in ``feed_lines``. These tables are partitioned by order ID.
Narrower copies of both line tables, partitioned by week, hold the columns that determine a product's name. As a
result, a batch's I/O scales with the orders and weeks it changes, not with the size of the snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from ordermill.frames import join_null_safe, lookup_join, union_all
from ordermill.functions.periods import week_start
from ordermill.operators import feed, weekly
from ordermill.operators.marts import PRODUCT_DEDUP_ORDER
from ordermill.operators.staging import stg_order_items, stg_orders
from ordermill.plans.merge import (
    ORDER_VERSIONS,
    record_versions,
    get_unapplied_messages,
)
from ordermill.plans.stored_weekly import WEEKLY_LEDGER, write_weekly_ledger
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Draft, Release, TableStore
from ordermill.streaming.runner import start_stream_to_store

SNAPSHOT_LINES = "snapshot_lines"
FEED_LINES = "feed_lines"
SNAPSHOT_NAMES = "snapshot_names"
FEED_NAMES = "feed_names"

_NAME_COLUMNS = (*weekly.WEEKLY_KEY, *PRODUCT_DEDUP_ORDER)


def stream_weekly_product(
    raw_df: DataFrame,
    messages: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Bootstrap the weekly report from a snapshot and update it from the feed. Read it with ``read_weekly_report``."""
    if store.is_empty():
        with scratch_scope(store.spark), store.draft() as draft:
            draft.write(
                SNAPSHOT_LINES, _build_report_lines(stg_orders(raw_df)), "order_id"
            )
            lines = draft.read(SNAPSHOT_LINES)
            run_in_parallel(
                store.spark,
                lambda: draft.write(
                    SNAPSHOT_NAMES, lines.select(*_NAME_COLUMNS), "week_start"
                ),
                lambda: write_weekly_ledger(draft, weekly.build_weekly_ledger(lines)),
            )
            draft.publish()
    return start_stream_to_store(messages, store, _apply_messages, interval)


def _build_report_lines(orders: DataFrame) -> DataFrame:
    lines = stg_order_items(orders).drop("order_item_id", "customer_id", "unit_price")
    return lines.withColumn("week_start", week_start("order_date"))


def _read_current_lines(release: Release, order_ids: DataFrame) -> DataFrame:
    """Return the current lines of the given orders."""
    snapshot_lines = release.matching(SNAPSHOT_LINES, order_ids)
    if ORDER_VERSIONS not in release:
        return snapshot_lines
    unchanged_lines = snapshot_lines.join(
        release.matching(ORDER_VERSIONS, order_ids), "order_id", "left_anti"
    )
    return unchanged_lines.unionByName(release.matching(FEED_LINES, order_ids))


def _read_current_names(release: Release, keys: DataFrame) -> DataFrame:
    """Return the current lines for the given (week, product) keys, with the columns that determine product names."""

    def read_for_keys(table: str) -> DataFrame:
        return join_null_safe(
            release.matching(table, keys.select("week_start")),
            keys,
            weekly.WEEKLY_KEY,
            "left_semi",
        )

    snapshot_names = materialize(read_for_keys(SNAPSHOT_NAMES))
    changed_orders = release.matching(ORDER_VERSIONS, snapshot_names.select("order_id"))
    return snapshot_names.join(changed_orders, "order_id", "left_anti").unionByName(
        read_for_keys(FEED_NAMES)
    )


def _replace_feed_names(
    draft: Draft, weeks: DataFrame, changed_orders: DataFrame
) -> None:
    names = (
        draft.matching(FEED_LINES, changed_orders)
        .dropna(subset=["product_id"])
        .select(*_NAME_COLUMNS)
    )
    if FEED_NAMES in draft:
        names = names.unionByName(
            draft.matching(FEED_NAMES, weeks).join(
                changed_orders, "order_id", "left_anti"
            )
        )
    draft.replace_keys(FEED_NAMES, weeks, names)


def _apply_messages(draft: Draft, messages: DataFrame) -> None:
    unapplied_messages = get_unapplied_messages(draft, messages)
    changed_orders = unapplied_messages.select("order_id")
    old_lines = _read_current_lines(draft.base, changed_orders)
    new_lines = _build_report_lines(feed.stage_upserted_orders(unapplied_messages))
    deltas = union_all(
        [
            weekly.build_weekly_ledger(new_lines),
            weekly.negate_ledger_entries(weekly.build_weekly_ledger(old_lines)),
        ]
    )
    deltas, *_ = run_in_parallel(
        messages.sparkSession,
        lambda: materialize(deltas),
        lambda: record_versions(draft, unapplied_messages),
        lambda: draft.replace_keys(FEED_LINES, changed_orders, new_lines),
    )
    weeks = deltas.select("week_start").distinct()
    _replace_feed_names(draft, weeks, changed_orders)
    stored_entries = _recompute_latest_lines(
        draft.matching(WEEKLY_LEDGER, weeks), changed_orders, draft
    )
    write_weekly_ledger(
        draft,
        weekly.sum_ledger_entries(union_all([stored_entries, deltas])),
        replacing=weeks,
    )


def _recompute_latest_lines(
    ledger: DataFrame, changed_orders: DataFrame, draft: Draft
) -> DataFrame:
    """Return entries equivalent to ``ledger``, with ``latest_line`` recomputed where it came from a changed order.

    Unlike a sum, a maximum can't be retracted, so it is recomputed from the draft's lines for those rows only.
    """
    with_order_id = ledger.withColumn("order_id", col("latest_line.order_id"))
    flagged = materialize(
        lookup_join(
            with_order_id,
            changed_orders.withColumn("is_stale", lit(True)),
            ["order_id"],
        )
    )
    cleared = flagged.withColumn(
        "latest_line", when(isnull("is_stale"), col("latest_line"))
    ).select(*ledger.columns)
    candidates = _read_current_names(
        draft, materialize(flagged.filter("is_stale").select(*weekly.WEEKLY_KEY))
    )
    return union_all(
        [
            cleared,
            candidates.groupBy(*weekly.WEEKLY_KEY).agg(weekly.latest_line_aggregate()),
        ]
    )
