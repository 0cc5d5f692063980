"""Daily data quality metrics for the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.frames import union_all
from ordermill.functions.rules import (
    invalid_item_count,
    has_invalid_header,
    has_no_items,
)
from ordermill.operators import feed
from ordermill.operators.staging import parse_items
from ordermill.sources.store import Draft, TableStore
from ordermill.streaming.runner import empty_batch_like, start_stream_to_store

FEED_QUALITY = "feed_quality"
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def daily_feed_quality(deliveries_df: DataFrame) -> DataFrame:
    """Count deliveries, and distinct messages by category, per change date. Accepts streaming or batch input."""
    dated_df = deliveries_df.withColumn("change_date", col("changed_at").cast("date"))
    is_valid_upsert = feed.is_valid_message() & feed.is_upsert()
    conditions = {
        "messages": lit(True),
        "late": col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD),
        "unusable": ~feed.is_valid_message(),
        "deletes": feed.is_valid_message() & ~feed.is_upsert(),
        "bad_headers": is_valid_upsert & has_invalid_header(),
        "bad_items": is_valid_upsert
        & (has_no_items("order_items") | (invalid_item_count("order_items") > 0)),
    }
    # Compute the flags before deduplicating to keep the text columns out of the shuffle.
    flags_df = parse_items(dated_df).select(
        "feed_id",
        "change_date",
        *[condition.alias(name) for name, condition in conditions.items()]
    )
    combined_df = union_all(
        [
            dated_df.select("change_date", lit(True).alias("deliveries")),
            flags_df.dropDuplicates(["feed_id"]),
        ]
    )
    return combined_df.groupBy("change_date").agg(
        *[count_if(name).alias(name) for name in ("deliveries", *conditions)]
    )


def stream_feed_quality(
    deliveries_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Stream :func:`daily_feed_quality` to the store's ``feed_quality`` table, which has one row per day."""
    daily_metrics_df = daily_feed_quality(deliveries_df)
    if store.is_empty():
        store.replace(**{FEED_QUALITY: empty_batch_like(daily_metrics_df)})
    return start_stream_to_store(
        daily_metrics_df,
        store,
        _overwrite_daily_quality,
        interval,
        stateful=True,
        output_mode="complete",
    )


def _overwrite_daily_quality(draft: Draft, days: DataFrame) -> None:
    draft.write(FEED_QUALITY, days.hint("rebalance"))
