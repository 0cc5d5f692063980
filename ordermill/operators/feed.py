"""Change feed processing: full-row order upserts and deletes, delivered at least once and possibly out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from ordermill.frames import latest_by
from ordermill.functions.text import to_id
from ordermill.operators.staging import parse_items, typed_header_columns
from ordermill.schema import RAW_COLUMNS

UPSERT = "upsert"
DELETE = "delete"
CHANGE_TYPES = (UPSERT, DELETE)

# Sort key for picking an order's latest message: by event time at the source, not by arrival time.
VERSION_ORDER = ("changed_at", "feed_id")


def is_valid_message() -> Column:
    """Return whether a raw message has a known change type and a parseable order id. Never null."""
    is_known_type = coalesce(col("change_type").isin(*CHANGE_TYPES), lit(False))
    return is_known_type & to_id("order_id").isNotNull()


def is_upsert() -> Column:
    """Return whether a message is an upsert, which carries a complete new version of its order."""
    return col("change_type") == UPSERT


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Return valid messages with typed header columns. Items stay as text so superseded versions are never parsed."""
    return feed.filter(is_valid_message()).withColumns(typed_header_columns())


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return invalid messages in their raw form, deduplicated by ``feed_id``."""
    return feed.filter(~is_valid_message()).dropDuplicates(["feed_id"])


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each order."""
    payload_columns = [name for name in RAW_COLUMNS if name != "order_id"]
    return latest_by(
        parse_valid_messages(feed),
        ["order_id"],
        [*VERSION_ORDER, "change_type", *payload_columns],
    )


def filter_newer_than_applied(
    latest_messages: DataFrame, applied: DataFrame
) -> DataFrame:
    """Keep messages that are newer than their order's applied version, or whose order has no applied version."""
    version = struct(*VERSION_ORDER)
    joined = latest_messages.join(
        applied.select("order_id", version.alias("_applied")), "order_id", "left"
    )
    return joined.filter(col("_applied").isNull() | (version > col("_applied"))).drop(
        "_applied"
    )


def stage_upserted_orders(messages: DataFrame) -> DataFrame:
    """Filter valid messages to upserts and convert them to staged orders."""
    return parse_items(messages.filter(is_upsert()))
