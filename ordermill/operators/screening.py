"""Row-level data quality screening of a snapshot, and the impact of quarantined rows on the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    struct,
    when,
)

from ordermill.frames import lookup_join
from ordermill.functions.contacts import clean_email, clean_phone
from ordermill.functions.items import has_overflowing_line, item_texts, row_item_total
from ordermill.functions.periods import week_start
from ordermill.functions.rules import (
    invalid_item_count,
    has_invalid_header,
    has_no_items,
    has_total_mismatch,
)
from ordermill.functions.text import to_id
from ordermill.operators.checks import check_unique
from ordermill.operators.staging import stg_order_items, stg_orders
from ordermill.operators.weekly import (
    WEEKLY_KEY,
    flag_top_sellers,
    aggregate_weekly_sales,
)
from ordermill.schema import ITEM_KEYS, RAW_COLUMNS
from ordermill.sources.scratch import materialize

QUALITY_FLAGS = ("bad_header", "no_items", "bad_item", "bad_total", "repeated_id")


def flag_invalid_orders(raw: DataFrame) -> DataFrame:
    """Return staged orders with the quality flags, ``quarantined`` if any is set, and the raw values in ``source``.

    Only ``repeated_id`` depends on other rows. It quarantines every duplicate, since none is known to be correct.
    The duplicate IDs are materialized first, so that a small set is broadcast and the orders aren't shuffled.
    """
    with_typed_id = raw.withColumn("typed_id", to_id("order_id"))
    duplicate_ids = materialize(check_unique(with_typed_id, "typed_id"))
    flagged_raw = lookup_join(with_typed_id, duplicate_ids, ["typed_id"]).select(
        *raw.columns,
        struct(*RAW_COLUMNS).alias("source"),
        has_invalid_header().alias("bad_header"),
        col("n").isNotNull().alias("repeated_id"),
    )
    orders = stg_orders(flagged_raw).withColumn(
        "texts", item_texts("order_items", *ITEM_KEYS)
    )
    flagged_orders = orders.withColumns(
        {
            "no_items": has_no_items("order_items"),
            "bad_item": invalid_item_count("order_items", "texts") > 0,
            "bad_total": has_total_mismatch("order_total", row_item_total("texts"))
            | has_overflowing_line("texts"),
        }
    )
    return flagged_orders.withColumn("quarantined", greatest(*QUALITY_FLAGS)).drop(
        "texts"
    )


def weekly_quality_trend(flagged_orders: DataFrame) -> DataFrame:
    """Count rows with each quality flag, and rows without a valid phone or email, per order week."""
    return flagged_orders.groupBy(week_start("order_date").alias("week_start")).agg(
        count("*").alias("order_rows"),
        *[count_if(flag).alias(flag) for flag in (*QUALITY_FLAGS, "quarantined")],
        count_if(clean_phone("customer_phone").isNull()).alias("missing_phones"),
        count_if(clean_email("customer_email").isNull()).alias("missing_emails"),
    )


def weekly_product_accepted(flagged_orders: DataFrame) -> DataFrame:
    """Compute weekly revenue and top sellers both for all rows with a valid date and for accepted rows only."""
    lines = stg_order_items(
        flagged_orders.filter(col("order_date").isNotNull()), "quarantined"
    )
    is_accepted = ~col("quarantined")
    sales = aggregate_weekly_sales(
        lines,
        F.sum(when(is_accepted, col("line_revenue"))).alias("accepted_revenue"),
        count_distinct(when(is_accepted, col("order_id"))).alias("accepted_orders"),
    )
    measures = {"is_top_seller": "revenue", "accepted_top_seller": "accepted_revenue"}
    return flag_top_sellers(
        materialize(sales.drop("units_sold", "order_count")), measures
    ).select(
        *WEEKLY_KEY,
        "revenue",
        "is_top_seller",
        "accepted_revenue",
        "accepted_orders",
        "accepted_top_seller",
    )
