"""The staging layer: parses raw order strings into typed orders, customers and lines.

Invalid values become null and are left for the data quality checks to report. No order is dropped or deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit, posexplode

from ordermill.frames import latest_by
from ordermill.functions.contacts import clean_email, clean_phone
from ordermill.functions.items import (
    restore_item_text,
    item_list,
    item_text,
    line_revenue,
    parse_with_checksum,
    fallback_json_elements,
    unwrap_verified_json,
)
from ordermill.functions.text import (
    parse_iso_date,
    to_id,
    to_money,
    to_quantity,
    trim_to_null,
)
from ordermill.schema import ITEM_KEYS

CUSTOMER_ATTRIBUTES = ("customer_name", "customer_phone", "customer_email")

# The latest order supplies the customer attributes. They also break ties, so the result is deterministic.
CUSTOMER_DEDUP_ORDER = ("order_date", "order_id", *CUSTOMER_ATTRIBUTES)

LINE_COLUMNS = (
    "order_id",
    "line_number",
    "order_item_id",
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "line_revenue",
)


def typed_header_columns() -> dict[str, Column]:
    """Return the expressions that cast and clean the raw order header columns, keyed by column name."""
    return {
        "customer_id": to_id("customer_id"),
        "customer_name": trim_to_null("customer_name"),
        "order_id": to_id("order_id"),
        "order_date": parse_iso_date("order_date"),
        "order_total": to_money("order_total"),
    }


def cleaned_contact_columns() -> dict[str, Column]:
    """Return the expressions that clean the contact columns of a raw or staged row."""
    return {
        "customer_phone": clean_phone("customer_phone"),
        "customer_email": clean_email("customer_email"),
    }


def line_column_steps() -> list[dict[str, Column]]:
    """Return the ``withColumns`` steps from ``item`` to line: raw strings, typed values, then derived columns."""
    element = get("elements", col("line_number"))
    return [
        {f"item_{key}": item_text("item", key) for key in ITEM_KEYS},
        {
            "raw_product_id": restore_item_text(
                "item_product_id", element, "product_id"
            ),
            "raw_product_name": restore_item_text(
                "item_product_name", element, "product_name"
            ),
        },
        {
            "product_id": trim_to_null("raw_product_id"),
            "product_name": trim_to_null("raw_product_name"),
            "quantity": to_quantity("item_quantity"),
            "unit_price": to_money("item_price"),
        },
        {
            "order_item_id": line_key(),
            "line_revenue": line_revenue("quantity", "unit_price"),
        },
    ]


def line_key() -> Column:
    """Build the ``<order_id>:<line_number>`` key. It is positional, so it is only stable within one snapshot."""
    return concat(
        col("order_id").cast("string"), lit(":"), col("line_number").cast("string")
    )


def parse_items(raw: DataFrame) -> DataFrame:
    """Parse ``order_items`` as a variant (null unless exactly one JSON value), keeping the raw ``items_text``."""
    parsed = raw.withColumns(
        {
            "items_text": col("order_items"),
            "_sealed": parse_with_checksum("order_items"),
        }
    )
    return parsed.withColumn(
        "order_items", unwrap_verified_json("_sealed", "order_items")
    ).drop("_sealed")


def clean_contacts(orders: DataFrame) -> DataFrame:
    """Clean the phone and email of every raw or staged order."""
    return orders.withColumns(cleaned_contact_columns())


def unpivot_contacts(orders: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each order's valid phone and email into rows of ``contact_kind`` and cleaned ``contact``."""
    contact_columns = [
        col("customer_phone").alias("phone"),
        col("customer_email").alias("email"),
    ]
    return (
        clean_contacts(orders)
        .unpivot(list(id_columns), contact_columns, "contact_kind", "contact")
        .dropna(subset=["contact"])
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Return one typed row per raw row. Contacts and any extra columns pass through unchanged.

    The JSON is parsed only if a downstream step uses ``order_items``.
    """
    return parse_items(raw.withColumns(typed_header_columns()))


def stg_customers(orders: DataFrame) -> DataFrame:
    """Return one row per customer, with the name and cleaned contacts from their latest staged order.

    All attributes come from that one order: an invalid email gives null even if an older order had a valid one.
    """
    latest = latest_by(clean_contacts(orders), ["customer_id"], CUSTOMER_DEDUP_ORDER)
    return latest.select("customer_id", *CUSTOMER_ATTRIBUTES)


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode the parsed ``order_items``, adding ``line_number`` and the columns of :func:`line_column_steps`."""
    orders = orders.withColumn("elements", fallback_json_elements("items_text"))
    lines = orders.select(
        "*", posexplode(item_list("order_items")).alias("line_number", "item")
    )
    for step in line_column_steps():
        lines = lines.withColumns(step)
    return lines


def stg_order_items(orders: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one keyed line per item of the staged orders, with the order's ``passthrough_columns`` first.

    A product listed twice produces two lines. An order without an item array produces none.
    """
    return explode_items(orders).select(*passthrough_columns, *LINE_COLUMNS)
