"""Star schema dimensions and facts. Dimensions use natural keys and keep the latest attributes (SCD Type 1)."""

from pyspark.sql import DataFrame

from ordermill.frames import latest_by
from ordermill.operators.staging import CUSTOMER_ATTRIBUTES

# The latest line supplies the product name. The name itself breaks ties between duplicate orders.
PRODUCT_DEDUP_ORDER = ("order_date", "order_id", "line_number", "product_name")

ORDER_FACT_COLUMNS = ("order_id", "customer_id", "order_date", "order_total")
LINE_FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "line_number",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "line_revenue",
)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from the staged customers."""
    return customers.select("customer_id", *CUSTOMER_ATTRIBUTES)


def dim_product(lines: DataFrame) -> DataFrame:
    """Return one row per product, with the name from its latest staged line. Prices stay in the line fact table."""
    return latest_by(lines, ["product_id"], PRODUCT_DEDUP_ORDER).select(
        "product_id", "product_name"
    )


def fct_orders(orders: DataFrame, *carried: str) -> DataFrame:
    """Return one row per staged order, with its header total. Don't sum that total after joining to lines."""
    return orders.select(*ORDER_FACT_COLUMNS, *carried)


def fct_order_items(lines: DataFrame) -> DataFrame:
    """Return one row per staged line, with the price paid and the order's customer and date."""
    return lines.select(*LINE_FACT_COLUMNS)
