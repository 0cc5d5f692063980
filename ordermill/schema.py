"""Input table schemas and the decimal types used by the models."""

from pyspark.sql.types import DecimalType

# The columns of an order export, in CSV header order.
RAW_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "order_id",
    "order_date",
    "order_total",
    "order_items",
)

# The keys of each object in the ``order_items`` JSON array.
ITEM_KEYS = ("product_id", "product_name", "quantity", "price")

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
FEED_SCHEMA = f"feed_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, change_type string, {RAW_SCHEMA}"
LOADS_SCHEMA = "load_id bigint, requested_at timestamp_ntz, source_kind string, source_url string, validate_only boolean"
FILES_SCHEMA = "file_id bigint, load_id bigint, file_name string, content binary"

INPUT_SCHEMAS = {
    "raw_orders": RAW_SCHEMA,
    "raw_orders_prior": RAW_SCHEMA,
    "order_feed": FEED_SCHEMA,
    "snapshot_loads": LOADS_SCHEMA,
    "snapshot_files": FILES_SCHEMA,
}

# Use decimals, never floats, for money: top-seller ties and one-cent differences require exact comparisons.
ID = DecimalType(38, 0)
QUANTITY = DecimalType(18, 0)
MONEY = DecimalType(18, 2)
LINE_REVENUE = DecimalType(20, 2)

# Result types for sums of QUANTITY, MONEY and LINE_REVENUE.
QUANTITY_SUM = DecimalType(28, 0)
MONEY_SUM = DecimalType(28, 2)
REVENUE_SUM = DecimalType(30, 2)
