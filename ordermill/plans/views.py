"""The four models exposed as catalog views.

Views must be defined in SQL. Only the query structure is written here; the business logic is rendered from the
same expressions that the DataFrame operators use, so the two can't drift apart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession

from ordermill.functions.items import (
    item_list,
    parse_with_checksum,
    fallback_json_elements,
    unwrap_verified_json,
)
from ordermill.functions.periods import week_start
from ordermill.functions.rules import top_seller_flag
from ordermill.operators import staging, weekly
from ordermill.schema import RAW_COLUMNS
from ordermill.sources.catalog import Catalog


def define_staging_views(catalog: Catalog) -> None:
    """Define ``stg_orders``, ``stg_customers`` and ``stg_order_items`` over the catalog's raw table."""
    typed_columns = {
        **staging.typed_header_columns(),
        "order_items": unwrap_verified_json("sealed", "order_items"),
    }
    orders_sql = f"""
        WITH parsed AS (SELECT *, {_column_to_sql(parse_with_checksum("order_items"))} AS sealed FROM {catalog.name("raw_orders")})
        SELECT {_build_select_list(RAW_COLUMNS, typed_columns)}, parsed.order_items AS items_text FROM parsed
    """
    catalog.define_view("stg_orders", (*RAW_COLUMNS, "items_text"), orders_sql)

    dedup_order_sql = _build_select_list(
        staging.CUSTOMER_DEDUP_ORDER, staging.cleaned_contact_columns()
    )
    customers_sql = f"""
        WITH chosen AS (
            SELECT customer_id, max(struct({dedup_order_sql})) AS latest
            FROM {catalog.name("stg_orders")}
            GROUP BY customer_id
        )
        SELECT customer_id, {", ".join(f"latest.{name}" for name in staging.CUSTOMER_ATTRIBUTES)} FROM chosen
    """
    catalog.define_view(
        "stg_customers", ("customer_id", *staging.CUSTOMER_ATTRIBUTES), customers_sql
    )

    lines_sql = f"""
        SELECT * FROM (SELECT *, {_column_to_sql(fallback_json_elements("items_text"))} AS elements FROM {catalog.name("stg_orders")})
        LATERAL VIEW posexplode({_column_to_sql(item_list("order_items"))}) items AS line_number, item
    """
    for step in staging.line_column_steps():
        lines_sql = (
            f"SELECT *, {_build_select_list(list(step), step)} FROM ({lines_sql})"
        )
    lines_sql = f"SELECT {', '.join(staging.LINE_COLUMNS)} FROM ({lines_sql})"
    catalog.define_view("stg_order_items", staging.LINE_COLUMNS, lines_sql)


def define_weekly_view(catalog: Catalog) -> None:
    """Define ``agg_weekly_product`` over the catalog's order line fact and product dimension.

    The final join compares all three metrics even though only revenue determines the flag. This keeps column
    pruning identical on both sides, so Spark scans and aggregates the fact table once and reuses the result.
    """
    metrics_struct = "struct(revenue, units_sold, order_count)"
    query = f"""
        WITH sales AS (
            SELECT {_column_to_sql(week_start("order_date"))} AS week_start, product_id, {", ".join(weekly.WEEKLY_METRICS_SQL)}
            FROM {catalog.name("fct_order_items")}
            GROUP BY ALL
        ),
        named AS (SELECT * FROM sales JOIN {catalog.name("dim_product")} USING (product_id)),
        weeks AS (SELECT week_start AS monday, max({metrics_struct}) AS best FROM named GROUP BY week_start)
        SELECT {_build_select_list(weekly.WEEKLY_COLUMNS, {"is_top_seller": top_seller_flag("revenue", "best.revenue")})}
        FROM named LEFT JOIN weeks ON week_start <=> monday AND {metrics_struct} <= best
    """
    catalog.define_view("agg_weekly_product", weekly.WEEKLY_COLUMNS, query)


def _build_select_list(names: Sequence[str], expressions: Mapping[str, Column]) -> str:
    return ", ".join(
        (
            f"{_column_to_sql(expressions[name])} AS {name}"
            if name in expressions
            else name
        )
        for name in names
    )


def _column_to_sql(column: Column) -> str:
    """Render a scalar expression as SQL. Do not use for aggregates, because Spark drops their ``DISTINCT``."""
    return SparkSession.active()._jsparkSession.expression(column._jc).sql()
