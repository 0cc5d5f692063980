"""Queries that build the staging layer, star schema and weekly report from ``raw_orders``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordermill.functions import contacts, periods
from ordermill.functions.items import item_count, json_kind
from ordermill.operators import marts, staging, weekly
from ordermill.plans import build
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    open_warehouse,
    read_headers,
    read_lines,
    read_orders,
    stored,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_table, table_path


def materialize_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the three staging views, four tables and the weekly view, and return their row counts."""
    return build.materialize_marts(
        open_warehouse(spark, target, raw_path=table_path(data_dir, CURRENT_SNAPSHOT))
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders, replacing the items with their JSON type and count."""
    item_summary_columns = {
        "items_kind": json_kind("order_items"),
        "item_count": item_count("order_items"),
    }
    return (
        read_orders(spark, data_dir)
        .withColumns(item_summary_columns)
        .drop("order_items", "items_text")
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's attributes from their latest order, without persisting the result."""
    return staging.stg_customers(read_headers(spark, data_dir))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's items into typed order lines with a line key and exact revenue."""
    return read_lines(spark, data_dir)


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the phone number and email of every order."""
    cleaned_df = staging.clean_contacts(read_table(spark, data_dir, CURRENT_SNAPSHOT))
    return cleaned_df.select("order_id", "customer_phone", "customer_email")


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw phone value with its row count and cleaned value."""
    counts_df = (
        read_table(spark, data_dir, CURRENT_SNAPSHOT)
        .groupBy("customer_phone")
        .agg(count("*").alias("records"))
    )
    return counts_df.withColumn("cleaned_phone", contacts.clean_phone("customer_phone"))


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw email value with its row count and cleaned value."""
    counts_df = (
        read_table(spark, data_dir, CURRENT_SNAPSHOT)
        .groupBy("customer_email")
        .agg(count("*").alias("records"))
    )
    return counts_df.withColumn("cleaned_email", contacts.clean_email("customer_email"))


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension and read it back."""
    return stored(
        marts.dim_customer(stg_customers(spark, data_dir)), "dim_customer", target
    )


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension and read it back."""
    return stored(marts.dim_product(read_lines(spark, data_dir)), "dim_product", target)


def fct_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the order fact table and read it back."""
    return stored(marts.fct_orders(read_headers(spark, data_dir)), "fct_orders", target)


def fct_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the order line fact table and read it back."""
    return stored(
        marts.fct_order_items(read_lines(spark, data_dir)), "fct_order_items", target
    )


def agg_weekly_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders and revenue by week and product, and flag each week's top sellers."""
    return weekly.build_weekly_report(read_lines(spark, data_dir))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order date with its row count and the start of its reporting week."""
    daily_counts_df = (
        read_headers(spark, data_dir)
        .groupBy("order_date")
        .agg(count("*").alias("order_rows"))
    )
    return daily_counts_df.withColumn("week_start", periods.week_start("order_date"))


def top_seller_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each week's top sellers by revenue, units and order count, to show where the rankings differ."""
    weekly_sales_df = materialize(
        weekly.aggregate_weekly_sales(read_lines(spark, data_dir))
    )
    measure_by_flag = {
        "leads_revenue": "revenue",
        "leads_units": "units_sold",
        "leads_orders": "order_count",
    }
    return weekly.flag_top_sellers(weekly_sales_df, measure_by_flag)
