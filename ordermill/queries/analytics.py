"""Sales, customer, product and market basket reports built from ``raw_orders``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import baskets, customers, estimates, identity, products, sales
from ordermill.operators.staging import stg_customers
from ordermill.operators.weekly import aggregate_weekly_revenue
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    PRIOR_SNAPSHOT,
    read_headers,
    read_lines,
    read_models,
    read_orders,
    stored,
)
from ordermill.sources.tables import read_table

REPORT_DATE = date(2025, 6, 30)


def weekly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts, customer counts, header totals and line totals per week."""
    return sales.weekly_order_totals(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def monthly_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top products by revenue, units and order count."""
    return sales.monthly_top_sellers(read_lines(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, month and product, with distinct order and customer counts at each level."""
    return sales.sales_rollup(read_lines(spark, data_dir))


def weekly_leader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top-seller margin over the runner-up, and identify ties."""
    return sales.weekly_leader_margin(
        aggregate_weekly_revenue(read_lines(spark, data_dir))
    )


def top_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's streaks of consecutive weeks as top seller."""
    return sales.top_seller_streaks(
        aggregate_weekly_revenue(read_lines(spark, data_dir))
    )


def weekly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly product revenue with the prior week, prior year, a four-week window and the weekly total."""
    return sales.weekly_product_trend(
        aggregate_weekly_revenue(read_lines(spark, data_dir))
    )


def order_lines_wide(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the star schema into one order line table for reporting tools, write it and read it back."""
    models = read_models(spark, data_dir)
    wide_df = sales.order_lines_wide(
        models.fct_order_items, models.dim_customer, models.dim_product
    )
    return stored(wide_df, "order_lines_wide", target)


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the change history of each customer's name and contact details."""
    return customers.customer_contact_history(read_headers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, distinct products and favourite product."""
    headers_df = read_headers(spark, data_dir)
    return customers.customer_lifetime_value(
        stg_customers(headers_df), headers_df, read_lines(spark, data_dir)
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(read_headers(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and spend for customer cohorts defined by first-order month."""
    return customers.cohort_retention(read_headers(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are linked, directly or transitively, by a shared phone or email."""
    return identity.customer_identity_clusters(read_headers(spark, data_dir))


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match accounts whose names and contact details differ only by typos."""
    return identity.match_similar_customers(read_headers(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price periods from its order lines."""
    return products.product_price_history(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.product_abc_classes(read_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from weekly units sold and the price paid."""
    return products.price_elasticity(read_lines(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of products bought together more than once, with their lift."""
    return baskets.product_pairs(read_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(read_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products, as candidates for bundles."""
    return baskets.frequent_product_sets(read_lines(spark, data_dir))


def approx_snapshot_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers, contacts and products, per snapshot and across both."""
    return estimates.approx_snapshot_overview(
        {
            "current": read_orders(spark, data_dir),
            "prior": read_orders(spark, data_dir, PRIOR_SNAPSHOT),
        }
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers per week and over the trailing 13 weeks."""
    return estimates.approx_product_reach(read_lines(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per month and overall."""
    return estimates.approx_order_total_quantiles(read_headers(spark, data_dir))


def approx_frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned phone numbers and emails that appear on an unusually high number of orders."""
    return estimates.approx_frequent_contacts(
        read_table(spark, data_dir, CURRENT_SNAPSHOT)
    )
