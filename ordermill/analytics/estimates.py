"""Approximate metrics for very large snapshots, computed from mergeable sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
)

from ordermill.frames import drop_null_rows, with_literal_columns, union_all
from ordermill.functions.items import item_codes
from ordermill.functions.periods import month_start, week_start
from ordermill.functions.text import trim_to_null
from ordermill.operators.staging import clean_contacts, unpivot_contacts
from ordermill.schema import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8%. Counts are nearly exact at low cardinality.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
KLL_SIZE = 4096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_snapshot_overview(
    staged_orders: Mapping[str, DataFrame], combined_scope: str = "both"
) -> DataFrame:
    """Estimate distinct orders, customers, contacts and products per named snapshot and across all snapshots.

    Each snapshot is scanned once. The combined estimates, labelled ``combined_scope``, come from merging the sketches.
    """
    entities = {
        "orders": col("order_id").cast("string"),
        "customers": col("customer_id").cast("string"),
        "phones": col("customer_phone"),
        "emails": col("customer_email"),
        "products": trim_to_null("code"),
    }

    def build_sketches(orders: DataFrame) -> DataFrame:
        lines = clean_contacts(orders).withColumn(
            "code", explode_outer(item_codes("order_items", "items_text"))
        )
        return lines.agg(
            *[
                hll_sketch_agg(value, HLL_LOG_REGISTERS).alias(name)
                for name, value in entities.items()
            ]
        )

    sketches = union_all(
        with_literal_columns(build_sketches(orders), scopes=[scope, combined_scope])
        for scope, orders in staged_orders.items()
    )
    return (
        sketches.withColumn("scope", explode("scopes"))
        .unpivot("scope", list(entities), "entity", "sketch")
        .groupBy("scope", "entity")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )


def approx_product_reach(order_items: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, both weekly and over a rolling window of 13 calendar weeks."""
    weekly_sketches = (
        drop_null_rows(order_items, "order_date", "product_id", "customer_id")
        .groupBy(week_start("order_date").alias("week_start"), "product_id")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(col("customer_id").cast("string"), HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * 12, 0)
    )
    return weekly_sketches.withColumns(
        {
            "buyers": hll_sketch_estimate("sketch"),
            "buyers_13_weeks": hll_sketch_estimate(
                hll_union_agg("sketch").over(rolling_window)
            ),
        }
    ).drop("sketch")


def approx_order_total_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate order total quantiles per month, plus a rollup row for all months with a null ``month_start``.

    Totals are sketched as integer cents, so each estimate is a value that occurs in the data.
    """
    cents = (col("order_total") * 100).cast("bigint")
    sketches = (
        orders.dropna(subset=["order_date", "order_total"])
        .withColumn("month_start", month_start("order_date"))
        .rollup("month_start")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        return (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        ).cast(MONEY)

    return sketches.withColumns(
        {name: get_quantile(rank) for name, rank in quantiles.items()}
    ).drop("sketch")


def approx_frequent_contacts(
    raw_orders: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find cleaned phones and emails on at least ``1 / inverse_support`` of the rows, to detect new placeholders.

    A Misra-Gries summary per column yields at most a few hundred candidates, including every frequent value.
    Only the candidates are then counted, so the long tail of rare contacts is never shuffled.
    """
    cleaned = clean_contacts(raw_orders).select("customer_phone", "customer_email")
    summaries = cleaned.freqItems(
        cleaned.columns, support=1 / (inverse_support + 2)
    ).first()
    candidates = sorted(
        {value for values in summaries for value in values if value is not None}
    )
    counts = (
        unpivot_contacts(raw_orders)
        .filter(col("contact").isin(candidates))
        .groupBy("contact_kind", "contact")
        .agg(count("*").alias("estimate"))
    )
    return counts.filter(
        col("estimate") * inverse_support >= raw_orders.agg(count("*")).scalar()
    )
