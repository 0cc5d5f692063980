"""Anomaly detection for orders that pass every data check, such as a quantity of 1 mistyped as 1111.

Values are compared on a log scale because data entry errors are multiplicative. Product baselines use medians, which
are robust to outliers. Customer baselines are leave-one-out, so an order can't mask its own anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from ordermill.analytics.sales import weekly_leader_margin
from ordermill.frames import with_literal_columns, lookup_join
from ordermill.functions.periods import week_start
from ordermill.operators.changes import withdrawn_orders
from ordermill.operators.screening import flag_invalid_orders
from ordermill.operators.staging import stg_order_items
from ordermill.operators.weekly import (
    WEEKLY_KEY,
    filter_top_sellers,
    aggregate_weekly_revenue,
)
from ordermill.sources.scratch import materialize, materialize_observing

ANOMALY_REASONS = ("quantity", "price", "basket_size")

# Shrinkage strength: at this many observations, a product or customer baseline has the same weight as the global one.
PRIOR_OBSERVATIONS = 3

# The cap on the deviation that one order contributes to a baseline, and the floor on the standard deviation.
MAX_INFLUENCE = 2.0
MIN_STDDEV = 0.15

_ORDER_COLUMNS = (
    "order_id",
    "is_withdrawn",
    "customer_id",
    "order_date",
    "order_total",
)


def score_order_anomalies(
    raw_df: DataFrame, prior_df: DataFrame | None = None, threshold: float = 6.0
) -> DataFrame:
    """Score each accepted order in a snapshot by its largest z-score across ``ANOMALY_REASONS``.

    ``reason`` names the highest-scoring reason, and the line columns describe the most anomalous line.
    ``decides_top_seller`` is true if that line's product would not be the week's top seller without it.

    If the previous snapshot ``prior_df`` is given, orders withdrawn since then are scored as if still present and
    flagged with ``is_withdrawn``. They are the best available proxy for labeled errors when evaluating the scores.
    """
    input_df = with_literal_columns(raw_df, is_withdrawn=False)
    if prior_df is not None:
        input_df = input_df.unionByName(
            with_literal_columns(withdrawn_orders(prior_df, raw_df), is_withdrawn=True)
        )
    is_accepted = ~col("quarantined")
    lines_df = stg_order_items(
        flag_invalid_orders(input_df), "is_withdrawn", "quarantined", "order_total"
    )
    lines_df, global_stats = materialize_observing(
        lines_df.drop("order_item_id", "product_name"),
        log_quantity=avg(when(is_accepted, log("quantity"))),
    )
    orders_df = materialize(
        _compute_product_deviations(
            lines_df.filter(is_accepted), global_stats["log_quantity"]
        )
    )
    residuals_df, stats = materialize_observing(
        _adjust_for_customer_baseline(orders_df),
        **{
            f"mean_{reason}": avg(_clip_deviation(reason)) for reason in ANOMALY_REASONS
        },
        **{
            f"spread_{reason}": greatest(
                stddev_pop(_clip_deviation(reason)), lit(MIN_STDDEV)
            )
            for reason in ANOMALY_REASONS
        },
    )

    def score_reason(reason: str) -> Column:
        z_score = (col(reason) - stats[f"mean_{reason}"]) / stats[f"spread_{reason}"]
        line = col("oddest_price" if reason == "price" else "oddest_quantity")["line"]
        return struct(
            z_score.alias("score"), lit(reason).alias("reason"), line.alias("line")
        )

    scored_df = residuals_df.withColumn(
        "finding", greatest(*map(score_reason, ANOMALY_REASONS))
    ).select(
        *_ORDER_COLUMNS,
        "finding.score",
        (col("finding.score") >= threshold).alias("is_unusual"),
        "finding.reason",
        "finding.line.*",
    )
    current_df = _with_top_seller_effect(
        scored_df.filter(~col("is_withdrawn")), lines_df.filter(~col("is_withdrawn"))
    )
    return current_df.unionByName(
        _with_top_seller_effect(scored_df.filter("is_withdrawn"), lines_df)
    )


def _compute_product_deviations(
    lines_df: DataFrame, global_log_quantity: float | None
) -> DataFrame:
    """Compute, per order, how far its lines deviate from their products' baseline quantity and price."""
    # A zero price indicates a free item, not a data entry error.
    price_paid = when(col("unit_price") > 0, col("unit_price"))
    weight = count("*") / (count("*") + PRIOR_OBSERVATIONS)
    log_quantity = weight * percentile_approx(log("quantity"), 0.5, 1000) + (
        1 - weight
    ) * lit(global_log_quantity)
    baselines_df = lines_df.groupBy("product_id").agg(
        exp(log_quantity).alias("usual_quantity"),
        percentile_approx(price_paid, 0.5, 1000).alias("usual_price"),
    )
    quantity_deviation = log(col("quantity") / col("usual_quantity"))
    price_deviation = coalesce(F.abs(log(price_paid) - log("usual_price")), lit(0.0))
    line = struct(
        "line_number",
        "product_id",
        "quantity",
        "usual_quantity",
        "unit_price",
        "usual_price",
        "line_revenue",
    )
    return (
        lookup_join(lines_df, baselines_df, ["product_id"])
        .groupBy(*_ORDER_COLUMNS)
        .agg(
            avg(quantity_deviation).alias("mean_excess"),
            log(count("*")).alias("log_lines"),
            F.max(struct(quantity_deviation.alias("by"), line.alias("line"))).alias(
                "oddest_quantity"
            ),
            F.max(struct(price_deviation.alias("by"), line.alias("line"))).alias(
                "oddest_price"
            ),
        )
    )


def _clip_deviation(deviation: str) -> Column:
    return least(deviation, lit(MAX_INFLUENCE))


def _adjust_for_customer_baseline(orders_df: DataFrame) -> DataFrame:
    """Add a residual column per anomaly reason, subtracting the customer baseline for quantity and basket size."""
    clipped = {name: _clip_deviation(name) for name in ("mean_excess", "log_lines")}
    customer_totals_df = orders_df.groupBy("customer_id").agg(
        count("*").alias("orders"),
        *[F.sum(value).alias(f"total_{name}") for name, value in clipped.items()],
    )

    def customer_baseline(name: str) -> Column:
        global_mean = orders_df.agg(avg(clipped[name])).scalar()
        leave_one_out_sum = col(f"total_{name}") - clipped[name]
        return (leave_one_out_sum + PRIOR_OBSERVATIONS * global_mean) / (
            col("orders") - 1 + PRIOR_OBSERVATIONS
        )

    return lookup_join(orders_df, customer_totals_df, ["customer_id"]).withColumns(
        {
            "quantity": col("oddest_quantity.by") - customer_baseline("mean_excess"),
            "price": col("oddest_price.by"),
            "basket_size": col("log_lines") - customer_baseline("log_lines"),
        }
    )


def _with_top_seller_effect(scored_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    revenue_df = aggregate_weekly_revenue(lines_df)
    margin = when(col("leaders") > 1, 0).otherwise(col("margin")).alias("lead")
    margins_df = (
        filter_top_sellers(revenue_df)
        .join(weekly_leader_margin(revenue_df), "week_start")
        .select(*WEEKLY_KEY, margin)
    )
    joined_df = lookup_join(
        scored_df.withColumn("week_start", week_start("order_date")),
        margins_df,
        WEEKLY_KEY,
    )
    exceeds_margin = coalesce(col("line_revenue") > col("lead"), lit(False))
    return joined_df.select(
        *scored_df.columns, exceeds_margin.alias("decides_top_seller")
    )
