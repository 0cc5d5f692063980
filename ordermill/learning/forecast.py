"""Weekly demand forecasts per product, using an exponentially weighted median of past weeks.

The median minimizes absolute error, is robust to promotions and mistyped quantities, and is 0 for the long tail
of products that sell in fewer than half of the weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    posexplode,
    when,
)

from ordermill.frames import filter_without_pushdown
from ordermill.schema import QUANTITY_SUM
from ordermill.sources.scratch import materialize_observing

# Only products sold within this many weeks get a forecast.
ACTIVE_WEEKS = 52

# Candidate decay factors: a week's weight relative to the following week. The best is selected by backtesting.
DECAYS = (0.8, 0.9, 0.95)


def forecast_weekly_units(
    order_items_df: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast ``horizon`` weeks from ``first_week`` (a Monday) for each product sold in the preceding year.

    Trains on all earlier order lines. ``actual_units`` and the last-week baseline ``naive_units`` are for evaluation.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    order_date = col("order_date")
    in_range_df = order_items_df.filter(
        order_date < first_week + timedelta(weeks=horizon)
    )
    sales_df, metrics = materialize_observing(
        filter_without_pushdown(
            in_range_df, isnotnull("product_id") & (col("quantity") > 0)
        )
        .groupBy(
            "product_id",
            floor(datediff(order_date, lit(first_week)) / 7).cast("int").alias("week"),
        )
        .agg(F.sum("quantity").alias("units")),
        earliest=F.min("week"),
    )
    history_weeks = -(metrics["earliest"] or 0)
    backtest_df = _forecast(
        sales_df.withColumn("week", col("week") + horizon),
        history_weeks - horizon,
        horizon,
        DECAYS,
    )
    errors_df = backtest_df.groupBy("decay").agg(
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias("error")
    )
    _, best_decay = min(
        errors_df.select("error", "decay").collect(), default=(0, DECAYS[1])
    )
    return _forecast(sales_df, history_weeks, horizon, [best_decay]).select(
        "product_id",
        date_add(lit(first_week), 7 * col("week")).alias("week_start"),
        col("forecast_units").cast("double"),
        "naive_units",
        "actual_units",
    )


def _forecast(
    sales_df: DataFrame, history_weeks: int, horizon: int, decays: Sequence[float]
) -> DataFrame:
    """Return forecast and actual units per product, decay and week from 0. Negative weeks are the training history."""
    week = col("week")
    units = col("units")
    decay = col("decay")
    weight = when(
        week < 0,
        (1 - decay)
        * F.pow(decay, -1 - week)
        / (1 - F.pow(decay, max(history_weeks, 1))),
    )
    # Accumulating in descending order of units avoids filling in zero-sales weeks, since they would sort last.
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy("product_id", "decay").orderBy(units.desc())
    )
    weighted_df = sales_df.withColumn("decay", explode(lit(list(decays)))).withColumn(
        "share_at_least", cumulative_weight
    )

    def max_units_where(condition: Column) -> Column:
        return coalesce(F.max(when(condition, units)), lit(0)).cast(QUANTITY_SUM)

    forecasts_df = weighted_df.groupBy("product_id", "decay").agg(
        bool_or(week.between(-ACTIVE_WEEKS, -1)).alias("was_sold"),
        max_units_where(col("share_at_least") > 0.5).alias("forecast_units"),
        max_units_where(week == -1).alias("naive_units"),
        array(*[max_units_where(week == offset) for offset in range(horizon)]).alias(
            "actuals"
        ),
    )
    return forecasts_df.filter("was_sold").select(
        "*", posexplode("actuals").alias("week", "actual_units")
    )
