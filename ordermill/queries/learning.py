"""Machine learning models trained on ``raw_orders``. By default, the latest weeks are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics.customers import rfm_measures
from ordermill.learning import (
    anomalies,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from ordermill.queries.analytics import REPORT_DATE
from ordermill.queries.inputs import PRIOR_SNAPSHOT, read_headers, read_lines, read_raw
from ordermill.sources.tables import read_table

FIRST_FORECAST_WEEK = date(2025, 6, 2)
HOLDOUT_START_DATE = date(2025, 4, 1)


def forecast_weekly_units(
    spark: SparkSession, data_dir: str, week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast each product's unit sales over a four-week horizon, alongside the actuals."""
    return forecast.forecast_weekly_units(read_lines(spark, data_dir), week)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict which customers will order again within 90 days."""
    return repeat_purchase.repeat_purchase_scores(read_headers(spark, data_dir), as_of)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.customer_segments(
        rfm_measures(read_headers(spark, data_dir), as_of)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five products that each customer hasn't bought yet."""
    return recommendations.recommend_products(
        read_lines(spark, data_dir).filter(col("order_date") < as_of)
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each accepted order, including those removed since the prior snapshot."""
    return anomalies.score_order_anomalies(
        read_raw(spark, data_dir), read_table(spark, data_dir, PRIOR_SNAPSHOT)
    )
