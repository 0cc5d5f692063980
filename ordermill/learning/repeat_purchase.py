"""Repeat-purchase propensity scoring."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, exp, lit, log1p, when

from ordermill.sources.scratch import materialize, materialize_observing


def repeat_purchase_scores(
    orders: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's probability of ordering within ``horizon_days`` of ``as_of``, and the actual outcome.

    A logistic regression is trained on a snapshot from one horizon earlier, so all labels are known by ``as_of``.
    If the history is too short to contain both classes, the score falls back to a decay over ``recency_days``.
    """
    order_days = materialize(
        orders.select("customer_id", "order_date").dropna().distinct()
    )
    training_df, metrics = materialize_observing(
        _build_features_and_labels(
            order_days, as_of - timedelta(days=horizon_days), horizon_days
        ),
        both_outcomes=F.min("ordered_again") < F.max("ordered_again"),
    )
    if metrics["both_outcomes"]:
        score = _fit_score_expression(training_df)
    else:
        score = horizon_days / (2 * horizon_days + col("recency_days"))
    customers = _build_features_and_labels(order_days, as_of, horizon_days)
    return customers.select(
        "customer_id", "recency_days", score.alias("score"), "ordered_again"
    )


def _build_features_and_labels(
    order_days: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build customer features from orders before ``cutoff_date``, and the label from the horizon starting on it."""
    age_days = datediff(lit(cutoff_date), "order_date")
    customers = order_days.groupBy("customer_id").agg(
        F.min(when(age_days > 0, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        count_if(age_days > 0).alias("order_days"),
        count_if(age_days.between(1, horizon_days)).alias("recent_order_days"),
        count_if(age_days.between(1, 3 * horizon_days)).alias("longer_order_days"),
        F.max(age_days.between(1 - horizon_days, 0).cast("int")).alias("ordered_again"),
    )
    return customers.filter(col("order_days") > 0)


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit the regression and return it as an expression over the columns of :func:`_build_features_and_labels`."""
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = col("recency_days") * col("order_days") / col("tenure_days")
    raw_features = [
        "recency_days",
        "tenure_days",
        "order_days",
        "recent_order_days",
        "longer_order_days",
        expected_orders,
    ]
    features = [log1p(raw_feature) for raw_feature in raw_features]
    regression = LogisticRegression(labelCol="ordered_again", regParam=0.01, tol=1e-4)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(array(*features)))
    )
    log_odds = (
        sum(
            feature * weight
            for feature, weight in zip(features, model.coefficients.tolist())
        )
        + model.intercept
    )
    return 1 / (1 + exp(-log_odds))
