"""Test that the models beat their naive baselines on holdout orders, without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array

from ordermill.analytics.customers import rfm_measures
from ordermill.learning.anomalies import score_order_anomalies
from ordermill.learning.forecast import forecast_weekly_units
from ordermill.learning.recommendations import recommend_products
from ordermill.learning.repeat_purchase import repeat_purchase_scores
from ordermill.learning.segments import RFM_COLUMNS, customer_segments
from ordermill.queries import learning
from ordermill.queries.inputs import read_headers, read_lines
from tests.builders import (
    collect_multiset,
    item,
    make_lines_df,
    make_order,
    make_orders_df,
    make_raw_df,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, data_dir):
    forecast_df = learning.forecast_weekly_units(spark, data_dir)
    model_error, naive_error = forecast_df.agg(
        *[
            F.sum(F.abs(col(name) - col("actual_units")))
            for name in ("forecast_units", "naive_units")
        ]
    ).first()
    assert model_error < 0.9 * float(naive_error)
    train_df = read_lines(spark, data_dir).where(
        col("order_date") < learning.FIRST_FORECAST_WEEK
    )
    assert collect_multiset(
        forecast_weekly_units(train_df, learning.FIRST_FORECAST_WEEK).drop(
            "actual_units"
        )
    ) == collect_multiset(forecast_df.drop("actual_units"))


def test_forecast_covers_products_sold_in_last_364_days_and_ignores_outliers(spark):
    forecast_start = date(2025, 6, 2)
    rows = [
        make_order(
            week,
            item("steady", 1111 if week == 1 else 3),
            day=forecast_start - timedelta(weeks=week),
        )
        for week in range(30)
    ]
    rows += [
        make_order(40, item("just in"), day=forecast_start - timedelta(days=364)),
        make_order(41, item("too old"), day=forecast_start - timedelta(days=365)),
    ]
    rows += [
        make_order(42, item("new"), day=forecast_start),
        make_order(43, item("returned", -1), day="2025-05-01"),
        make_order(44, day=None),
    ]
    forecast_df = forecast_weekly_units(make_lines_df(spark, *rows), forecast_start)
    assert collect_multiset(forecast_df.drop("week_start")) == {
        ("steady", 3, 1111, 3): 1,
        ("steady", 3, 1111, 0): 3,
        ("just in", 0, 0, 0): 4,
    }


def test_older_sales_history_affects_forecast(spark, monkeypatch):
    monkeypatch.setattr("ordermill.learning.forecast.DECAYS", (0.95, 0.95))
    forecast_start = date(2025, 6, 2)
    recent_weeks = range(1, 14)
    sales_weeks = {
        "newcomer": recent_weeks,
        "returning": [*recent_weeks, *range(57, 120)],
    }
    rows = [
        make_order(1, item(name, 4), day=forecast_start - timedelta(weeks=n))
        for name, weeks in sales_weeks.items()
        for n in weeks
    ]
    forecast_df = forecast_weekly_units(make_lines_df(spark, *rows), forecast_start)
    assert collect_multiset(forecast_df, "product_id", "forecast_units") == {
        ("newcomer", 0): 4,
        ("returning", 4): 4,
    }


def test_repeat_purchase_scores_beat_auc_and_brier_baselines_without_leakage(
    spark, data_dir
):
    scores = (
        learning.repeat_purchase_scores(spark, data_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    labels = scores.ordered_again
    assert scores.score.between(0, 1).all()
    assert compute_roc_auc(scores.score, labels) > compute_roc_auc(
        -scores.recency_days, labels
    )
    assert ((scores.score - labels) ** 2).mean() < labels.var(ddof=0)
    train_df = read_headers(spark, data_dir).where(
        col("order_date") < learning.HOLDOUT_START_DATE
    )
    train_only_scores = (
        repeat_purchase_scores(train_df, learning.HOLDOUT_START_DATE)
        .orderBy("customer_id")
        .toPandas()
    )
    assert list(train_only_scores.score) == pytest.approx(list(scores.score), abs=1e-9)


def test_repeat_purchase_scores_with_insufficient_training_data(spark):
    customer_order_dates = [
        (1, "2025-03-31"),
        (1, "2025-06-29"),
        (2, "2025-03-01"),
        (2, "2025-06-30"),
        (3, "2025-04-01"),
        (4, None),
        ("x", "2025-03-01"),
    ]
    scores = sorted(
        repeat_purchase_scores(
            make_orders_df(
                spark,
                *[make_order(customer=c, day=day) for c, day in customer_order_dates],
            ),
            date(2025, 4, 1),
        ).collect()
    )
    assert [
        (row.customer_id, row.recency_days, row.ordered_again) for row in scores
    ] == [(1, 1, 1), (2, 31, 0)]
    assert 1 > scores[0].score > scores[1].score > 0


def test_segments_converge_with_low_inertia(spark, data_dir):
    customers = learning.customer_segments(spark, data_dir).toPandas()
    log_features = np.log1p(customers[list(RFM_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), customers.segment].sum()
        < 0.35 * (scaled_features.values**2).sum()
    )


def test_identical_customers_share_one_segment(spark):
    orders_df = make_orders_df(
        spark,
        *[make_order(n, customer=n) for n in range(7)],
        make_order(8, customer=8, order_total="-1"),
    )
    assert list(
        collect_multiset(
            customer_segments(rfm_measures(orders_df, date(2025, 1, 1))), "segment"
        ).values()
    ) == [7]


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    lines = (
        read_lines(spark, data_dir)
        .select("customer_id", "product_id", "order_date")
        .dropna()
        .toPandas()
    )
    is_train = lines.order_date < learning.HOLDOUT_START_DATE
    train_purchases, holdout_purchases = (
        split.groupby("customer_id").product_id.agg(set)
        for split in (lines[is_train], lines[~is_train])
    )
    popular_products = list(
        lines[is_train]
        .groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        customer: [product for product in popular_products if product not in purchased][
            :5
        ]
        for customer, purchased in train_purchases.items()
    }

    by_customer = (
        learning.recommend_products(spark, data_dir)
        .toPandas()
        .sort_values("place")
        .groupby("customer_id")
        .agg(list)
    )
    assert set(by_customer.index) == set(train_purchases.index)
    for customer, ranks, products, scores in by_customer.itertuples():
        assert ranks == list(range(1, len(baseline[customer]) + 1))
        assert len(set(products) - train_purchases[customer]) == len(ranks)
        assert scores == sorted(scores, reverse=True)

    def count_hits(recommendations) -> int:
        return sum(
            len(holdout_purchases.get(customer, set()).intersection(products))
            for customer, products in recommendations.items()
        )

    assert count_hits(by_customer.product_id) > 1.5 * count_hits(baseline)


def test_recommends_remaining_products_when_catalogue_is_nearly_exhausted(spark):
    products = [f"p{n}" for n in range(40)]
    purchases = {
        1: products,
        2: products[:-2],
        3: products[:-5],
        4: products[-1:],
        "x": ["unowned"],
    }
    lines_df = make_lines_df(
        spark,
        *[
            make_order(1, *map(item, purchased), customer=customer)
            for customer, purchased in purchases.items()
        ],
    )
    recommendations = dict(
        recommend_products(lines_df)
        .groupBy("customer_id")
        .agg(sort_array(collect_list("product_id")))
        .collect()
    )
    assert len(recommendations.pop(4)) == 5
    assert recommendations == {2: products[-2:], 3: products[-5:]}


def test_anomaly_scores_use_customer_and_product_baselines(spark):
    rng = random.Random(8)
    normal_orders = [
        make_order(
            n,
            item("A", rng.randint(1, 2), 10),
            item("B", rng.randint(1, 2), 100),
            customer=n % 40,
        )
        for n in range(1500)
    ]
    wholesale_orders = [
        make_order(n, item("A", 8, 10), item("B", 8, 100), customer=99)
        for n in range(2000, 2030)
    ]
    outlier_orders = [
        make_order(3000, item("B", 1, 100), item("A", 111_111, 10)),
        make_order(3001, item("B", 1, 1)),
        make_order(3002, item("A", 8, 10)),
    ]
    normal_orders.append(make_order(2999, item("A", 1, 10), item("B", 1, 0)))
    quarantined_order = make_order(4000, item("A", 1111, 10), order_total="1")
    scored = {
        row.order_id: row
        for row in score_order_anomalies(
            make_raw_df(
                spark,
                *normal_orders,
                *wholesale_orders,
                *outlier_orders,
                quarantined_order,
            )
        ).collect()
    }
    flagged = {
        order_id: (row.reason, row.line_number, row.decides_top_seller)
        for order_id, row in scored.items()
        if row.is_unusual
    }
    assert flagged == {3000: ("quantity", 1, True), 3001: ("price", 0, False)}
    assert scored[3002].score > scored[2000].score + 2
    assert len(scored) == 1534


def test_withdrawn_orders_are_scored_like_current_orders(spark):
    rng = random.Random(9)
    normal_orders = [
        make_order(n, item("A", rng.randint(1, 2), 100), customer=n % 20)
        for n in range(600)
    ]
    oversized_order = make_order(700, *[item("A", 1, 100)] * 40)
    prior_df = make_raw_df(
        spark,
        *normal_orders,
        make_order(800, item("B", 111_111)),
        make_order(801, item("A", 1, 100)),
    )
    scored_df = score_order_anomalies(
        make_raw_df(
            spark,
            *normal_orders[1:],
            make_order("00", item("A", 1, 100)),
            oversized_order,
        ),
        prior_df,
    )
    assert collect_multiset(scored_df.where("is_withdrawn"), "order_id") == {
        (800,): 1,
        (801,): 1,
    }
    assert collect_multiset(
        scored_df.where("is_unusual"),
        "order_id",
        "is_withdrawn",
        "reason",
        "decides_top_seller",
    ) == {(700, False, "basket_size", False): 1, (800, True, "quantity", True): 1}


def test_top_anomalies_in_sample_are_mostly_withdrawn_orders(spark, data_root):
    top_anomalies = (
        learning.unusual_orders(spark, str(data_root / "sf0.1"))
        .orderBy(desc("score"))
        .take(50)
    )
    assert sum(row.is_withdrawn for row in top_anomalies) >= 30
