"""Test reports against hand-calculated values to catch logic errors shared with their reference SQL."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from ordermill.cli import named_queries
from tests.builders import collect_multiset, item, make_order, write_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name: str, current: list[dict], prior: list[dict] | None = None
    ) -> Counter:
        write_rows(tmp_path, "raw_orders", current)
        write_rows(tmp_path, "raw_orders_prior", prior or [])
        return collect_multiset(named_queries()[name](spark, str(tmp_path)))

    return run_report


def week(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(weeks=offset)


def build_weekly_orders(items_by_week: dict[int, list[dict]]) -> list[dict]:
    return [
        make_order(offset, *items, day=week(offset))
        for offset, items in items_by_week.items()
    ]


def test_customer_rfm(report):
    included_orders = [
        (1, 29, 10),
        (1, 1, 10),
        (1, 1, 10),
        (2, 20, 50),
        (3, 20, 0),
        (3, 2, 30),
        (4, 10, 5),
    ]
    excluded_orders = [(4, 30, 99), (4, 25, -1), ("x", 25, 99)]
    rows = [
        make_order(1, item(price=total), day=date(2025, 6, day), customer=customer_id)
        for customer_id, day, total in included_orders + excluded_orders
    ]
    assert report("customer_rfm", rows) == Counter(
        [
            (1, 1, 3, 30, 4, 4, 2),
            (2, 10, 1, 50, 2, 1, 4),
            (3, 10, 2, 30, 2, 3, 2),
            (4, 20, 1, 5, 1, 1, 1),
        ]
    )


def test_cohort_retention(report):
    customer_order_dates = [
        (1, "2023-12-31"),
        (2, "2023-12-01"),
        (1, "2024-01-01"),
        (1, "2024-01-31"),
        (3, "2024-01-15"),
        (4, None),
    ]
    rows = [
        make_order(customer=customer_id, day=day)
        for customer_id, day in customer_order_dates
    ] + [make_order(customer=2, day="2024-03-01", order_total="")]
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert report("cohort_retention", rows) == Counter(
        [
            (december, 0, 2, 2, 1, 20),
            (december, 1, 2, 1, 0.5, 20),
            (december, 3, 2, 1, 0.5, None),
        ]
        + [(january, 0, 1, 1, 1, 10)]
    )


def test_sales_rollup(report):
    rows = [
        make_order(1, item("A", 2), item("B"), day="2024-01-31"),
        make_order(2, item("A"), day="2024-02-01"),
        make_order(day=None),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert report("sales_rollup", rows) == Counter(
        [
            ("all", None, None, 3, 4, 40, 2, 1),
            ("year", january, None, 3, 4, 40, 2, 1),
            ("month", january, None, 2, 3, 30, 1, 1),
            ("month", february, None, 1, 1, 10, 1, 1),
            ("product", None, "A", 2, 3, 30, 2, 1),
            ("product", None, "B", 1, 1, 10, 1, 1),
            ("year_product", january, "A", 2, 3, 30, 2, 1),
            ("year_product", january, "B", 1, 1, 10, 1, 1),
            ("month_product", january, "A", 1, 2, 20, 1, 1),
            ("month_product", january, "B", 1, 1, 10, 1, 1),
            ("month_product", february, "A", 1, 1, 10, 1, 1),
        ]
    )


def test_sales_rollup_with_null_duplicate_and_very_large_ids(report):
    large_id = 2**64 + 1
    order_dates = ["2023-12-31", "2024-01-01", "2024-01-01", "2024-03-01"]
    rows = [make_order(large_id, customer=large_id, day=day) for day in order_dates] + [
        make_order(1, day="2024-01-02"),
        make_order(large_id + 1, customer="x", day="2024-01-03"),
        make_order(
            None,
            item("B", quantity=None),
            customer="x",
            day="2024-02-01",
            order_total="0",
        ),
        make_order(2, item(None)),
    ]
    product_a_totals = [
        ("year", date(2023, 1, 1), 1, 1, 10, 1, 1),
        ("month", date(2023, 12, 1), 1, 1, 10, 1, 1),
        ("month", date(2024, 1, 1), 4, 4, 40, 3, 2),
        ("month", date(2024, 3, 1), 1, 1, 10, 1, 1),
    ]
    assert report("sales_rollup", rows) == Counter(
        [
            *[
                (grain, period_start, None, *metrics)
                for grain, period_start, *metrics in product_a_totals
            ],
            *[
                (f"{grain}_product", period_start, "A", *metrics)
                for grain, period_start, *metrics in product_a_totals
            ],
            ("all", None, None, 7, 6, 60, 3, 2),
            ("year", date(2024, 1, 1), None, 6, 5, 50, 3, 2),
            ("month", date(2024, 2, 1), None, 1, None, None, 0, 0),
            ("product", None, "A", 6, 6, 60, 3, 2),
            ("product", None, "B", 1, None, None, 0, 0),
            ("year_product", date(2024, 1, 1), "A", 5, 5, 50, 3, 2),
            ("year_product", date(2024, 1, 1), "B", 1, None, None, 0, 0),
            ("month_product", date(2024, 2, 1), "B", 1, None, None, 0, 0),
        ]
    )


def test_product_price_history(report):
    prices_by_week = {0: [10, 10, 8], 3: [10], 4: [10, 12], 5: [10]}
    rows = build_weekly_orders(
        {
            offset: [item(price=price) for price in prices]
            for offset, prices in prices_by_week.items()
        }
    )
    assert report("product_price_history", rows) == Counter(
        [
            ("A", week(0), week(3), 10, 4, 1),
            ("A", week(4), week(4), 12, 2, 1),
            ("A", week(5), week(5), 10, 1, 0),
        ]
    )


def test_product_abc_classes(report):
    revenue_by_product = {"a": 40, "B": 40, "c": 15, "d": 5, "free": 0}
    rows = [
        make_order(
            1,
            *[
                item(product_id, price=price, name="N")
                for product_id, price in revenue_by_product.items()
            ],
            day=None,
        )
    ]
    assert report("product_abc_classes", rows) == Counter(
        [
            ("B", "N", 40, 1, 40, "A"),
            ("a", "N", 40, 2, 80, "A"),
            ("c", "N", 15, 3, 95, "B"),
            ("d", "N", 5, 4, 100, "C"),
        ]
    )


def test_price_elasticity(report):
    items_by_week = {
        n: [item("A", 64 // price**2, price), item("steady", n + 1)]
        for n, price in enumerate([1, 2, 4, 8] * 2)
    }
    short_history_orders = build_weekly_orders(
        {n: [item("new", 1, n + 1)] for n in range(7)}
    )
    (regression_row,) = report(
        "price_elasticity", build_weekly_orders(items_by_week) + short_history_orders
    )
    assert regression_row == ("A", 8, pytest.approx(-2), pytest.approx(math.log(64)))


def test_top_seller_streaks(report):
    items_by_week = {
        0: [item("A", 2), item("B")],
        1: [item("A"), item("B")],
        2: [item("A"), item("B", 3)],
        4: [item("B")],
    }
    assert report("top_seller_streaks", build_weekly_orders(items_by_week)) == Counter(
        [
            ("A", week(0), week(1), 2, 30),
            ("B", week(1), week(2), 2, 40),
            ("B", week(4), week(4), 1, 10),
        ]
    )


def test_weekly_product_trend(report):
    items_by_week = {
        0: [item("A"), item("B", 3)],
        1: [item("A", 2)],
        4: [item("A", 4)],
        52: [item("A", price=0)],
    }
    assert report(
        "weekly_product_trend", build_weekly_orders(items_by_week)
    ) == Counter(
        [
            (week(0), "A", 10, 0, 0, 10, 0.25),
            (week(0), "B", 30, 0, 0, 30, 0.75),
            (week(1), "A", 20, 10, 0, 30, 1),
            (week(4), "A", 40, 0, 0, 60, 1),
            (week(52), "A", 0, 0, 10, 0, None),
        ]
    )


def test_weekly_restatement(report):
    prior = build_weekly_orders(
        {
            0: [item("A", 2), item("B")],
            1: [item("A")],
            2: [item("A")],
            3: [item("A", 5)],
        }
    )
    current = build_weekly_orders(
        {
            0: [item("A"), item("B")],
            1: [item("A", name="Renamed")],
            3: [item("A", 4), item("C")],
        }
    )
    current += build_weekly_orders({9: [item("A")]})
    assert report("weekly_restatement", current, prior) == Counter(
        [(week(0), 1, 30, 20, "A", "A|B", True), (week(2), 1, 10, 0, "A", "", True)]
        + [(week(3), 2, 50, 50, "A", "A", False)]
    )


def test_line_key_drift(report):
    item_a, item_b = item("A"), item("B")
    prior = [
        make_order(1, item_a, item_b),
        make_order(2, item_a, item_b),
        make_order(3, item_a),
        make_order(3, item_a),
        make_order(4, item_a),
    ]
    current = [
        make_order("01", item_b, item_a),
        make_order(2, item_b),
        make_order(3, item_b),
        make_order(4, item("A", 2)),
    ]
    assert report("line_key_drift", current, prior) == Counter(
        [("1:0", "A", "B", True), ("1:1", "B", "A", True), ("2:0", "A", "B", False)]
    )
