"""Compare sketch estimates with exact counts, on a sample large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from ordermill.analytics.estimates import (
    QUANTILES,
    approx_frequent_contacts,
    approx_order_total_quantiles,
)
from ordermill.queries import analytics
from ordermill.queries.duckdb_sql import prepend_model_ctes
from tests.builders import (
    collect_multiset,
    make_order,
    make_orders_df,
    write_dirty_tables,
)
from tests.duck import run_sql


@pytest.fixture(scope="module", params=["sample", "dirty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.1"
    directory = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(directory)
    return directory


def fetch_exact_results(data_dir, query: str) -> list[tuple]:
    return run_sql(data_dir, prepend_model_ctes(query)).fetchall()


def test_snapshot_overview(spark, data_dir):
    entity_sources = {
        "orders": "order_id FROM {}typed",
        "customers": "customer_id FROM {}typed",
        "phones": "customer_phone FROM {}typed",
        "emails": "customer_email FROM {}typed",
        "products": "product_id FROM {}lines",
    }
    expected = {}
    for entity, source in entity_sources.items():
        current, prior = (
            set(fetch_exact_results(data_dir, f"SELECT {source.format(prefix)}"))
            - {(None,)}
            for prefix in ("", "prior_")
        )
        expected |= {
            ("current", entity): len(current),
            ("prior", entity): len(prior),
            ("both", entity): len(current | prior),
        }
    estimates = {
        (row.scope, row.entity): row.estimate
        for row in analytics.approx_snapshot_overview(spark, str(data_dir)).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_product_reach(spark, data_dir):
    sales_sql = """
        SELECT week_start, product_id, list(customer_id) FROM lines
        WHERE week_start IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    buyers = {
        (week, product): customers
        for week, product, customers in fetch_exact_results(data_dir, sales_sql)
    }
    rows = analytics.approx_product_reach(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in rows) == sorted(buyers)
    for week, product, line_count, weekly_reach, quarterly_reach in rows:
        quarterly_buyers = {
            customer
            for lag in range(13)
            for customer in buyers.get((week - timedelta(weeks=lag), product), [])
        }
        assert line_count == len(buyers[week, product])
        assert (weekly_reach, quarterly_reach) == pytest.approx(
            (len(set(buyers[week, product])), len(quarterly_buyers)), rel=0.04
        )


def test_order_total_quantiles(spark, data_dir):
    totals_by_month = defaultdict(list)
    for order_date, total in fetch_exact_results(
        data_dir,
        "SELECT order_date, order_total FROM typed WHERE order_date IS NOT NULL AND order_total IS NOT NULL",
    ):
        totals_by_month[order_date.replace(day=1)].append(total)
        totals_by_month[None].append(total)
    rows = analytics.approx_order_total_quantiles(spark, str(data_dir)).collect()
    assert {row.month_start: row.n for row in rows} == {
        month: len(values) for month, values in totals_by_month.items()
    }
    for row in rows:
        values = sorted(totals_by_month[row.month_start])
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row.n
                and upper_rank >= (quantile - 0.005) * row.n
            )


@pytest.mark.parametrize("is_placeholder", ["id < 500", "id >= 99500", "id % 200 = 0"])
def test_finds_frequent_contact_at_threshold_regardless_of_partitioning(
    spark, is_placeholder
):
    raw_df = spark.range(100_000, numPartitions=50).selectExpr(
        f"if({is_placeholder}, 'placeholder', string(id)) AS customer_phone",
        "concat(id % 201, '@shop.example') AS customer_email",
    )
    assert collect_multiset(approx_frequent_contacts(raw_df)) == {
        ("phone", "placeholder", 500): 1
    }


def test_quantiles_preserve_decimal_precision_of_large_totals(spark):
    total = "-9999999999999999.97"
    assert set(
        collect_multiset(
            approx_order_total_quantiles(
                make_orders_df(spark, make_order(order_total=total))
            ),
            "p50",
        )
    ) == {(Decimal(total),)}
