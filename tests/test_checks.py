"""Test that each data quality check passes on clean data and reports exactly the injected violations."""

import json
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, regexp_replace, when

from ordermill.operators import checks
from ordermill.operators.check_suite import (
    REQUIRED_COLUMNS,
    Check,
    check_summary,
    failed_checks,
    find_violations,
)
from ordermill.operators.models import Models
from ordermill.operators.screening import QUALITY_FLAGS
from ordermill.operators.weekly import agg_weekly_product, build_weekly_report
from ordermill.plans.quarantine import ACCEPTED_ORDERS, quarantine_orders
from ordermill.schema import RAW_COLUMNS
from tests.builders import (
    collect_multiset,
    item,
    make_lines_df,
    make_order,
    make_random_order,
    make_raw_df,
)


@pytest.fixture(scope="module")
def clean(spark) -> Models:
    rows = [
        make_order(1, item("A"), item("B", price=5)),
        make_order(2, item("A"), customer=2),
        make_order(3, item("C"), day="2024-02-01"),
    ]
    return Models(make_raw_df(spark, *rows)).prepared(
        "agg_weekly_product", "dim_customer", "fct_orders"
    )


def get_failed_checks(models: Models) -> dict:
    summary_df = check_summary(models)
    results = summary_df.collect()
    violation_counts = collect_multiset(
        find_violations(models, failed_checks(summary_df)),
        "relation",
        "check_name",
        "column_name",
    )
    assert violation_counts == {
        row[:3]: row.failures for row in results if row.failures
    }
    assert len({result[:3] for result in results}) == len(results) == 65
    return {
        f"{row.relation}.{row.column_name} {row.check_name}": row.failures
        for row in results
        if row.status == "fail"
    }


def test_clean_data_passes_all_checks(spark):
    rng = random.Random(3)
    assert (
        get_failed_checks(
            Models(
                make_raw_df(
                    spark, *[make_random_order(rng, n, damage=0) for n in range(100)]
                )
            )
        )
        == {}
    )


def test_empty_source_fails_only_source_counts_check(spark):
    assert get_failed_checks(Models(make_raw_df(spark))) == {
        "raw_orders.* source_counts": 1
    }


def test_corrupted_marts_fail_integrity_checks(clean):
    weekly_df = clean.agg_weekly_product
    corrupted_models = clean.replacing(
        dim_customer=clean.dim_customer.filter("customer_id = 2"),
        dim_product=clean.dim_product.filter("product_id = 'A'").union(
            clean.dim_product.filter("product_id <> 'C'")
        ),
        fct_orders=clean.fct_orders.filter("order_id <> 2"),
        agg_weekly_product=weekly_df.union(
            weekly_df.filter("product_id = 'B'").withColumn("is_top_seller", lit(2))
        ),
    )
    assert get_failed_checks(corrupted_models) == {
        "raw_orders.* source_counts": 1,
        "dim_product.product_id unique": 1,
        "fct_orders.customer_id relationships": 2,
        "fct_order_items.customer_id relationships": 3,
        "fct_order_items.order_id relationships": 1,
        "fct_order_items.product_id relationships": 1,
        "agg_weekly_product.product_id relationships": 1,
        "agg_weekly_product.is_top_seller accepted_values": 1,
        "agg_weekly_product.* weekly_grain": 1,
        "agg_weekly_product.* weekly_results": 1,
    }


def test_checks_uniqueness_of_order_item_ids_not_derived_from_position(clean):
    rekeyed_models = clean.replacing(
        fct_order_items=clean.fct_order_items.withColumn("order_item_id", lit("same"))
    )
    assert get_failed_checks(rekeyed_models) == {
        "fct_order_items.order_item_id unique": 1
    }


def test_null_and_duplicate_ids_fail_in_staging_and_marts(spark):
    failures = get_failed_checks(
        Models(
            make_raw_df(
                spark,
                make_order(1),
                make_order(1),
                *[make_order(None, customer="x")] * 2,
            )
        )
    )
    null_failures = {"order_id not_null": 2, "customer_id not_null": 2}
    order_failures = {**null_failures, "order_id unique": 1}
    item_failures = {
        **null_failures,
        "order_item_id not_null": 2,
        "order_item_id unique": 1,
    }
    assert failures == {
        **{
            f"{layer}_orders.{check}": n
            for layer in ("stg", "fct")
            for check, n in order_failures.items()
        },
        **{
            f"{layer}_order_items.{check}": n
            for layer in ("stg", "fct")
            for check, n in item_failures.items()
        },
        "raw_orders.order_id not_null": 2,
        "raw_orders.order_id unique": 1,
        "raw_orders.* raw_contract": 2,
        "stg_customers.customer_id not_null": 1,
        "dim_customer.customer_id not_null": 1,
        "fct_orders.* order_totals": 4,
        "fct_order_items.* order_item_grain": 2,
    }


def test_null_violations_include_required_columns_of_each_requested_relation(spark):
    models = Models(make_raw_df(spark, *[make_order(1, day=None, customer="x")] * 2))
    requested_checks = [
        Check("stg_order_items", "not_null", "order_date"),
        Check("fct_order_items", "not_null", "order_date"),
        Check("fct_order_items", "not_null", "customer_id"),
    ]
    violations = find_violations(models, requested_checks).collect()
    assert Counter(
        (*row[:4], tuple(json.loads(row.offender))) for row in violations
    ) == {
        (*check, "1:0", REQUIRED_COLUMNS[check.relation]): 2
        for check in requested_checks
    }
    models_with_dates = models.replacing(
        fct_order_items=models.fct_order_items.withColumn(
            "order_date", lit(date(2024, 1, 3))
        )
    )
    assert collect_multiset(
        find_violations(models_with_dates, requested_checks), *Check._fields
    ) == {requested_checks[0]: 2, requested_checks[2]: 2}


def test_duplicate_product_violates_weekly_grain(clean):
    products_df = clean.dim_product.union(clean.dim_product.filter("product_id = 'C'"))
    assert collect_multiset(
        checks.check_weekly_grain(
            agg_weekly_product(clean.fct_order_items, products_df)
        )
    ) == {(date(2024, 1, 29), "C", 2): 1}


@pytest.mark.parametrize(
    "figure", ["units_sold", "order_count", "revenue", "is_top_seller"]
)
def test_weekly_results_detects_metric_mismatches_and_ignores_product_name(
    clean, figure
):
    weekly_df = clean.agg_weekly_product.withColumns(
        {
            figure: when(col("product_id") != "A", col(figure)),
            "product_id": regexp_replace("product_id", "C", "X"),
            "product_name": lit("Renamed"),
        }
    )
    violations = collect_multiset(
        checks.check_weekly_results(clean.fct_order_items, weekly_df),
        "product_id",
        "problem",
    )
    assert violations == {
        ("A", "differs"): 1,
        ("C", "missing"): 1,
        ("X", "unexpected"): 1,
    }


def test_weekly_results_with_null_duplicate_and_very_long_ids(spark):
    long_id, monday = 2**64 + 1, date(2024, 1, 1)
    lines_df = make_lines_df(
        spark,
        *[
            make_order(order_id, day=day)
            for order_id in (1, long_id, None)
            for day in ("2024-01-01", "2024-01-03")
        ],
        make_order(long_id + 1, item(name="Second last"), item(name="Last")),
        make_order(None, item("B", quantity=None), order_total="0"),
        make_order(2, day=None),
        make_order(3, item(None)),
    ).repartition(3)
    report_df = build_weekly_report(lines_df)
    assert collect_multiset(report_df) == {
        (monday, "A", "Last", 8, 3, 80, 1): 1,
        (monday, "B", "Product B", None, 0, None, 0): 1,
        (None, "A", "Last", 1, 1, 10, 1): 1,
    }
    assert collect_multiset(
        checks.check_weekly_results(lines_df, report_df)
    ) == Counter(
        [(None, "A", "missing"), (None, "A", "unexpected"), (monday, None, "missing")]
    )


def test_distinct_string_ids_collide_after_casting(spark):
    models = Models(
        make_raw_df(
            spark,
            make_order("7"),
            make_order("007"),
            make_order(None),
            make_order(None),
        )
    )
    assert collect_multiset(checks.check_unique(models.raw_orders, "order_id")) == {}
    assert collect_multiset(checks.check_unique(models.stg_orders, "order_id")) == {
        (7, 2): 1
    }
    assert collect_multiset(checks.check_order_item_grain(models.fct_order_items)) == {
        (7, 0, 2): 1,
        (None, 0, 2): 1,
    }
    assert collect_multiset(
        checks.check_order_totals(models.fct_orders, models.fct_order_items)
    ) == {(7, 10, 20): 2, (None, 10, None): 2}


def test_clean_snapshot_clears_quarantine(spark, store):
    assert (
        quarantine_orders(
            make_raw_df(spark, make_order(1), make_order(1)), store
        ).count()
        == 2
    )
    assert store.read(ACCEPTED_ORDERS).count() == 0
    assert (
        quarantine_orders(
            make_raw_df(spark, make_order(1), make_order(2)), store
        ).count()
        == 0
    )
    assert store.read(ACCEPTED_ORDERS).count() == 2


def test_quarantine_flags_failure_reasons_and_preserves_all_rows(spark, store):
    raw_df = make_raw_df(
        spark,
        make_order(1, customer_email="broken", order_total="10.01"),
        make_order(2, day="soon"),
        make_order(3, order_items="[]"),
        make_order(4, item(), item(quantity=0)),
        make_order(5, order_total="10.02"),
        make_order("6"),
        make_order("06"),
        make_order(7, item(quantity=10**17, price=1000), order_total="1"),
        make_order(
            8, item(quantity=10**17, price=1000), item(quantity=-(10**17), price=1000)
        ),
    )
    quarantined_df = quarantine_orders(raw_df, store)
    assert {
        row.order_id: [flag for flag in QUALITY_FLAGS if row[flag]]
        for row in quarantined_df.collect()
    } == {
        "2": ["bad_header"],
        "3": ["no_items", "bad_total"],
        "4": ["bad_item"],
        "5": ["bad_total"],
        "6": ["repeated_id"],
        "06": ["repeated_id"],
        "7": ["bad_total"],
        "8": ["bad_item", "bad_total"],
    }
    assert collect_multiset(store.read(ACCEPTED_ORDERS)) + collect_multiset(
        quarantined_df, *RAW_COLUMNS
    ) == collect_multiset(raw_df)
