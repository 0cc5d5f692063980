"""Test the delivery audit: rows that fail checks, and the control profile. The invalid orders are synthetic."""

import json
from collections import Counter
from datetime import date

from ordermill.operators.verification import CONTROL_METRIC_MAPPING
from ordermill.plans.audit import (
    CONTROL_FILES,
    audit_check_failures,
    delivery_control_profile,
)
from ordermill.queries import loading
from ordermill.queries.duckdb_sql import build_duckdb_sql
from tests.builders import (
    collect_multiset,
    make_csv_bytes,
    make_deliveries,
    item,
    make_order,
)
from tests.duck import run_sql

VALID_CSV = make_csv_bytes(make_order(1))


def test_stores_violations_per_load_and_staging_views_show_latest_load(
    spark, warehouse
):
    duplicate_key_order = make_order(3, order_items='[{"a":1,"a":2}]')
    invalid_csv = make_csv_bytes(
        make_order("07", customer_name=" "),
        make_order(2, item(), item(quantity=0), customer=2),
        duplicate_key_order,
    )
    deliveries = make_deliveries(
        spark, {1: [invalid_csv], 2: [VALID_CSV], 3: [invalid_csv], 4: [b"rejected"]}
    )
    expected_violations = [
        ("raw_orders", "raw_contract", "*", "07", None),
        ("stg_orders", "not_null", "customer_name", "7", None),
        ("stg_customers", "not_null", "customer_name", "1", None),
        ("dim_customer", "not_null", "customer_name", "1", None),
        ("stg_orders", "item_contract", "*", "2", 1),
        ("stg_orders", "not_null", "order_items", "3", None),
        ("stg_orders", "items_are_arrays", "*", "3", None),
        ("fct_orders", "order_totals", "*", "3", None),
    ]
    for _ in range(2):
        failures_df = audit_check_failures(deliveries, warehouse)
        assert collect_multiset(failures_df.drop("offender")) == Counter(
            (load_id, *row, None) for load_id in (1, 3) for row in expected_violations
        )
    totals_violation = failures_df.filter("check_name = 'order_totals'").first()
    assert json.loads(totals_violation.offender) == {
        "order_id": 3,
        "order_total": 10,
        "item_total": None,
    }
    assert [
        warehouse.table(view).count()
        for view in ("stg_orders", "stg_customers", "stg_order_items")
    ] == [3, 2, 3]
    assert warehouse.marts.is_empty()


def test_control_metrics_detect_ids_and_codes_merged_by_normalization(spark, warehouse):
    week = date(2024, 1, 1)
    padded_csv = make_csv_bytes(
        make_order(1, item("A", 2), item("B", 3), customer="01"),
        make_order(2, item(" A", 2), customer=1),
    )
    comparison_df = delivery_control_profile(
        make_deliveries(spark, {1: [padded_csv], 2: [padded_csv], 3: []}),
        warehouse,
        week,
    )
    expected_metrics = [
        ("orders", None, 2, 2),
        ("customers", None, 2, 1),
        ("products", None, 3, 2),
        ("week_product_rows", None, 3, 2),
        ("line_items", None, 3, 3),
        ("monday_weeks", None, 1, 1),
        ("top_revenue_weeks", "A", 0, 1),
        ("top_revenue_weeks", "B", 1, 0),
        ("example_week", "A", 20, 40),
        ("example_week", " A", 20, 0),
        ("example_week", "B", 30, 30),
    ]
    assert collect_multiset(comparison_df) == Counter(
        (load_id, *row, row[2] == row[3])
        for load_id in (1, 2)
        for row in expected_metrics
    )
    assert collect_multiset(
        warehouse.audit.read(CONTROL_FILES), "load_id", "source_rows"
    ) == {(1, 2): 1, (2, 2): 1}
    assert warehouse.raw.is_empty() and warehouse.marts.is_empty()


def test_each_sample_load_matches_reference_sql(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    failures = collect_multiset(
        loading.audit_check_failures(spark, data_dir),
        "load_id",
        "relation",
        "check_name",
        "column_name",
    )
    comparisons = {
        row[:3]: row[3:5]
        for row in loading.delivery_control_profile(spark, data_dir).collect()
    }
    expected = Counter()
    for load_id in {key[0] for key in comparisons}:
        load_dir = tmp_path / str(load_id)
        records_df = loading.read_snapshot(spark, data_dir).filter(
            f"load_id = {load_id}"
        )
        records_df.write.parquet(str(load_dir / "raw_orders.parquet"))
        summary = run_sql(load_dir, build_duckdb_sql("check_summary")).fetchall()
        expected.update({(load_id, *row[:3]): row[3] for row in summary})
        control_metrics = (
            run_sql(load_dir, build_duckdb_sql("profile_snapshot")).df().iloc[0]
        )
        mart_metrics = dict(
            run_sql(load_dir, build_duckdb_sql("verify_marts")).fetchall()
        )
        for mart_metric, control_metric in CONTROL_METRIC_MAPPING.items():
            assert comparisons[load_id, control_metric, None] == (
                int(control_metrics[control_metric]),
                mart_metrics[mart_metric],
            )
        for product, mart_weeks, source_weeks, _ in run_sql(
            load_dir, build_duckdb_sql("verify_winning_weeks")
        ).fetchall():
            assert comparisons[load_id, "top_revenue_weeks", product] == (
                source_weeks,
                mart_weeks,
            )
    assert failures == +expected != {}
