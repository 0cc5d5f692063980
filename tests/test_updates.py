"""Test that merges match a full rebuild, even when changes are batched, replayed or interrupted."""

import pytest
from pyspark.sql.functions import col

from ordermill.operators import changes
from ordermill.operators.models import Models
from ordermill.operators.weekly import build_weekly_report
from ordermill.plans import merge, stored_weekly
from ordermill.plans.build import materialize_marts
from ordermill.plans.load import publish_snapshot
from ordermill.queries import updates
from ordermill.queries.duckdb_sql import build_duckdb_sql
from ordermill.sources.tables import read_table
from tests.builders import (
    collect_multiset,
    item,
    make_lines_df,
    make_order,
    make_raw_df,
    stopping_at_publish,
    write_dirty_tables,
)
from tests.duck import assert_matches_sql


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(dirty_dir, seed=2)
    return dirty_dir


def test_snapshot_diff_compares_raw_strings_as_multisets(spark):
    prior_df = make_raw_df(
        spark,
        make_order(1),
        make_order(2),
        make_order(3),
        make_order(4, customer_phone=None),
        make_order(5),
        make_order("x"),
    )
    current_df = make_raw_df(
        spark,
        make_order(1),
        make_order(2),
        make_order(2),
        make_order("03", day="2024-01-04"),
        make_order(4, customer_phone=""),
        make_order(6),
    )
    assert sorted(collect_multiset(changes.snapshot_diff(prior_df, current_df))) == [
        (2, "changed", 1, 2, ""),
        (3, "changed", 1, 1, "order_id,order_date"),
        (4, "changed", 1, 1, "customer_phone"),
        (5, "removed", 1, 0, None),
        (6, "added", 0, 1, None),
    ]


def test_dimension_merge_matches_full_rebuild_and_is_idempotent(spark, store, data_dir):
    with stopping_at_publish(2):
        updates.merge_dim_customer(spark, str(data_dir), str(store.root))
    first_merge_df, second_merge_df = (
        updates.merge_dim_customer(spark, str(data_dir), str(store.root))
        for _ in range(2)
    )
    assert_matches_sql(first_merge_df, data_dir, build_duckdb_sql("merge_dim_customer"))
    assert set(collect_multiset(second_merge_df, "merge_action")) == {("keep",)}
    assert_matches_sql(
        store.read("dim_customer"), data_dir, build_duckdb_sql("dim_customer")
    )


def test_catalog_reflects_warehouse_merge(spark, warehouse, small_ranges):
    orders = [make_order(n, customer=n) for n in range(40)]
    publish_snapshot(warehouse.raw, make_raw_df(spark, *orders), len(orders))
    materialize_marts(warehouse)
    customers_df = Models(
        make_raw_df(spark, *orders[1:], make_order(99, customer=99))
    ).dim_customer
    merge.merge_dim_customer(warehouse.marts, customers_df)
    warehouse.register()
    assert "," in warehouse.marts.current().location("dim_customer")
    assert collect_multiset(warehouse.table("dim_customer")) == collect_multiset(
        customers_df
    )


def test_incremental_refresh_propagates_product_rename_but_rewrites_only_affected_weeks(
    spark, store, small_ranges
):
    unchanged_orders = [
        make_order(month, item("A", name="Old"), day=f"2023-{month:02d}-15")
        for month in range(1, 13)
    ]
    prior_orders = [
        *unchanged_orders,
        make_order(20, item("B"), day="2024-01-03"),
        make_order(21, item("B"), day=None),
    ]
    current_orders = [
        *unchanged_orders,
        make_order(20, item("A", name="New"), day="2024-02-07"),
        make_order(21, item("B", 2), day=None),
    ]
    stored_weekly.initialize_weekly_report(store, make_raw_df(spark, *prior_orders))
    files_before = set(store.read(stored_weekly.WEEKLY_LEDGER).inputFiles())

    snapshots = make_raw_df(spark, *prior_orders), make_raw_df(spark, *current_orders)
    with stopping_at_publish(after=True):
        stored_weekly.refresh_weekly_incremental(store, *snapshots)
    report_df = stored_weekly.refresh_weekly_incremental(store, *snapshots)
    assert collect_multiset(report_df.drop("refreshed")) == collect_multiset(
        build_weekly_report(make_lines_df(spark, *current_orders))
    )
    assert collect_multiset(
        report_df.filter(col("product_id") == "A"), "product_name", "refreshed"
    ) == {("New", False): 12, ("New", True): 1}
    assert files_before & set(store.read(stored_weekly.WEEKLY_LEDGER).inputFiles())
