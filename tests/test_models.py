from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import to_json

from ordermill.frames import create_local_dataframe
from ordermill.operators import marts, weekly
from ordermill.operators.models import MART_TABLES, MODELS, STAGING_VIEWS, Models
from ordermill.operators.profiling import profile_winning_weeks
from ordermill.operators.staging import stg_customers
from ordermill.operators.verification import (
    verify_week_leaderboard,
    verify_winning_weeks,
)
from ordermill.plans.build import materialize_marts
from ordermill.plans.load import publish_snapshot
from ordermill.sources.tables import read_table
from tests.builders import (
    collect_multiset,
    item,
    make_lines_df,
    make_order,
    make_orders_df,
    make_raw_df,
    settings,
    write_dirty_tables,
)


def test_stg_customers_takes_all_attributes_from_latest_order(spark):
    orders_df = make_orders_df(
        spark,
        make_order(9, customer_name="Ninth"),
        make_order(
            10, customer="001", customer_name=" Tenth ", customer_email="broken"
        ),
        make_order(11, day=None, customer_name="Undated"),
        make_order(12, day="2023-12-31", customer_name="Older"),
    )
    assert collect_multiset(stg_customers(orders_df)) == {
        (1, "Tenth", "+999-000-001", None): 1
    }


def test_stg_customers_groups_invalid_ids_under_null_and_breaks_ties_by_max_name(spark):
    orders_df = make_orders_df(
        spark,
        make_order(customer="x", customer_name="Zed"),
        make_order(customer="", customer_name="abe"),
    )
    assert collect_multiset(
        stg_customers(orders_df), "customer_id", "customer_name"
    ) == {(None, "abe"): 1}


def test_line_items_are_keyed_by_position_and_cast_before_computing_revenue(spark):
    lines_df = make_lines_df(
        spark,
        make_order("01", item("A", 1.5, 10), item(" A ", "2", "0.005")),
        make_order(None, item(41)),
    )
    assert collect_multiset(
        lines_df, "order_item_id", "product_id", "quantity", "line_revenue"
    ) == {
        ("1:0", "A", 2, 20): 1,
        ("1:1", "A", 2, Decimal("0.02")): 1,
        (None, "41", 1, 10): 1,
    }


def test_only_json_arrays_are_exploded_regardless_of_element_type(spark):
    rows = [
        make_order(n, order_items=items_json)
        for n, items_json in enumerate(
            ["[5, null]", '{"product_id": "A"}', "[{}] x", None]
        )
    ]
    assert collect_multiset(
        make_lines_df(spark, *rows), "order_item_id", "product_id"
    ) == {("0:0", None): 1, ("0:1", None): 1}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_overflow_fails_the_job(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="overflows"
    ):
        make_lines_df(spark, make_order(1, item("A", 10**17, 1000))).collect()


def test_dim_product_uses_name_from_latest_line_even_if_null(spark):
    lines_df = make_lines_df(
        spark,
        make_order(1, item("A", name="Z"), item("A", name="Later position"), item("B")),
        make_order(2, {**item("B"), "product_name": " "}),
    )
    assert collect_multiset(marts.dim_product(lines_df)) == {
        ("A", "Later position"): 1,
        ("B", None): 1,
    }


def test_weekly_report_handles_ties_repeated_products_and_year_boundary(spark):
    alpha = item("A", 1, 10, "Alpha")
    beta = item("B", 1, 20, "Beta")
    gamma = item("C", 1, 5, "Gamma")
    rows = [
        make_order(1, alpha, alpha, day="2024-12-29"),
        make_order(2, beta, day="2024-12-29"),
        make_order(3, gamma, day="2024-12-29"),
        make_order(4, {**gamma, "quantity": 3}, day="2024-12-30"),
        make_order(5, gamma, day="2025-01-01"),
    ]
    expected = Counter(
        [
            (date(2024, 12, 23), "A", "Alpha", 2, 1, 20, 1),
            (date(2024, 12, 23), "B", "Beta", 1, 1, 20, 1),
            (date(2024, 12, 23), "C", "Gamma", 1, 1, 5, 0),
            (date(2024, 12, 30), "C", "Gamma", 4, 2, 20, 1),
        ]
    )
    models = Models(make_raw_df(spark, *rows))
    assert collect_multiset(models.agg_weekly_product) == expected
    assert (
        collect_multiset(
            weekly.build_weekly_report(models.stg_order_items.repartition(5))
        )
        == expected
    )
    assert collect_multiset(
        verify_winning_weeks(models.agg_weekly_product)
    ) == collect_multiset(profile_winning_weeks(models.raw_orders))
    leaderboard_df = verify_week_leaderboard(
        models.fct_order_items, models.dim_product, date(2024, 12, 25)
    )
    assert [(row.product_id, row.place) for row in leaderboard_df.collect()] == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
    ]


def test_product_missing_from_dimension_cannot_be_top_seller(spark):
    lines_df = make_lines_df(
        spark, make_order(1, item("A", price=1), item("B", price=99))
    )
    products_df = create_local_dataframe(
        spark, [("A", "Alpha")], "product_id string, product_name string"
    )
    assert collect_multiset(
        weekly.agg_weekly_product(lines_df, products_df), "product_id", "is_top_seller"
    ) == {("A", 1): 1}


def test_week_with_null_revenue_has_no_top_seller(spark):
    lines_df = make_lines_df(
        spark, make_order(1, item("A", price=None), order_total="")
    )
    assert collect_multiset(
        weekly.build_weekly_report(lines_df), "revenue", "is_top_seller"
    ) == {(None, 0): 1}


def test_catalog_models_are_documented_and_match_dataframe_models(
    spark, warehouse, tmp_path
):
    publish_snapshot(warehouse.raw, make_raw_df(spark, make_order()), 1)
    assert set(collect_multiset(materialize_marts(warehouse), "row_count")) == {(1,)}

    write_dirty_tables(tmp_path)
    raw_df = read_table(spark, str(tmp_path), "raw_orders")
    publish_snapshot(warehouse.raw, raw_df, raw_df.count())
    materialize_marts(warehouse)

    def serialize_order_items(df):
        return (
            df.withColumn("order_items", to_json("order_items"))
            if "order_items" in df.columns
            else df
        )

    models = Models(raw_df)
    for model in MODELS:
        catalog_df, table_name = warehouse.table(model), warehouse.catalog.name(model)
        assert catalog_df.dtypes == models[model].dtypes
        assert collect_multiset(serialize_order_items(catalog_df)) == collect_multiset(
            serialize_order_items(models[model])
        )
        table = spark.catalog.getTable(table_name)
        assert table.tableType == ("EXTERNAL" if model in MART_TABLES else "VIEW")
        assert table.database.endswith("staging" if model in STAGING_VIEWS else "marts")
        assert table.description and all(
            column.description for column in spark.catalog.listColumns(table_name)
        )
