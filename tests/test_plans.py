"""Test physical plan properties that matter at scale but aren't visible in results on small datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from ordermill.analytics.sales import sales_rollup
from ordermill.cli import named_queries
from ordermill.frames import lookup_join
from ordermill.operators.check_suite import (
    REQUIRED_COLUMNS,
    UNIQUE_KEYS,
    Check,
    check_summary,
    find_violations,
    repeated_keys,
)
from ordermill.operators.checks import check_weekly_results
from ordermill.operators.models import Models
from ordermill.operators.verification import filter_lines_by_week
from ordermill.operators.weekly import build_weekly_ledger, build_weekly_report
from ordermill.plans.build import materialize_marts, write_marts
from ordermill.plans.load import publish_snapshot
from ordermill.queries import modelling
from ordermill.schema import LINE_REVENUE
from tests.builders import (
    collect_multiset,
    item,
    make_lines_df,
    make_order,
    make_raw_df,
    settings,
)

# Expected (JSON parse count, shuffle count) for each query that is a single lazy plan.
# In each validation query, one of the shuffles distributes file chunks across tasks.
EXPECTED_PLAN_COUNTS = {
    "stg_orders": (1, 0),
    "stg_order_items": (1, 0),
    "stg_customers": (0, 1),
    "clean_contacts": (0, 0),
    "check_raw_contract": (0, 0),
    "check_items_are_arrays": (1, 0),
    "check_item_contract": (1, 0),
    "check_order_item_grain": (1, 1),
    "exact_total_gaps": (1, 0),
    "repeated_product_orders": (1, 0),
    "validate_snapshot": (1, 2),
    "validate_item_arrays": (1, 1),
    "validate_structure": (0, 3),
    "weekly_quality_trend": (1, 1),
    "profile_winning_weeks": (1, 4),
    "weekly_leader_margin": (1, 3),
    "top_seller_streaks": (1, 3),
    "product_price_history": (1, 3),
    "price_elasticity": (1, 2),
    "sales_rollup": (1, 4),
    "approx_product_reach": (1, 2),
    "customer_contact_history": (0, 2),
}


def get_query_plan(df) -> str:
    with settings(
        df.sparkSession,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df, metric: str) -> int:
    """Execute the DataFrame and sum the given Spark metric across its Exchange nodes."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_subtree(plan)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written as Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.mark.parametrize("name", EXPECTED_PLAN_COUNTS)
def test_json_parse_and_shuffle_counts(spark, data_dir, name):
    plan = get_query_plan(named_queries()[name](spark, data_dir))
    assert (
        plan.count("parseJson(concat(["),
        len(re.findall(r"\bExchange", plan)),
    ) == EXPECTED_PLAN_COUNTS[name]
    assert plan.count("$.product_id") <= 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["monthly_top_sellers", "top_seller_streaks", "weekly_leader_margin"]
)
def test_ranking_applies_partial_window_group_limit_before_shuffle(
    spark, data_dir, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(named_queries()[name](spark, data_dir)),
    )


def test_unused_columns_and_item_fields_are_pruned(spark, data_dir):
    assert "order_items" not in get_query_plan(modelling.stg_customers(spark, data_dir))
    plan = get_query_plan(modelling.stg_order_items(spark, data_dir).select("quantity"))
    assert "ReadSchema: struct<order_items:string>" in plan
    assert re.findall(r"\$\.\w+", plan) == ["$.quantity"]


def test_week_filter_is_pushed_down_to_fact_table_scan(spark, data_dir):
    plan = get_query_plan(
        filter_lines_by_week(
            modelling.fct_order_items(spark, data_dir), date(2024, 5, 29)
        )
    )
    assert (
        "GreaterThanOrEqual(order_date,2024-05-27), LessThanOrEqual(order_date,2024-06-02)"
        in plan
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, large_data_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).agg(F.sum("count"), F.max("id"))
        assert joined_df.collect()[0][0] == 30_000**2 + 60_000
    assert "skew=true" in get_query_plan(joined_df)


def unique_key_offenders(models: Models):
    return find_violations(
        models,
        [Check(relation, "unique", column) for relation, column in UNIQUE_KEYS.items()],
    )


@pytest.mark.parametrize("listing", [repeated_keys, unique_key_offenders])
def test_each_uniqueness_check_is_distributed_across_tasks(spark, listing):
    models = Models(
        make_raw_df(
            spark,
            *[make_order(order_id, item("A"), item("B")) for order_id in range(1000)]
            * 2,
        )
    )
    large_data_eight_core_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, large_data_eight_core_conf):
        duplicate_counts = collect_multiset(
            listing(models).withColumn("task", spark_partition_id()), "relation", "task"
        )
    for name, expected_duplicates in {
        "raw_orders": 1000,
        "fct_orders": 1000,
        "fct_order_items": 2000,
    }.items():
        counts_per_task = [
            n for (relation, _), n in duplicate_counts.items() if relation == name
        ]
        assert sum(counts_per_task) == expected_duplicates
        assert max(counts_per_task) < expected_duplicates / 4


@pytest.mark.parametrize(
    "name", ["validate_snapshot", "validate_structure", "read_snapshot"]
)
def test_landed_file_content_is_scanned_once_per_query(spark, data_dir, name):
    assert (
        get_query_plan(named_queries()[name](spark, data_dir)).count("content:binary")
        == 1
    )


def test_scan_is_repartitioned_only_when_parse_tasks_is_set(spark, data_root):
    assert "Exchange" not in get_query_plan(
        modelling.stg_order_items(spark, str(data_root / "sf0.1"))
    )
    with settings(spark, {"spark.ordermill.parseTasks": "3"}):
        assert "RoundRobinPartitioning(3)" in get_query_plan(
            modelling.stg_order_items(spark, str(data_root / "sf0.001"))
        )


def test_weekly_view_scans_fact_table_once(spark, warehouse):
    publish_snapshot(
        warehouse.raw, make_raw_df(spark, make_order(1, item("A"), item("B", 2))), 1
    )
    materialize_marts(warehouse)
    for columns in (["*"], ["product_id", "is_top_seller"]):
        report_df = warehouse.table("agg_weekly_product").select(*columns)
        assert sorted(row.is_top_seller for row in report_df.collect()) == [0, 1]
        final_plan = get_query_plan(report_df).partition("Initial Plan")[0]
        assert len(re.findall(r"FileScan parquet \S*fct_order_items", final_plan)) == 1


def test_build_writes_line_items_once_and_checks_scan_them_four_times(
    spark, store, data_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(
            (
                writer._df.columns,
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), store.draft() as draft:
        models = write_marts(
            draft, spark.read.parquet(f"{data_dir}/raw_orders.parquet")
        )
        build_plan_count = len(plans)
        check_summary(models)
    assert sum("line_revenue" in columns for columns, _ in plans) == 1
    check_plans = "".join(plan for _, plan in plans[build_plan_count:])
    assert (
        check_plans.count("/fct_order_items]"),
        check_plans.count("/raw_orders.parquet]"),
    ) == (4, 2)
    assert check_plans.count("parseJson(concat([") == 1


def test_not_null_checks_on_staging_model_and_its_mart_share_one_scan(spark, data_dir):
    not_null_checks = [
        Check(relation, "not_null", column)
        for relation, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    plan = get_query_plan(
        find_violations(
            Models(spark.read.parquet(f"{data_dir}/raw_orders.parquet")),
            not_null_checks,
        )
    )
    assert (plan.count("FileScan"), plan.count("parseJson(concat([")) == (6, 1)


def test_check_summary_and_find_violations_reuse_scans_and_results(spark, written):
    models = Models(
        make_raw_df(spark, make_order(1), make_order(1), make_order(2, day=None))
    )
    check_summary(models)
    assert (
        sum(
            get_query_plan(df).count("FileScan")
            for df in written
            if "failures" in df.columns
        )
        <= 16
    )
    written.clear()
    failed_checks = [
        Check(relation, "unique", "order_item_id")
        for relation in ("stg_order_items", "fct_order_items")
    ]
    violations_df = find_violations(
        models, [*failed_checks, Check("agg_weekly_product", "weekly_results")]
    )
    assert collect_multiset(violations_df, "row_key") == {("1:0",): 2, ("A",): 2}
    assert [df.columns for df in written] == [["order_item_id", "n"]]


def test_sales_rollup_does_not_shuffle_amounts_per_id(spark):
    lines_df = make_lines_df(spark, *[make_order(n, customer=n) for n in range(5000)])
    varied_revenue_df = lines_df.withColumn(
        "line_revenue", (xxhash64("order_id") % 10**15).cast(LINE_REVENUE)
    )
    baseline_bytes, varied_bytes = (
        sum_shuffle_metric(sales_rollup(df), "shuffleBytesWritten")
        for df in (lines_df, varied_revenue_df)
    )
    assert varied_bytes < 1.1 * baseline_bytes


@pytest.mark.parametrize("partitions", [4, 16])
def test_weekly_check_shuffles_one_row_per_partition_for_skewed_product(
    spark, written, partitions
):
    lines_df = make_lines_df(spark, *[make_order(order_id) for order_id in range(1000)])
    report_df = build_weekly_report(lines_df)
    two_task_conf = {
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with settings(spark, two_task_conf):
        assert check_weekly_results(lines_df, report_df).isEmpty()
        assert (
            2 * partitions
            < sum_shuffle_metric(written[-1], "shuffleRecordsWritten")
            <= 3 * partitions
        )


def test_weekly_ledger_shuffles_each_order_id_once_without_extra_sort(spark, data_dir):
    plan = get_query_plan(
        build_weekly_ledger(modelling.stg_order_items(spark, data_dir))
    )
    per_order_plan = plan.rpartition("Exchange")[2]
    assert "order_id" not in re.search(r"partial_max\(struct\(.*?\)", per_order_plan)[0]
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 3)
