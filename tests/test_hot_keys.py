import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from ordermill.frames import join_null_safe
from ordermill.operators import hot_keys
from ordermill.operators.hot_keys import skew_aware_join, estimate_row_weight
from ordermill.sources import scratch
from tests.builders import collect_multiset, settings
from tests.test_plans import get_query_plan


def get_max_partition_size(df) -> int:
    return max(collect_multiset(df.select(spark_partition_id())).values())


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(6000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 50)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join(rows, as_if_large, how):
    counts_df = rows.filter("id < 4000").groupBy("key").count()
    lookup_df = counts_df.withColumn(
        "count", when(~col("key").eqNullSafe(2), col("count"))
    )
    expected_df = join_null_safe(rows, lookup_df, ["key"], how)
    assert collect_multiset(
        skew_aware_join(rows, lookup_df, ["key"], col("count"), how)
    ) == collect_multiset(expected_df)
    assert skew_aware_join(
        rows, lookup_df.limit(0), ["key"], col("count"), how
    ).count() == (6000 if how == "left" else 0)


def test_hot_key_is_spread_across_partitions_without_aqe(rows, as_if_large):
    counts_df = rows.groupBy("key").count()
    assert (
        get_max_partition_size(join_null_safe(rows, counts_df, ["key"], "inner"))
        >= 2000
    )
    assert (
        get_max_partition_size(skew_aware_join(rows, counts_df, ["key"], col("count")))
        < 500
    )


def test_small_lookup_table_joins_with_no_shuffle_and_single_scan(rows):
    plan = get_query_plan(
        skew_aware_join(rows, rows.groupBy("key").count(), ["key"], col("count"))
    )
    assert "hashpartitioning" not in plan
    assert plan.count("Range (") == 1


def test_rows_too_large_to_broadcast_fall_back_to_shuffle(rows, as_if_large):
    wide_lookup_df = (
        rows.groupBy("key").count().withColumn("note", repeat(lit("x"), 5000))
    )
    assert (
        get_max_partition_size(
            skew_aware_join(
                rows,
                wide_lookup_df,
                ["key"],
                col("count"),
                row_weight=estimate_row_weight("note"),
            )
        )
        >= 2000
    )
