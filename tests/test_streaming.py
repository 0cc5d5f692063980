"""Test that streams match batch results in any arrival order, with no lost or duplicated records after a restart."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from ordermill.cli import named_queries
from ordermill.plans.merge import ORDER_VERSIONS, INVALID_MESSAGES
from ordermill.queries import streams
from ordermill.queries.duckdb_sql import build_duckdb_sql, prepend_model_ctes
from ordermill.sources.store import Release
from ordermill.sources.tables import stream_table
from ordermill.streaming import orders, weekly
from ordermill.streaming.deliveries import BAD_FILES
from tests.builders import (
    collect_multiset,
    item,
    make_message,
    make_order,
    stopping_at_publish,
    write_dirty_tables,
    write_rows,
)
from tests.duck import assert_matches_sql

QUARANTINE_CASES = {
    "stream_current_orders": (
        INVALID_MESSAGES,
        "feed_id",
        "FROM distinct_messages ANTI JOIN usable USING (feed_id)",
    ),
    "stream_snapshot_files": (
        BAD_FILES,
        "verdict",
        "FROM inspected WHERE verdict <> 'ok'",
    ),
}


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a generator that adds a third of the feed messages and snapshot files per step and yields the data directory."""
    write_dirty_tables(tmp_path / "all", seed=4)
    rows_by_table = {
        table: pq.read_table(tmp_path / "all" / f"{table}.parquet").to_pylist()
        for table in ("raw_orders", "order_feed", "snapshot_files")
    }
    data_dir = tmp_path / "arriving"
    write_rows(data_dir, "raw_orders", rows_by_table.pop("raw_orders"))
    for rows in rows_by_table.values():
        random.Random(0).shuffle(rows)

    def write_batches():
        for batch_index in range(3):
            for table, rows in rows_by_table.items():
                write_rows(data_dir, table, rows[batch_index::3])
            yield data_dir

    return write_batches()


@pytest.mark.parametrize(
    "name",
    [
        "stream_snapshot_files",
        "stream_current_orders",
        "stream_dim_customer",
        "stream_weekly_product",
        "stream_feed_quality",
    ],
)
def test_stream_recovers_from_interruption_before_and_after_publish(
    spark, store, arrivals, name
):
    job = named_queries()[name]
    target = str(store.root)
    job(spark, str(next(arrivals)), target)
    with stopping_at_publish():
        job(spark, str(next(arrivals)), target)
    data_dir = next(arrivals)
    with stopping_at_publish(after=True):
        job(spark, str(data_dir), target)
    assert_matches_sql(
        job(spark, str(data_dir), target), data_dir, build_duckdb_sql(name)
    )
    assert store.current().marks["batch_id"] == 2
    if name in QUARANTINE_CASES:
        table, column, from_clause = QUARANTINE_CASES[name]
        assert_matches_sql(
            store.read(table).select(column),
            data_dir,
            prepend_model_ctes(f"SELECT {column} {from_clause}"),
        )


def test_order_items_stream_writes_each_message_exactly_once_on_batch_replay(
    spark, arrivals, tmp_path
):
    for batch_id, data_dir in enumerate(arrivals):
        log_df = streams.stream_order_items(spark, str(data_dir), str(tmp_path / "log"))
        if batch_id == 1:
            # Delete the commit marker so Spark treats the batch as interrupted and replays it.
            for marker in ("1", ".1.crc"):
                (tmp_path / "log" / "checkpoint" / "commits" / marker).unlink()
    assert_matches_sql(log_df, data_dir, build_duckdb_sql("stream_order_items"))


def test_running_query_does_not_restore_deleted_order_on_late_message(
    spark, store, tmp_path
):
    write_rows(tmp_path, "order_feed", [make_message(2, make_order(1), "delete")])
    query = orders.stream_current_orders(
        stream_table(spark, str(tmp_path), "order_feed"), store, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path,
            "order_feed",
            [make_message(1, make_order(1)), make_message(2, make_order(1), "delete")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(orders.read_current_orders(store)) == {
        (1, 2, True, None, None, None, 2): 1
    }


def test_weekly_stream_retracts_revenue_product_names_and_top_seller_flags(
    spark, store, tmp_path
):
    def process_messages(*messages: dict) -> set:
        write_rows(tmp_path, "order_feed", list(messages))
        report_df = streams.stream_weekly_product(spark, str(tmp_path), str(store.root))
        return set(
            collect_multiset(
                report_df, "week_start", "product_name", "revenue", "is_top_seller"
            )
        )

    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    unpriced_order = make_order(1, item("A", price=None, name="Old"), order_total="")
    write_rows(
        tmp_path,
        "raw_orders",
        [unpriced_order, make_order(2, item("B", price=5, name="Bee"))],
    )
    assert process_messages(make_message(1, make_order(3, item("A", name="New")))) == {
        (first_week, "New", 10, 1),
        (first_week, "Bee", 5, 0),
    }
    assert process_messages(make_message(3, make_order(3), "delete")) == {
        (first_week, "Old", None, 0),
        (first_week, "Bee", 5, 1),
    }
    late_message = make_message(2, make_order(3, item("A")))
    date_change_message = make_message(
        4, make_order(2, item("B", name="Bee"), day=second_week)
    )
    assert process_messages(late_message, date_change_message) == {
        (first_week, "Old", None, 0),
        (second_week, "Bee", 10, 1),
    }


def test_weekly_stream_reads_few_key_ranges_for_small_batch(
    spark, store, tmp_path, small_ranges, monkeypatch
):
    order_dates = [date(2024, 1, 1) + timedelta(days=3 * n) for n in range(100)]
    write_rows(
        tmp_path,
        "raw_orders",
        [
            make_order(n, item("A", name=f"A{n}"), day=day)
            for n, day in enumerate(order_dates)
        ],
    )
    write_rows(
        tmp_path,
        "order_feed",
        [
            make_message(n, make_order(n, item("A", 2), day=order_dates[n]))
            for n in range(0, 100, 2)
        ],
    )
    streams.stream_weekly_product(spark, str(tmp_path), str(store.root))

    paths_read_by_table = defaultdict(set)
    original_read_paths = Release._read_paths

    def read_paths_spy(release, table, paths):
        paths_read_by_table[table].update(paths)
        return original_read_paths(release, table, paths)

    write_rows(tmp_path, "order_feed", [make_message(200, make_order(99), "delete")])
    monkeypatch.setattr(Release, "_read_paths", read_paths_spy)
    report_df = streams.stream_weekly_product(spark, str(tmp_path), str(store.root))
    assert_matches_sql(report_df, tmp_path, build_duckdb_sql("stream_weekly_product"))
    tables = (
        weekly.SNAPSHOT_LINES,
        weekly.SNAPSHOT_NAMES,
        weekly.FEED_LINES,
        weekly.FEED_NAMES,
        ORDER_VERSIONS,
    )
    assert all(1 <= len(paths_read_by_table[table]) <= 2 for table in tables)
