import hashlib
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest

from ordermill.plans import refresh
from ordermill.plans.load import (
    CountMismatchError,
    DeliveryChangedError,
    apply_loads,
    load_report,
    load_snapshot,
    publish_snapshot,
    stage_load,
    validate_loads,
)
from ordermill.plans.refresh import refresh_warehouse, is_latest_load_published
from ordermill.plans.warehouse import RAW_TABLE
from ordermill.queries import loading
from ordermill.queries.duckdb_sql import build_duckdb_sql
from ordermill.sources.csv_folder import read_delivery
from ordermill.sources.store import Draft, TableStore
from tests.builders import (
    collect_multiset,
    make_csv_bytes,
    make_deliveries,
    item,
    make_order,
    make_raw_df,
    stopping_at_publish,
)
from tests.duck import assert_matches_sql

OLD = make_csv_bytes(make_order(1, item("OLD")))
NEW = make_csv_bytes(make_order(2, item("NEW")), make_order(3, item("NEW")))
FAILING_CHECKS_CSV = make_csv_bytes(make_order(4, item("WRONG"), order_total="99"))
MALFORMED_CSV = b"not a header"


def get_live_order_ids(warehouse) -> list[str]:
    return sorted(row.order_id for row in warehouse.table(RAW_TABLE).collect())


def test_load_snapshot_creates_then_overwrites_table_and_is_idempotent(
    warehouse, tmp_path
):
    source = tmp_path / "orders.csv"
    for load_index, (content, expected_ids) in enumerate(
        [(OLD, ["1"]), (NEW, ["2", "3"]), (NEW, ["2", "3"]), (OLD, ["1"])]
    ):
        source.write_bytes(content)
        result = load_snapshot(str(source), warehouse)
        assert collect_multiset(
            result.report, "status", "source_rows", "rows_loaded"
        ) == {("published", len(expected_ids), len(expected_ids)): 1}
        assert result.report.first().is_repeat == (load_index == 2)
        assert result.files.first().sha256 == hashlib.sha256(content).hexdigest()
        assert get_live_order_ids(warehouse) == expected_ids
    assert warehouse.raw.current().number == 3


def test_invalid_file_rejects_load_and_keeps_previous_snapshot(warehouse, tmp_path):
    source = tmp_path / "export"
    source.mkdir()
    assert load_snapshot(str(source), warehouse).report.first().status == "rejected"
    (source / "1.csv").write_bytes(OLD)
    load_snapshot(str(source), warehouse, load_id=7)
    (source / "2.csv").write_bytes(NEW)
    (source / "3.csv").write_bytes(b"")
    report_df = load_snapshot(str(source), warehouse, load_id=8).report
    assert collect_multiset(
        report_df, "status", "files", "bad_files", "live_load_id"
    ) == {("rejected", 3, 1, 7): 1}
    assert get_live_order_ids(warehouse) == ["1"]


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 1 << 30], ids=["cut while read", "cut after reading"]
)
def test_file_split_into_chunks_loads_all_rows(
    spark, warehouse, tmp_path, whole_file_bytes
):
    source = tmp_path / "orders.csv"
    source.write_bytes(
        make_csv_bytes(
            *[make_order(n, customer_name="Two\nlines") for n in range(30_000)]
        )
    )
    report_df = load_report(
        read_delivery(spark, str(source), whole_file_bytes=whole_file_bytes), warehouse
    )
    assert collect_multiset(report_df, "status", "files", "rows_loaded") == {
        ("published", 1, 30_000): 1
    }
    assert get_live_order_ids(warehouse) == sorted(map(str, range(30_000)))


def test_validate_only_writes_nothing(warehouse, tmp_path):
    (tmp_path / "orders.csv").write_bytes(NEW)
    result = load_snapshot(str(tmp_path / "orders.csv"), warehouse, validate_only=True)
    assert collect_multiset(result.report, "status", "source_rows", "rows_loaded") == {
        ("validated", 2, None): 1
    }
    assert [path.name for path in tmp_path.iterdir()] == ["orders.csv"]


def test_row_count_mismatch_discards_staged_snapshot(spark, store):
    assert publish_snapshot(store, make_raw_df(spark, make_order(1)), 1) == (1, 1, 1)
    with pytest.raises(CountMismatchError, match="rows_written=1"):
        publish_snapshot(store, make_raw_df(spark, make_order(2)), 2)
    with patch.object(Draft, "read", lambda *_: make_raw_df(spark)), pytest.raises(
        CountMismatchError, match="rows_read_back=0"
    ):
        publish_snapshot(store, make_raw_df(spark, make_order(2)), 1)
    assert collect_multiset(store.read(RAW_TABLE), "order_id") == {("1",): 1}
    assert len(store.data.child_names()) == 1


def test_file_modified_after_validation_is_not_loaded(spark, warehouse, tmp_path):
    source = tmp_path / "orders.csv"
    source.write_bytes(OLD)
    delivery = read_delivery(spark, str(source))
    (load,) = validate_loads(delivery, warehouse.audit)
    source.write_bytes(OLD.replace(b"]", b"!"))
    with pytest.raises(DeliveryChangedError), warehouse.raw.draft() as draft:
        stage_load(draft, load, delivery)


def test_load_report_follows_request_order_and_resumes_after_interruption(
    spark, warehouse
):
    deliveries = make_deliveries(
        spark,
        {
            9: [],
            8: [OLD, NEW],
            7: [MALFORMED_CSV],
            6: [NEW, OLD],
            5: [NEW, OLD, OLD],
            4: [OLD],
        },
        validate_only=[4],
    )
    with stopping_at_publish(3):
        load_report(deliveries, warehouse)
    assert warehouse.raw.read(RAW_TABLE).count() == 3
    for _ in range(2):
        assert collect_multiset(
            load_report(deliveries, warehouse),
            "load_id",
            "status",
            "rows_loaded",
            "live_load_id",
            "is_repeat",
        ) == Counter(
            [
                (9, "rejected", None, None, False),
                (8, "published", 3, 8, False),
                (7, "rejected", None, 8, False),
                (6, "published", 3, 6, True),
                (5, "published", 4, 5, False),
                (4, "validated", None, 5, False),
            ]
        )
        assert get_live_order_ids(warehouse) == ["1", "1", "2", "3"]
    assert warehouse.raw.current().number == 3


def test_marts_are_replaced_only_when_all_checks_pass(spark, warehouse):
    def refresh_and_collect(files_by_load: dict) -> Counter:
        return collect_multiset(
            refresh_warehouse(make_deliveries(spark, files_by_load), warehouse),
            "load_id",
            "product_id",
        )

    assert refresh_and_collect({1: [MALFORMED_CSV]}) == {}
    assert refresh_and_collect({1: [MALFORMED_CSV], 2: [OLD]}) == {(2, "OLD"): 1}
    assert is_latest_load_published(warehouse)
    assert refresh_and_collect({3: [FAILING_CHECKS_CSV]}) == {(2, "OLD"): 1}
    assert not is_latest_load_published(warehouse)
    assert get_live_order_ids(warehouse) == ["4"]
    check_results_df = warehouse.audit.read("check_results")
    assert collect_multiset(check_results_df, "load_id", "status") == {
        (2, "pass"): 65,
        (3, "pass"): 64,
        (3, "fail"): 1,
    }
    assert len(warehouse.marts.data.child_names()) == 1


def test_refresh_checks_each_load_in_order_and_resumes_after_each_interrupted_step(
    spark, warehouse
):
    deliveries = make_deliveries(spark, {1: [NEW], 2: [NEW], 3: [FAILING_CHECKS_CSV]})
    # Every run publishes its validation results first, so stopping after the second publish advances one step per run.
    for step in ("raw table", "results"):
        with stopping_at_publish(2, after=True):
            refresh_warehouse(deliveries, warehouse)
        assert warehouse.marts.is_empty(), step
    with patch.object(
        refresh, "write_marts", wraps=refresh.write_marts
    ) as write_marts_spy:
        for _ in range(2):
            report_df = refresh_warehouse(deliveries, warehouse)
            assert collect_multiset(
                report_df, "load_id", "product_id", "order_count"
            ) == {(2, "NEW", 2): 1}
            assert write_marts_spy.call_count == 2
    assert collect_multiset(warehouse.audit.read("check_results"), "load_id") == {
        (1,): 65,
        (2,): 65,
        (3,): 65,
    }
    assert (warehouse.raw.current().number, warehouse.marts.current().number) == (3, 2)


def test_staging_failure_in_latest_load_keeps_previous_load_live(spark, warehouse):
    def stage_load_failing_on_latest(draft, load, deliveries):
        return stage_load(
            draft,
            replace(load, source_rows=load.source_rows + (load.load_id == 2)),
            deliveries,
        )

    with patch(
        "ordermill.plans.load.stage_load", stage_load_failing_on_latest
    ), pytest.raises(CountMismatchError):
        apply_loads(make_deliveries(spark, {1: [OLD], 2: [NEW]}), warehouse)
    assert get_live_order_ids(warehouse) == ["1"]


def test_refresh_on_sample_data_returns_weekly_report_for_published_load(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    report_df = loading.refresh_warehouse(spark, data_dir, str(tmp_path / "warehouse"))
    audit_store = TableStore(spark, str(tmp_path / "warehouse" / "audit"))
    published_loads = collect_multiset(
        audit_store.read("loads").filter("status = 'published'"), "load_id"
    )
    assert collect_multiset(
        audit_store.read("check_results"), "load_id"
    ) == dict.fromkeys(published_loads, 65)
    ((load_id,),) = collect_multiset(report_df, "load_id")
    snapshot_df = loading.read_snapshot(spark, data_dir).filter(f"load_id = {load_id}")
    snapshot_df.write.parquet(str(tmp_path / "raw_orders.parquet"))
    assert_matches_sql(
        report_df.drop("load_id"), tmp_path, build_duckdb_sql("agg_weekly_product")
    )
