import hashlib
import json
from uuid import uuid4

import pytest

from ordermill.cli import main, named_queries
from tests.builders import collect_multiset, make_csv_bytes, item, make_order


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command against a per-test warehouse and returns its exit code and stdout."""
    prefix = f"cli_{uuid4().hex[:8]}_"

    def run_command(*args: object) -> tuple[int, str]:
        exit_code = main(
            [*map(str, args), str(tmp_path / "warehouse"), "--prefix", prefix]
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_validated_marts(spark, run, tmp_path):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_bytes(b"no header")
    assert run("load", csv_path)[0] == 1

    csv_path.write_bytes(
        make_csv_bytes(make_order(1, item("LAMP")), make_order(2, order_total="99"))
    )
    exit_code, output = run("load", csv_path)
    assert (exit_code, json.loads(output.splitlines()[-1])["rows_loaded"]) == (0, 2)
    assert run("check", "--failures", tmp_path / "failures")[0] == 1
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "failures")), "check_name", "row_key"
    ) == {("order_totals", "2"): 1}
    exit_code, output = run("profile")
    assert exit_code == 0 and "exact_total_mismatches" in output
    for command in (["build"], ["verify", "--week", "2024-01-03"]):
        exit_code, output = run(*command)
        assert exit_code == 0
    assert "Product LAMP" in output
    exit_code, output = run("check")
    assert (exit_code, output.splitlines()[-2:]) == (
        1,
        ["fail  fct_orders.*  order_totals  1", "64 passed, 1 failed"],
    )


def test_refresh_fails_unless_delivery_is_published(run, tmp_path):
    csv_path = tmp_path / "orders.csv"
    for content, expected_exit_code in (
        (make_csv_bytes(make_order(1, item("LAMP"))), 0),
        (b"no header", 1),
    ):
        csv_path.write_bytes(content)
        exit_code, output = run("refresh", csv_path)
        assert exit_code == expected_exit_code
        assert "Product LAMP" in output


def test_control_command_profiles_delivery_without_warehouse(store, tmp_path):
    content = make_csv_bytes(
        make_order(1, item("LAMP", 2)), make_order(2, day="2024-02-01")
    )
    (tmp_path / "orders.csv").write_bytes(content)
    assert (
        main(
            [
                "control",
                str(tmp_path / "orders.csv"),
                str(store.root),
                "--week",
                "2024-01-03",
            ]
        )
        == 0
    )
    assert collect_multiset(
        store.read("control_figures"), "orders", "products", "monday_weeks"
    ) == {(2, 2, 2): 1}
    assert collect_multiset(
        store.read("control_example_week"), "product_id", "revenue"
    ) == {("LAMP", 20): 1}
    assert (
        store.read("control_files").first().sha256
        == hashlib.sha256(content).hexdigest()
    )


def test_query_command_writes_full_result(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "profile_top_phones",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_list_command_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
