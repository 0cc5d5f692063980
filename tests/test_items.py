"""Tests for item values that Spark's JSON parser alone would not preserve exactly. The orders are synthetic."""

import json
import random
import time
from decimal import Decimal

from tests.builders import collect_multiset, item, make_lines_df, make_order


def parse_item_values(spark, key: str, literals: list[str], column: str) -> list:
    items_json = ",".join(
        f'{{"note": "1e5 \\" é", "{key}": {literal}}}' for literal in literals
    )
    lines_df = make_lines_df(spark, make_order(order_items=f"[{items_json}]")).orderBy(
        "line_number"
    )
    return [row[0] for row in lines_df.select(column).collect()]


def test_numeric_product_ids_use_exact_decimal_notation(spark):
    rng = random.Random(1)
    literals = [
        "1e7",
        "1e2",
        "1" + "0" * 39,
        "1" + "0" * 38 + "1",
        "0." + "0" * 50 + "1",
        "0e5",
        "12.50",
    ]
    mantissas = ["1", "-20", "0.5", "105.0400", "-0.007"]
    exponents = ["e", "E+", "e-", "e0"]
    literals += [
        f"{rng.choice(mantissas)}{rng.choice(exponents)}{rng.randrange(9)}"
        for _ in range(200)
    ]
    fixed_point = [f"{Decimal(literal):f}" for literal in literals]
    expected = [
        text.rstrip("0").rstrip(".") if "." in text else text for text in fixed_point
    ]
    passthrough_literals = ["1e999999", '"1e7"']
    assert parse_item_values(
        spark, "product_id", literals + passthrough_literals, "product_id"
    ) == [*expected, "1e999999", "1e7"]


def test_high_precision_numbers_are_exact_and_overflow_nulls_only_that_value(spark):
    quantities = {
        "123456789012345678e0": 123456789012345678,
        "9" * 1001: None,
        "2": 2,
        "1." + "4" * 1500: 1,
    }
    assert parse_item_values(spark, "quantity", list(quantities), "quantity") == list(
        quantities.values()
    )
    assert parse_item_values(
        spark, "price", ["1.00499999999999999999e0", "1e400"], "unit_price"
    ) == [1, None]


def test_non_ascii_names_do_not_slow_down_parsing_of_large_orders(spark):
    def time_parsing(name: str) -> float:
        items_json = json.dumps([item(name=name)] * 8000, ensure_ascii=False)
        lines_df = make_lines_df(spark, make_order(order_items=items_json))
        start = time.perf_counter()
        assert collect_multiset(lines_df, "product_name") == {(name,): 8000}
        return time.perf_counter() - start

    ascii_seconds, non_ascii_seconds = (
        min(time_parsing(name) for _ in range(3)) for name in ("Creme", "Crème")
    )
    assert non_ascii_seconds < 2 * ascii_seconds + 0.5
