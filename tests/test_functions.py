"""Tests for column-level parsing and validation functions. All contacts and corrupted strings are synthetic."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import lit

from ordermill.frames import create_local_dataframe
from ordermill.functions.contacts import clean_email, clean_phone
from ordermill.functions.items import item_count, item_texts, json_kind, row_item_total
from ordermill.functions.periods import week_start
from ordermill.functions.rules import (
    invalid_item_count,
    has_invalid_header,
    items_rejection_reason,
    has_total_mismatch,
)
from ordermill.functions.text import (
    sha256_digest,
    parse_iso_date,
    to_id,
    to_money,
    trim_to_null,
)
from ordermill.operators.staging import parse_items
from tests.builders import make_order, make_raw_df


@pytest.fixture
def assert_maps(spark):
    """Return a helper that asserts an expression maps each input string to its expected value.

    The expression can reference the raw ``text`` column or its parsed form, ``order_items``.
    """

    def check(expression, cases: dict) -> None:
        input_df = create_local_dataframe(
            spark, [(text, text) for text in cases], "text string, order_items string"
        )
        assert dict(parse_items(input_df).select("text", expression).collect()) == cases

    return check


def test_to_id_parses_any_decimal_notation(assert_maps):
    valid = {
        "007": 7,
        " 7\t\n": 7,
        "+7": 7,
        "7.0": 7,
        "7.": 7,
        "6.5": 7,
        "-6.5": -7,
        ".4": 0,
        "7e2": 700,
        "7e-999999999": 0,
        "9" * 38: 10**38 - 1,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            " ",
            "C7",
            "7 7",
            "1_0",
            "0x7",
            "NaN",
            "7d",
            "٧",
            "9" * 39,
            "1e999999999",
        ]
    )
    assert_maps(to_id("text"), valid | invalid)


def test_to_money_rounds_to_cents_half_away_from_zero(assert_maps):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal("1.00"),
        "1,5": None,
        "9" * 16 + ".995": None,
    }
    assert_maps(to_money("text"), cases)


def test_to_money_matches_stdlib_on_random_strings(assert_maps):
    def parse_with_stdlib(text: str) -> Decimal | None:
        try:
            return Decimal(text).quantize(
                Decimal("0.01"), context=Context(18, ROUND_HALF_UP)
            )
        except InvalidOperation:
            return None

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00001145599999..+-e ,", k=rng.randint(1, 7)))
        for _ in range(5000)
    }
    texts |= {"9" * rng.randint(14, 17) + text for text in texts if "e" not in text}
    assert_maps(to_money("text"), {text: parse_with_stdlib(text) for text in texts})


def test_parse_iso_date_requires_valid_date_in_strict_format(assert_maps):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(
        parse_iso_date("text"),
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
        | dict.fromkeys(invalid),
    )


def test_week_start_is_monday_across_year_boundaries(assert_maps):
    cases = {
        "2023-01-01": date(2022, 12, 26),
        "2024-12-29": date(2024, 12, 23),
        "2024-12-30": date(2024, 12, 30),
        "1970-01-01": date(1969, 12, 29),
        None: None,
    }
    assert_maps(week_start(parse_iso_date("text")), cases)


def test_trim_to_null_strips_only_spaces(assert_maps):
    assert_maps(
        trim_to_null("text"),
        {"  a b ": "a b", "\ta\n": "\ta\n", "   ": None, "": None, None: None},
    )


def test_clean_phone_removes_quotes_before_trimming(assert_maps):
    valid = {
        '"+44-000"': "+44-000",
        ' " 1234567 " ': "1234567",
        "x12\t": "x12\t",
        "\\N": "\\N",
    }
    cases = valid | dict.fromkeys(['" n/a "', '"123456"', '""', "Null", None])
    assert_maps(clean_phone("text"), cases)
    assert_maps(clean_phone(clean_phone("text")), cases)


def test_clean_email_requires_full_match(assert_maps):
    cases = {" A@Example.TEST ": "a@example.test"} | dict.fromkeys(
        ["a@example", "a@example.test\n", "a b@example.test", "", None]
    )
    assert_maps(clean_email("text"), cases)
    assert_maps(clean_email(clean_email("text")), cases)


def test_json_kind_requires_single_valid_json_value(assert_maps):
    valid = {
        " [1]\n": "array",
        "[]": "array",
        "{}": "object",
        "null": "scalar",
        '"[1]"': "scalar",
        "7": "scalar",
    }
    trailing_content = ["[1] x", "[1],[2]", "[1]]", "[1],2]", "[1],2", "[1][2]", "1 2"]
    malformed = [
        "",
        " ",
        "[",
        '"open',
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
        '[{"a":1,"a":2}]',
        None,
    ]
    assert_maps(
        json_kind("order_items"), valid | dict.fromkeys(trailing_content + malformed)
    )


def test_json_kind_matches_stdlib_on_random_strings(assert_maps):
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def classify_with_stdlib(text: str) -> str | None:
        try:
            value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        except ValueError:
            return None
        return {list: "array", dict: "object"}.get(type(value), "scalar")

    rng = random.Random(2)
    tokens = [
        *'[[]]{},,:" \n\t\\-.e01',
        '{"a":1',
        ',"a":2',
        ',"b":[]}',
        "null",
        '"é"',
        "/**/",
        "\x00",
        "\xa0",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)}
    assert_maps(
        json_kind("order_items"), {text: classify_with_stdlib(text) for text in texts}
    )


def test_item_count_is_null_for_non_arrays(assert_maps):
    assert_maps(
        item_count("order_items"),
        {
            "[]": 0,
            "[null, 5, [1, 2]]": 3,
            '{"a": 1}': None,
            '"[1]"': None,
            "null": None,
        },
    )


def test_items_rejection_reason_validates_array_but_not_elements(assert_maps):
    rejected = {
        "[": "invalid_json",
        "": "invalid_json",
        "[]": "not_array",
        '{"0": 1}': "not_array",
        "null": "not_array",
    }
    duplicate_key_json = '{"a": 1, "a": 2}'
    suffixes = (
        "] x",
        "],[1]",
        ",]",
        ",NaN]",
        ",'b']",
        ",01]",
        ',"\t"]',
        ',"\\x"]',
        ",{1e5: 1}]",
    )
    rejected |= {duplicate_key_json: "not_array"} | {
        f"[{duplicate_key_json}{suffix}": "invalid_json" for suffix in suffixes
    }
    accepted = dict.fromkeys(
        [
            "[5]",
            "[null]",
            f"[{duplicate_key_json}]",
            f"[{duplicate_key_json}, {'9' * 2000}]",
        ]
    )
    assert_maps(
        items_rejection_reason("order_items", "items_text"), rejected | accepted
    )


def test_item_contract(assert_maps):
    def make_items_json(**overrides: str) -> str:
        fields = {
            "product_id": '"A"',
            "product_name": '"Alpha"',
            "quantity": "1",
            "price": "1",
            **overrides,
        }
        return (
            "[{"
            + ", ".join(f'"{key}": {value}' for key, value in fields.items() if value)
            + "}]"
        )

    valid = [
        *(
            make_items_json(quantity=text)
            for text in ('"2"', "2.0", '"002.00"', "1e7", "9" * 18)
        ),
        *(
            make_items_json(price=text)
            for text in ("0", "1.500", '"1.50"', "1.25e7", "9" * 16 + ".99")
        ),
        make_items_json(extra="null"),
    ]
    invalid = [
        *(
            make_items_json(quantity=text)
            for text in (
                "0",
                "-1",
                "1.5",
                '" 1"',
                '"1e7"',
                "true",
                "null",
                "",
                "1" + "0" * 18,
            )
        ),
        *(
            make_items_json(price=text)
            for text in (
                "1.005",
                "-1",
                '"1.500"',
                '"1."',
                "1e-7",
                "[1]",
                "1" + "0" * 16,
            )
        ),
        *(make_items_json(product_id=text) for text in ("7", "7e1", '" "', "null", "")),
        make_items_json(product_name="", Product_Name='"Alpha"'),
        "[5]",
        "[null]",
    ]
    assert_maps(
        invalid_item_count("order_items"),
        dict.fromkeys(valid, 0) | dict.fromkeys(invalid, 1),
    )


def test_row_item_total_skips_unparseable_items_and_handles_large_values(assert_maps):
    cases = {
        '[{"quantity": 1.5, "price": "10.005"}, {"quantity": "two", "price": 1}]': Decimal(
            "20.02"
        ),
        '[{"quantity": 1}]': None,
        "[]": None,
        '[{"quantity": 100000000000000000, "price": 1000}]': 10**20,
    }
    assert_maps(row_item_total(item_texts("order_items", "quantity", "price")), cases)


def test_total_mismatch_has_one_cent_tolerance(assert_maps):
    cases = {
        "10": False,
        "10.01": False,
        "9.99": False,
        "10.02": True,
        "9.98": True,
        None: True,
    }
    assert_maps(has_total_mismatch(to_money("text"), lit(Decimal(10))), cases)


def test_header_contract_is_stricter_than_casts(spark):
    valid = [
        make_order(),
        make_order("007"),
        make_order("9" * 39),
        make_order(order_total="0" * 30 + "1.5"),
    ]
    invalid = [
        *(make_order(order_id) for order_id in (None, "", " 7", "7\n", "7.0", "+7")),
        *(
            make_order(order_total=total)
            for total in (None, "-1", "1.005", "1e2", "1.", "1" + "0" * 16)
        ),
        make_order(customer="C1"),
        make_order(customer_name="  "),
        make_order(day="2024-02-30"),
    ]
    flags = [
        row[0]
        for row in make_raw_df(spark, *valid, *invalid)
        .select(has_invalid_header())
        .collect()
    ]
    assert flags == [False] * len(valid) + [True] * len(invalid)


def test_digest_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("", ""),
        ("-1", None),
        ("1:a", ""),
        ("", "1:a"),
    ]
    assert create_local_dataframe(spark, pairs, "x string, y string").select(
        sha256_digest("x", "y")
    ).distinct().count() == len(pairs)
