"""Row-level business rules for order validation and top-seller flagging.

The data contract rules are stricter than the staging casts, which tolerate padding, signs and extra decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    format_string,
    lit,
    schema_of_variant,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import DecimalType

from ordermill.functions.items import (
    expand_wide_number,
    is_valid_json,
    is_wide_number,
    item_texts,
)
from ordermill.functions.text import as_column, matches, parse_iso_date, trim_to_null
from ordermill.schema import ITEM_KEYS, MONEY, QUANTITY

# Expected source formats for ids, amounts and quantities, and the tolerance between an order total and its line sum.
ID_PATTERN = r"[0-9]+"
AMOUNT_PATTERN = r"[0-9]+([.][0-9]{1,2})?"
QUANTITY_PATTERN = r"[0-9]+([.]0+)?"
TOTAL_TOLERANCE = Decimal("0.01")

# Matches the start of a JSON number, boolean, array or object.
_NON_STRING_JSON_PATTERN = r"\A(?:[-0-9\[{]|true|false)"


def has_invalid_header() -> Column:
    """Check whether a raw row's ids, name, date or total violate the source contract."""
    return ~(
        matches("order_id", ID_PATTERN)
        & matches("customer_id", ID_PATTERN)
        & matches("order_total", AMOUNT_PATTERN)
        & col("order_total").try_cast(MONEY).isNotNull()
        & parse_iso_date("order_date").isNotNull()
        & trim_to_null("customer_name").isNotNull()
    )


def has_no_items(items: Column | str) -> Column:
    """Check whether a variant is anything other than a non-empty array."""
    return try_variant_get(items, "$[0]", "variant").isNull()


def items_rejection_reason(items: Column | str, json_text: Column | str) -> Column:
    """Return the loader's rejection reason for a variant: ``invalid_json``, ``not_array``, or null if accepted.

    Duplicate keys fail variant parsing but are left to the data checks, so unparsed ``json_text`` is revalidated.
    """
    is_valid = as_column(items).isNotNull() | is_valid_json(json_text)
    return when(~is_valid, "invalid_json").when(
        ~as_column(json_text).rlike(r"\A\s*+\[\s*+[^\]]"), "not_array"
    )


def invalid_item_flags(
    items: Column | str, item_structs: Column | str | None = None
) -> Column:
    """Flag each element of a variant array that violates the item contract. Return null for non-arrays.

    Code and name must be non-blank JSON strings, quantity a positive integer, and price a non-negative amount in
    whole cents. Numbers may be quoted. Pass ``item_structs`` to reuse ``item_texts`` output with all four keys.

    The extracted strings are enough in nearly every case. A value's JSON type is checked only when it is ambiguous.
    """

    def is_invalid_item(item: Column, index: Column) -> Column:
        def is_nonblank_string(key: str) -> Column:
            value = try_variant_get(
                items, format_string(f"$[%d].{key}", index), "variant"
            )
            is_string = ~item[key].rlike(_NON_STRING_JSON_PATTERN) | (
                schema_of_variant(value) == "STRING"
            )
            return (trim(item[key]) != "") & ~is_wide_number(item[key]) & is_string

        def parse_number(key: str, pattern: str, data_type: DecimalType) -> Column:
            return when(
                matches(expand_wide_number(item[key]), pattern),
                item[key].try_cast(data_type),
            )

        is_valid = (
            is_nonblank_string("product_id")
            & is_nonblank_string("product_name")
            & (parse_number("quantity", QUANTITY_PATTERN, QUANTITY) > 0)
            & (parse_number("price", AMOUNT_PATTERN, MONEY) >= 0)
        )
        return ~coalesce(is_valid, lit(False))

    return transform(
        item_texts(items, *ITEM_KEYS) if item_structs is None else item_structs,
        is_invalid_item,
    )


def invalid_item_count(
    items: Column | str, item_structs: Column | str | None = None
) -> Column:
    """Count the items flagged by :func:`invalid_item_flags`. Return 0 for non-arrays."""
    return coalesce(
        array_size(array_remove(invalid_item_flags(items, item_structs), False)), lit(0)
    )


def has_total_mismatch(
    order_total: Column | str,
    item_total: Column | str,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> Column:
    """Check whether either total is null or the two differ by more than ``tolerance``."""
    abs_diff = F.abs(as_column(order_total) - as_column(item_total))
    return coalesce(abs_diff > lit(tolerance), lit(True))


def top_seller_flag(measure: Column | str, period_max: Column | str) -> Column:
    """Return 1 if the measure equals its period's maximum, including ties. Return 0 otherwise, including for null."""
    return when(as_column(measure) == as_column(period_max), 1).otherwise(0)
