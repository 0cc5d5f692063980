"""Strict parsing of the ``order_items`` JSON and extraction of item fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    raise_error,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    substring,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DecimalType

from ordermill.functions.text import as_column, to_money, to_quantity
from ordermill.schema import LINE_REVENUE

_MAX_MONEY_TYPE = DecimalType(38, 2)

# Spark's parser would convert a number with an exponent or 38 digits to a double, and reject one with 1,000 digits.
# These "wide" numbers are therefore parsed as strings prefixed with this marker, which casts ignore as whitespace.
_NUMBER_MARKER = "\f" * 8
_WIDE_NUMBER_PREFILTER = r"[0-9](?:[eE]|[0-9.]{37})"
_NEXT_WIDE_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9.]{1,37}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_with_checksum(text: Column | str) -> Column:
    """Parse ``[<text>,<hash of text>]`` into a variant. This is the first step of strict parsing.

    Spark's parser stops after the first value and ignores the rest. The checksum is the second element
    only if the text is exactly one value, so a single parse also detects trailing content.
    """
    return try_parse_json(_wrap_with_checksum(text))


def is_valid_json(text: Column | str) -> Column:
    """Check whether the text is exactly one standard JSON value, allowing duplicate keys. Never returns null."""
    checksum = get(
        from_json(_wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return checksum.eqNullSafe(xxhash64(text).cast("string"))


def unwrap_verified_json(wrapped: Column | str, text: Column | str) -> Column:
    """Return the value parsed by :func:`parse_with_checksum`, or null if the text isn't exactly one JSON value."""
    checksum_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    return when(checksum_matches, try_variant_get(wrapped, "$[0]", "variant"))


def item_list(items: Column | str) -> Column:
    """Return the elements of a variant array, or null for any other value."""
    return try_variant_get(items, "$", "array<variant>")


def item_count(items: Column | str) -> Column:
    """Return the length of a variant array, or null for any other value."""
    return array_size(item_list(items))


def json_kind(value: Column | str) -> Column:
    """Classify a variant as ``array``, ``object`` or ``scalar``. JSON null counts as a scalar."""
    return (
        when(item_count(value).isNotNull(), "array")
        .when(schema_of_variant(value).startswith("OBJECT"), "object")
        .when(as_column(value).isNotNull(), "scalar")
    )


def item_text(item: Column | str, key: str) -> Column:
    """Extract an item field as an untrimmed string. Return null for JSON null, a missing key or a non-object item.

    The result can be cast directly to a number; to display or compare it, apply :func:`restore_item_text` first.
    This is the most expensive step after parsing, so each key has a separate expression that Catalyst can
    prune when unused.
    """
    return try_variant_get(item, f"$.{key}", "string")


def item_texts(items: Column | str, *keys: str) -> Column:
    """Convert a variant array to an array of structs with each key's :func:`item_text`, for use without exploding."""
    fields = ",".join(f"{key}:string" for key in keys)
    return try_variant_get(items, "$", f"array<struct<{fields}>>")


def is_wide_number(value: Column | str) -> Column:
    """Check whether an :func:`item_text` value came from a JSON number with an exponent or very many digits."""
    return as_column(value).startswith(_NUMBER_MARKER)


def expand_wide_number(value: Column | str) -> Column:
    """Expand a wide number from :func:`item_text` to exact plain decimal notation: ``1.50e2`` becomes ``150``.

    Other values, and numbers whose exponent doesn't fit in 16 bits, keep their original notation.
    """
    # Use simple string functions where possible to keep the generated code small enough for the JVM to compile.
    value = as_column(value)
    mantissa = substring_index(lower(btrim(value, lit("\f-"))), "e", 1)
    exponent_text = substring_index(
        substring_index(concat(lower(value), lit("e0")), "e", 2), "e", -1
    )
    exponent = exponent_text.try_cast("smallint").cast("int")
    zero = lit("0")
    digits = concat(
        repeat(zero, -exponent), replace(mantissa, lit(".")), repeat(zero, exponent)
    )
    point_pos = (
        length(substring_index(mantissa, ".", 1)) + greatest(exponent, lit(0)) + 1
    )
    unsigned = regexp_extract(
        overlay(digits, lit("."), point_pos, 0),
        r"0*([0-9]+(?=\.)(?:\.[0-9]*[1-9])?)",
        1,
    )
    signed = concat(when(value.contains("\f-"), "-").otherwise(""), unsigned)
    return when(
        is_wide_number(value), coalesce(signed, btrim(value, lit("\f")))
    ).otherwise(value)


def fallback_json_elements(json_text: Column | str) -> Column:
    """Return an array's elements as JSON strings if this JVM would corrupt their non-ASCII text, otherwise null.

    Spark 4.1 decodes variant strings with the JVM's default charset. On Java 17 in a container without a locale,
    that is ASCII, so every non-ASCII character is decoded as the replacement character.
    """
    json_text = as_column(json_text)
    has_non_ascii = (octet_length(json_text) > length(json_text)) | json_text.contains(
        "\\u"
    )
    # Make the probe depend on the row so it is evaluated on the executor instead of being constant-folded.
    probe = concat(lit('"é'), substring(json_text, 1, 0), lit('"'))
    has_charset_bug = try_parse_json(probe).cast("string") != "é"
    return when(
        has_non_ascii & has_charset_bug,
        from_json(_mark_wide_numbers(json_text), "array<string>"),
    )


def restore_item_text(value: Column | str, element: Column, key: str) -> Column:
    """Expand a wide :func:`item_text` number, or re-read non-ASCII text from :func:`fallback_json_elements`."""
    value = as_column(value)
    needs_fallback = (octet_length(value) > length(value)) & element.isNotNull()
    return when(needs_fallback, get_json_object(element, f"$['{key}']")).otherwise(
        expand_wide_number(value)
    )


def item_codes(items: Column | str, json_text: Column | str) -> Column:
    """Extract the untrimmed product codes from a variant array that was parsed from ``json_text``."""
    codes = item_texts(items, "product_id")["product_id"]
    elements = coalesce(fallback_json_elements(json_text), array())
    return zip_with(
        codes,
        elements,
        lambda code, element: restore_item_text(code, element, "product_id"),
    )


def line_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """Multiply quantity by price. Overflow fails the job, even with ANSI mode off, so revenue is never lost."""
    amount = as_column(quantity) * as_column(unit_price)
    overflow_error = raise_error(
        concat(lit("line revenue overflows: "), amount.cast("string"))
    )
    return coalesce(
        amount.try_cast(LINE_REVENUE), when(amount.isNotNull(), overflow_error)
    )


def array_sum(values: Column, data_type: DecimalType) -> Column:
    """Return the exact sum of an array's non-null elements, or null if it has none."""
    return aggregate(
        values,
        lit(None).cast(data_type),
        lambda acc, x: coalesce(acc + x, acc, x).cast(data_type),
    )


def row_item_total(item_structs: Column | str) -> Column:
    """Sum a row's line amounts, given :func:`item_texts` with at least ``quantity`` and ``price``.

    The sum uses maximum precision, so an extreme amount is reported as a mismatch instead of failing a screening job.
    """
    return array_sum(_line_amounts(item_structs), _MAX_MONEY_TYPE)


def has_overflowing_line(item_structs: Column | str) -> Column:
    """Check whether :func:`line_revenue` would overflow for any of a row's items, even if another item offsets it."""
    overflows = exists(
        _line_amounts(item_structs),
        lambda x: x.isNotNull() & x.try_cast(LINE_REVENUE).isNull(),
    )
    return coalesce(overflows, lit(False))


def _line_amounts(item_structs: Column | str) -> Column:
    return transform(
        item_structs,
        lambda item: to_quantity(item["quantity"]) * to_money(item["price"]),
    )


def _wrap_with_checksum(text: Column | str) -> Column:
    return concat(
        lit("["),
        _mark_wide_numbers(text),
        lit(","),
        xxhash64(text).cast("string"),
        lit("]"),
    )


def _mark_wide_numbers(text: Column | str) -> Column:
    escaped_marker = r"\\f" * len(_NUMBER_MARKER)
    marked = regexp_replace(text, _NEXT_WIDE_NUMBER_PATTERN, f'$1"{escaped_marker}$2"')
    return when(as_column(text).rlike(_WIDE_NUMBER_PREFILTER), marked).otherwise(
        as_column(text)
    )
