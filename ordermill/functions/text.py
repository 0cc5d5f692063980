"""Parsing of raw strings into typed values. Unparseable input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import DecimalType

from ordermill.schema import ID, MONEY, QUANTITY

# Spark's casts alone are too lenient: they accept non-ASCII digits as numbers and "2024" as a date.
DECIMAL_PATTERN = (
    r"\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\s*"
)
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Numbers that are zero or underflow to zero, but whose exponent would make a cast overflow or run for minutes.
ZERO_OR_UNDERFLOW_PATTERN = r"\s*[+-]?(?=\.?[0-9])(?:0*+\.?0*+[eE][+-]?[0-9]+|[0-9]*+\.?[0-9]*+[eE]-0*+[0-9]{5,})\s*"


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``. Return false for null."""
    return coalesce(as_column(text).rlike(rf"\A(?:{pattern})\z"), lit(False))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def to_decimal(text: Column | str, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null for invalid input or overflow."""
    number = when(matches(text, DECIMAL_PATTERN), as_column(text).try_cast(data_type))
    return coalesce(
        number, when(matches(text, ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(data_type))
    )


def to_id(text: Column | str) -> Column:
    """Parse an order or customer id as a number, so that ``007`` and ``7`` are equal."""
    return to_decimal(text, ID)


def to_quantity(text: Column | str) -> Column:
    """Parse a quantity, rounded to whole units."""
    return to_decimal(text, QUANTITY)


def to_money(text: Column | str) -> Column:
    """Parse a monetary amount, rounded to the cent."""
    return to_decimal(text, MONEY)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return when(matches(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def sha256_digest(*columns: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest of string columns, to shuffle in place of the full values.

    Each value is length-prefixed, so shifting a field boundary or swapping null and empty changes the digest.
    """
    length_prefixed = [
        part
        for text in columns
        for part in (coalesce(octet_length(text), lit(-1)), text)
    ]
    return unhex(sha2(concat_ws(":", *length_prefixed), 256))
