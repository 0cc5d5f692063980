"""Strict CSV parsing for delivered files, using Spark's regular expressions.

Spark's built-in CSV source tolerates errors that must fail a delivery (blank lines, unclosed quotes, a header in
the wrong case, invalid UTF-8), and it can't assign record numbers.

The input is a DataFrame of *file parts*: blocks of complete records, with the columns of ``FILE_COLUMNS`` plus
``first_record`` (the header is record 0) and ``text`` (null if the bytes aren't valid UTF-8). A typical file is
a single part.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    substr,
    try_validate_utf8,
    when,
)

from ordermill.schema import RAW_COLUMNS

FILE_COLUMNS = ("file_id", "load_id", "file_name", "size_bytes", "sha256")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Files larger than MAX_SINGLE_PART_BYTES are split into parts of RECORDS_PER_PART records.
MAX_SINGLE_PART_BYTES = 4 << 20
RECORDS_PER_PART = 2000

# The CSV dialect. A quote inside an unquoted field is literal, and LF, CRLF or a lone CR terminates a record. All
# quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
UNQUOTED_FIELD = r'(?!")[^,\r\n]*+'
FIELD = rf'(?>"{QUOTED_TEXT}"|{UNQUOTED_FIELD})'
FIELDS = rf"{FIELD}(?:,{FIELD})*+"
LINE_END = r"(?:\r\n?+|\n)"
TERMINATED_RECORD = rf"{FIELDS}{LINE_END}"
RECORD_END = rf"(?:{LINE_END}|\z)"


class Deliveries(NamedTuple):
    """Load requests and the parts of their delivered files."""

    loads: DataFrame
    parts: DataFrame


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark. Any other occurrence is treated as data."""
    return substr(text, when(text.startswith(BYTE_ORDER_MARK), 2).otherwise(1))


def split_records(text: Column | str) -> Column:
    """Split text into an array of records, without line terminators.

    Record boundaries are unreliable after malformed quoting, so the remaining text is returned as one empty record.
    """
    return regexp_extract_all(
        text, lit(rf"\G(?!\z)(?:({FIELDS}){RECORD_END}|(?s:.++))"), 1
    )


def to_single_parts(files: DataFrame) -> DataFrame:
    """Convert each row of ``file_id``, ``load_id``, ``file_name`` and binary ``content`` to a single file part."""
    content = col("content")
    decoded_df = files.withColumns(
        {
            "size_bytes": octet_length(content).cast("bigint"),
            "sha256": sha2(content, 256),
            "text": decode_utf8(content),
        }
    )
    text = strip_byte_order_mark(col("text"))
    return decoded_df.select(
        *FILE_COLUMNS, lit(0).cast("bigint").alias("first_record"), text.alias("text")
    )


def split_into_parts(
    files: DataFrame,
    one_part_bytes: int = MAX_SINGLE_PART_BYTES,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Like :func:`to_single_parts`, but split large files in the same scan. Use for unknown or skewed file sizes.

    The task that reads a large file only locates the part boundaries. The parts are then rebalanced across tasks,
    so that one large file can't delay the whole delivery.
    """
    record_blocks = regexp_extract_all(
        "text",
        lit(rf"\G(?:(?:{TERMINATED_RECORD}){{{records_per_part}}}+|(?s:.++))"),
        0,
    )
    part_texts = when(col("size_bytes") > one_part_bytes, record_blocks).otherwise(
        array("text")
    )
    parts_df = to_single_parts(files).select(
        *FILE_COLUMNS, posexplode_outer(part_texts).alias("part", "text")
    )
    first_record = col("part").cast("bigint") * records_per_part
    return parts_df.hint("rebalance").select(
        *FILE_COLUMNS, first_record.alias("first_record"), "text"
    )


def parse_records(parts_df: DataFrame) -> DataFrame:
    """Return one row per record, including headers, with ``record_number``, ``well_formed`` and the eight fields.

    A part with no records produces one row with a null ``record_number``, so that every file appears in the output.
    """
    records_df = parts_df.select(
        "*", posexplode_outer(split_records("text")).alias("position", "record")
    )
    fields_df = records_df.withColumn(
        "fields",
        regexp_extract_all(concat(lit(","), "record"), lit(rf"\G,({FIELD})"), 1),
    )
    return fields_df.select(
        *FILE_COLUMNS,
        (col("first_record") + col("position")).alias("record_number"),
        (array_size("fields") == len(RAW_COLUMNS)).alias("well_formed"),
        *[
            _unquote_field(get("fields", index)).alias(name)
            for index, name in enumerate(RAW_COLUMNS)
        ],
        *[
            name
            for name in parts_df.columns
            if name not in (*FILE_COLUMNS, "first_record", "text")
        ],
    )


def _unquote_field(field: Column) -> Column:
    inner_text = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
