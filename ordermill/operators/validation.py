"""Validation of delivered CSV files and their load requests before ingestion.

Only structure is validated here. Values are validated by the data quality checks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    last,
    least,
    sha2,
    substring,
    when,
)

from ordermill.frames import filter_without_pushdown
from ordermill.functions.rules import items_rejection_reason
from ordermill.operators.staging import parse_items
from ordermill.schema import RAW_COLUMNS
from ordermill.sources.csv_records import FILE_COLUMNS, parse_records
from ordermill.sources.scratch import materialize

RECORD_ERROR_TYPES = ("malformed", "invalid_json", "not_array")
LOAD_ORDER = ("requested_at", "load_id")


def inspect_files(file_parts: DataFrame) -> DataFrame:
    """Return validation statistics per file. JSON is parsed only if a ``first_<error_type>`` column is used."""
    is_data = col("record_number") > 0
    is_malformed = is_data & ~col("well_formed")
    has_column_names = concat_ws(",", *RAW_COLUMNS) == ",".join(RAW_COLUMNS)
    is_header = (col("record_number") == 0) & col("well_formed") & has_column_names
    record_error = when(is_malformed, "malformed").when(
        is_data, items_rejection_reason("order_items", "items_text")
    )
    records = parse_records(
        file_parts.withColumn("is_utf8", col("text").isNotNull())
    ).withColumn("is_header", is_header)
    records = parse_items(records).withColumn("fault", record_error)
    return records.groupBy(*FILE_COLUMNS).agg(
        bool_and("is_utf8").alias("is_utf8"),
        (count_if("is_header") > 0).alias("has_header"),
        count_if(is_data).alias("data_records"),
        count_if(is_malformed).alias("malformed_records"),
        *[
            F.min(when(col("fault") == error_type, col("record_number"))).alias(
                f"first_{error_type}"
            )
            for error_type in RECORD_ERROR_TYPES
        ],
    )


def validate_snapshot(file_parts: DataFrame) -> DataFrame:
    """Return one ``verdict`` per file, with its first invalid record number or, if it is ``ok``, its row count.

    In order of precedence, the failing verdicts are ``encoding``, ``header``, ``no_rows`` and the error type of
    the first invalid record: ``malformed``, ``invalid_json`` or ``not_array``.
    """
    first_invalid_record = least(
        *[f"first_{error_type}" for error_type in RECORD_ERROR_TYPES]
    )
    verdict = (
        when(~col("is_utf8"), "encoding")
        .when(~col("has_header"), "header")
        .when(col("data_records") == 0, "no_rows")
    )
    for error_type in RECORD_ERROR_TYPES:
        verdict = verdict.when(
            col(f"first_{error_type}") == first_invalid_record, error_type
        )
    file_results = inspect_files(file_parts).withColumn(
        "verdict", verdict.otherwise("ok")
    )
    return file_results.select(
        *FILE_COLUMNS,
        "verdict",
        when(col("verdict").isin(*RECORD_ERROR_TYPES), first_invalid_record).alias(
            "bad_record"
        ),
        when(col("verdict") == "ok", col("data_records")).alias("source_rows"),
    )


def extract_data_records(file_parts: DataFrame) -> DataFrame:
    """Return the records after the header, with their file and position. The files must be well-formed."""
    data_records = parse_records(file_parts).filter(col("record_number") > 0)
    return data_records.select("file_id", "load_id", "record_number", *RAW_COLUMNS)


def read_snapshot(file_parts: DataFrame) -> DataFrame:
    """Return the unmodified data records of every file with a valid encoding, header and structure.

    A file that fails any of these checks is skipped entirely. Fields are never null.
    """
    is_readable = col("is_utf8") & col("has_header") & (col("malformed_records") == 0)
    unreadable_files = materialize(
        inspect_files(file_parts).filter(~is_readable).select("file_id")
    )
    return extract_data_records(
        file_parts.join(unreadable_files, "file_id", "left_anti")
    )


def validate_item_arrays(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose items the loader rejects, with the ``reason`` and their ``items_text``."""
    with_reason = (
        parse_items(raw)
        .withColumn("reason", items_rejection_reason("order_items", "items_text"))
        .drop("order_items")
    )
    return filter_without_pushdown(with_reason, col("reason").isNotNull())


def validate_structure(loads: DataFrame, file_parts: DataFrame) -> DataFrame:
    """Count failures per load and structural rule, so that a sender can fix them all at once."""
    has_valid_header = col("is_utf8") & col("has_header")
    failure_counts = {
        "encoding": count_if(~col("is_utf8")),
        "header": count_if(col("is_utf8") & ~col("has_header")),
        "no_rows": count_if(has_valid_header & (col("data_records") == 0)),
        "malformed": F.sum(when(has_valid_header, col("malformed_records"))),
    }
    load_stats = (
        inspect_files(file_parts)
        .groupBy("load_id")
        .agg(*[expr.alias(rule) for rule, expr in failure_counts.items()])
    )
    return (
        loads.select("load_id")
        .join(load_stats, "load_id", "left")
        .withColumn("no_files", col("encoding").isNull().cast("bigint"))
        .fillna(0, subset=list(failure_counts))
        .unpivot("load_id", ["no_files", *failure_counts], "rule", "failures")
    )


def resolve_load_statuses(loads: DataFrame, file_results: DataFrame) -> DataFrame:
    """Determine the status of each load request from the validation results of its files.

    A load is ``rejected`` if it has no files or any invalid file, else ``validated`` or ``published`` as requested.
    ``live_load_id`` is the load that readers see afterwards, and ``is_repeat`` marks a published load with the
    same content as the previously published one.
    """
    load_stats = file_results.groupBy("load_id").agg(
        count("*").alias("files"),
        count_if(col("verdict") != "ok").alias("bad_files"),
        F.sum("source_rows").alias("source_rows"),
        delivery_fingerprint("sha256").alias("fingerprint"),
    )
    is_valid = (col("files") > 0) & (col("bad_files") == 0)
    is_published = is_valid & ~col("validate_only")
    # Unpartitioned windows are safe here: there is one row per load request, regardless of data volume.
    cumulative_window = Window.orderBy(*LOAD_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = Window.orderBy(*LOAD_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def last_published(name: str) -> Column:
        return last(when(is_published, col(name)), ignorenulls=True)

    requests = loads.join(load_stats, "load_id", "left").fillna(
        0, subset=["files", "bad_files"]
    )
    return requests.withColumns(
        {
            "status": when(is_published, "published")
            .when(is_valid, "validated")
            .otherwise("rejected"),
            "source_rows": when(is_valid, col("source_rows")),
            "live_load_id": last_published("load_id").over(cumulative_window),
            "is_repeat": is_published
            & last_published("fingerprint")
            .over(preceding_window)
            .eqNullSafe(col("fingerprint")),
        }
    )


def delivery_fingerprint(sha256: Column | str) -> Column:
    """Aggregate SHA-256 digests into an order-independent fingerprint by hashing the sums of their 32-bit words."""
    words = [
        conv(substring(sha256, start, 8), 16, 10).cast("bigint")
        for start in range(1, 64, 8)
    ]
    return sha2(concat_ws(":", *[F.sum(word) for word in words]), 256)
