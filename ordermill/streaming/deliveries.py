"""Validate and stage CSV files as they arrive, so that a load is ready as soon as its last file is processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.frames import create_local_dataframe
from ordermill.operators.validation import extract_data_records, validate_snapshot
from ordermill.session import run_in_parallel
from ordermill.sources.csv_records import split_into_parts
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Draft, TableStore
from ordermill.streaming.runner import start_stream_to_store

CANDIDATE_RECORDS = "candidate_records"
BAD_FILES = "bad_files"
LOAD_COUNTS = "load_tallies"

_PROGRESS_SCHEMA = "load_id bigint, files bigint, bad_files bigint, total_bytes bigint, staged_rows bigint"


def stream_snapshot_files(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Stage the records of valid files under their load, and quarantine invalid files with their validation result.

    This job does not publish to the raw table.
    """
    return start_stream_to_store(files, store, _stage_files, interval)


def read_load_progress(store: TableStore) -> DataFrame:
    """Return each load's running totals and its actual number of staged records."""
    release = store.current()
    if LOAD_COUNTS not in release:
        return create_local_dataframe(store.spark, [], _PROGRESS_SCHEMA)
    staged_counts_df = (
        release.read(CANDIDATE_RECORDS)
        .groupBy("load_id")
        .agg(count("*").alias("staged_rows"))
    )
    return (
        release.read(LOAD_COUNTS)
        .join(staged_counts_df, "load_id", "left")
        .fillna(0, subset=["staged_rows"])
    )


def _stage_files(draft: Draft, files: DataFrame) -> None:
    validation_df = materialize(validate_snapshot(split_into_parts(files)))
    is_invalid = col("verdict") != "ok"
    valid_files_df = files.join(
        validation_df.filter(is_invalid), "file_id", "left_anti"
    )
    counts_df = validation_df.select(
        "load_id",
        lit(1).alias("files"),
        is_invalid.cast("int").alias("bad_files"),
        col("size_bytes").alias("total_bytes"),
    )
    if LOAD_COUNTS in draft:
        counts_df = counts_df.unionByName(draft.read(LOAD_COUNTS))
    load_totals_df = counts_df.groupBy("load_id").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
    )
    run_in_parallel(
        files.sparkSession,
        lambda: draft.append(
            CANDIDATE_RECORDS, extract_data_records(split_into_parts(valid_files_df))
        ),
        lambda: draft.append(BAD_FILES, validation_df.filter(is_invalid)),
        lambda: draft.write(LOAD_COUNTS, load_totals_df),
    )
