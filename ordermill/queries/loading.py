"""Queries that validate and load the CSV files in ``snapshot_files``, as requested in ``snapshot_loads``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.frames import create_local_dataframe
from ordermill.operators import validation
from ordermill.plans import audit, load, refresh
from ordermill.plans.warehouse import RAW_TABLE
from ordermill.queries.inputs import (
    CURRENT_SNAPSHOT,
    open_store,
    open_warehouse,
    read_deliveries,
)
from ordermill.queries.profiles import SPOT_CHECK_WEEK
from ordermill.schema import RAW_SCHEMA
from ordermill.sources.tables import read_table


def refresh_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load, rebuild and test the warehouse, and return the weekly view of the last load that passed all checks."""
    return refresh.refresh_warehouse(
        read_deliveries(spark, data_dir), open_warehouse(spark, target)
    )


def load_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the raw table with each valid delivery in order, and return its final contents."""
    warehouse = open_warehouse(spark, target)
    load.apply_loads(read_deliveries(spark, data_dir), warehouse)
    return (
        create_local_dataframe(spark, [], RAW_SCHEMA)
        if warehouse.raw.is_empty()
        else warehouse.raw.read(RAW_TABLE)
    )


def load_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process each load request, and report its outcome, its row counts and the active snapshot afterwards."""
    return load.load_report(
        read_deliveries(spark, data_dir), open_warehouse(spark, target)
    )


def audit_check_failures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist the rows that fail a check in each published load, and list them by key."""
    return audit.audit_check_failures(
        read_deliveries(spark, data_dir), open_warehouse(spark, target)
    ).drop("offender")


def delivery_control_profile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    week: date = SPOT_CHECK_WEEK,
) -> DataFrame:
    """Compare control totals computed directly from each valid delivery's files with those from its marts."""
    return audit.delivery_control_profile(
        read_deliveries(spark, data_dir), open_warehouse(spark, target), week
    )


def stage_candidate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Dry-run a raw snapshot load: write a candidate table, reconcile its three row counts, and discard it."""
    raw_df = read_table(spark, data_dir, CURRENT_SNAPSHOT)
    with open_store(spark, target).draft() as draft:
        counts = load.stage_candidate(draft, raw_df, raw_df.count())
    return create_local_dataframe(
        spark, [counts], ", ".join(f"{name} bigint" for name in counts._fields)
    )


def publish_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically publish the Parquet snapshot as the warehouse's raw table, and read it back via the catalog."""
    raw_df = read_table(spark, data_dir, CURRENT_SNAPSHOT)
    warehouse = open_warehouse(spark, target)
    load.publish_snapshot(warehouse.raw, raw_df, raw_df.count())
    warehouse.register()
    return warehouse.table(RAW_TABLE)


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file and report its first bad record and SHA-256 checksum, without modifying any table."""
    return validation.validate_snapshot(read_deliveries(spark, data_dir).parts).select(
        "file_id", "load_id", "verdict", "bad_record", "source_rows", "sha256"
    )


def validate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all structural errors in each delivery."""
    return validation.validate_structure(*read_deliveries(spark, data_dir))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all well-formed files as strings, each with its source file and position."""
    return validation.read_snapshot(read_deliveries(spark, data_dir).parts)


def validate_item_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered records whose items would cause their load to be rejected."""
    invalid_df = validation.validate_item_arrays(read_snapshot(spark, data_dir))
    return invalid_df.select("file_id", "record_number", "order_id", "reason")
