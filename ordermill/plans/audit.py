"""Per-delivery audits: rows that fail data quality checks, and control totals for reconciling the marts.

Neither job modifies the published marts.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.operators import profiling, verification
from ordermill.operators.check_suite import (
    VIOLATIONS_SCHEMA,
    check_summary,
    failed_checks,
    find_violations,
)
from ordermill.operators.models import Models
from ordermill.operators.validation import (
    extract_data_records,
    read_snapshot,
    validate_snapshot,
)
from ordermill.plans.build import write_marts
from ordermill.plans.findings import LoadAuditTables
from ordermill.plans.load import ValidatedLoad, apply_loads, records_of, validate_loads
from ordermill.plans.warehouse import Warehouse
from ordermill.schema import RAW_COLUMNS
from ordermill.session import run_in_parallel
from ordermill.sources.csv_folder import read_delivery
from ordermill.sources.csv_records import Deliveries
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import TableStore

CHECK_FAILURES = "check_failures"
CONTROL_COMPARISON = "control_comparison"
CONTROL_FILES = "control_files"

_FILE_COLUMNS = ("file_name", "size_bytes", "sha256", "verdict", "source_rows")


def audit_check_failures(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Publish each valid load as the raw table and write the rows that fail a check to ``check_failures``.

    Each load's models are built from its own records only. Afterwards, the staging views reflect the last load.
    """
    audit_tables = LoadAuditTables(warehouse.audit, CHECK_FAILURES)

    def audit_load(load: ValidatedLoad, _later: list[ValidatedLoad]) -> None:
        if not audit_tables.recall(load):
            with records_of(load, deliveries, warehouse) as records:
                models = Models(records)
                audit_tables.record(
                    load,
                    {
                        CHECK_FAILURES: find_violations(
                            models, failed_checks(check_summary(models))
                        )
                    },
                )

    apply_loads(deliveries, warehouse, then=audit_load)
    return audit_tables.read(CHECK_FAILURES, VIOLATIONS_SCHEMA)


def delivery_control_profile(
    deliveries: Deliveries, warehouse: Warehouse, week: date
) -> DataFrame:
    """Profile each valid load directly from its source files and reconcile its marts against that profile.

    The marts are built from the loaded records in an unpublished draft and then discarded. The profiles and
    ``control_comparison`` are saved to the audit store.
    """
    audit_tables = LoadAuditTables(
        warehouse.audit, CONTROL_COMPARISON, CONTROL_FILES, *profiling.CONTROL_PROFILES
    )

    def profile_source_files(load: ValidatedLoad) -> dict[str, DataFrame]:
        load_filter = col("load_id") == load.load_id
        verdicts = warehouse.audit.read("file_verdicts").filter(load_filter)
        return _build_profile_tables(
            extract_data_records(deliveries.parts.filter(load_filter)), verdicts, week
        )

    for load in validate_loads(deliveries, warehouse.audit):
        if not audit_tables.recall(load):
            with records_of(
                load, deliveries, warehouse
            ) as records, warehouse.marts.draft() as marts_draft:
                profile, models = run_in_parallel(
                    warehouse.spark,
                    partial(profile_source_files, load),
                    partial(write_marts, marts_draft, records),
                )
                comparison = verification.compare_with_controls(models, profile, week)
                audit_tables.record(load, {CONTROL_COMPARISON: comparison, **profile})
    return audit_tables.read(CONTROL_COMPARISON, verification.COMPARISON_SCHEMA)


def profile_delivery(
    source: str, store: TableStore, week: date
) -> dict[str, DataFrame]:
    """Publish the control profile of a CSV file or folder without loading it, and return its tables by name.

    Files that can't be parsed are excluded from the totals; ``control_files`` holds their validation results.
    """
    with scratch_scope(store.spark):
        parts = read_delivery(store.spark, source).parts
        profile = _build_profile_tables(
            read_snapshot(parts), validate_snapshot(parts), week
        )
        store.replace(**profile)
    return {name: store.read(name) for name in profile}


def _build_profile_tables(
    records: DataFrame, verdicts: DataFrame, week: date
) -> dict[str, DataFrame]:
    profiles = profiling.build_control_profiles(
        materialize(records.select(*RAW_COLUMNS)), week
    )
    return {CONTROL_FILES: verdicts.select(*_FILE_COLUMNS), **profiles}
