"""Load CSV deliveries into the raw table: validate, stage a candidate table, reconcile row counts, publish.

Publishing is the final step and is atomic, so any earlier failure leaves the previous snapshot live.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, when

from ordermill.frames import create_local_dataframe
from ordermill.operators.validation import (
    LOAD_ORDER,
    extract_data_records,
    delivery_fingerprint,
    resolve_load_statuses,
    validate_snapshot,
)
from ordermill.plans.warehouse import RAW_TABLE, Warehouse
from ordermill.schema import RAW_COLUMNS
from ordermill.sources.csv_folder import read_delivery
from ordermill.sources.csv_records import Deliveries
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Draft, TableStore

REPORT_COLUMNS = (
    "load_id",
    "source_kind",
    "status",
    "files",
    "bad_files",
    "source_rows",
    "rows_loaded",
    "live_load_id",
    "is_repeat",
)


class CountMismatchError(RuntimeError):
    """Raised when row counts fail to reconcile between two steps."""


class DeliveryChangedError(RuntimeError):
    """Raised when a source file changes between validation and loading."""


class CandidateCounts(NamedTuple):
    """Row counts for a candidate table from validation, from the write and from reading it back."""

    expected_rows: int
    rows_written: int
    rows_read_back: int


class LoadOutcome(NamedTuple):
    """A load's single-row report, plus the validation result and SHA-256 of each of its files."""

    report: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class ValidatedLoad:
    """A load submitted for publishing whose files have all passed validation."""

    load_id: int
    source_rows: int
    fingerprint: str

    @property
    def key(self) -> str:
        """Unique key for this version of the load, which changes whenever its files do."""
        return f"{self.load_id}:{self.fingerprint}"


def stage_candidate(
    draft: Draft, records: DataFrame, expected_rows: int
) -> CandidateCounts:
    """Write the raw table to a draft. Raise unless the written and read-back counts both equal ``expected_rows``."""
    observation = Observation()
    draft.write(RAW_TABLE, records.observe(observation, count("*").alias("rows")))
    counts = CandidateCounts(
        expected_rows, observation.get["rows"], draft.read(RAW_TABLE).count()
    )
    if len(set(counts)) > 1:
        raise CountMismatchError(f"The candidate was discarded: {counts}")
    return counts


def stage_load(
    draft: Draft, load: ValidatedLoad, deliveries: Deliveries
) -> CandidateCounts:
    """Stage a load's records with :func:`stage_candidate`. Also raise if its files have changed since validation."""
    observation = Observation()
    fingerprint = delivery_fingerprint(when(col("first_record") == 0, col("sha256")))
    parts = deliveries.parts.filter(col("load_id") == load.load_id).observe(
        observation, fingerprint.alias("fingerprint")
    )
    counts = stage_candidate(
        draft, extract_data_records(parts).select(*RAW_COLUMNS), load.source_rows
    )
    if observation.get["fingerprint"] != load.fingerprint:
        raise DeliveryChangedError(
            f"The files of load {load.load_id} changed after they were validated"
        )
    return counts


def publish_snapshot(
    store: TableStore, records: DataFrame, expected_rows: int
) -> CandidateCounts:
    """Overwrite the store's raw table with records from any source, after reconciling their row count."""
    with store.draft() as draft:
        counts = stage_candidate(draft, records, expected_rows)
        draft.publish(load=None)
    return counts


def validate_loads(
    deliveries: Deliveries, audit_store: TableStore
) -> list[ValidatedLoad]:
    """Validate all files and load requests, and return the loads to publish, oldest first.

    Results are saved to the audit tables ``file_verdicts`` (including each file's SHA-256) and ``loads``.
    """
    with audit_store.draft() as draft:
        draft.write("file_verdicts", validate_snapshot(deliveries.parts))
        draft.write(
            "loads",
            resolve_load_statuses(deliveries.loads, draft.read("file_verdicts")),
        )
        draft.publish()
    publishable = (
        draft.read("loads").filter(col("status") == "published").orderBy(*LOAD_ORDER)
    )
    return [
        ValidatedLoad(*row)
        for row in publishable.select("load_id", "source_rows", "fingerprint").collect()
    ]


def apply_loads(
    deliveries: Deliveries,
    warehouse: Warehouse,
    then: Callable[[ValidatedLoad, list[ValidatedLoad]], None] | None = None,
) -> dict[ValidatedLoad, int]:
    """Publish each valid load, oldest first, and return the read-back row count per load.

    After each load, the ``then`` callback receives that load and the remaining ones. A rerun resumes where the
    previous run stopped and never overwrites a newer snapshot with an older one. If staging fails, the previous
    load stays live.
    """
    valid_loads = validate_loads(deliveries, warehouse.audit)
    metadata = warehouse.raw.current().marks
    row_counts = dict(metadata.get("recounts", {}))
    live_index = next(
        (
            index
            for index, load in enumerate(valid_loads)
            if load.key == metadata.get("load")
        ),
        -1,
    )
    try:
        for index, load in enumerate(valid_loads):
            if index > live_index or load.key not in row_counts:
                with warehouse.raw.draft() as draft:
                    row_counts[load.key] = stage_load(
                        draft, load, deliveries
                    ).rows_read_back
                    if index > live_index:
                        draft.publish(load=load.key, recounts=row_counts)
            if then:
                then(load, valid_loads[index + 1 :])
    finally:
        warehouse.register()
    return {load: row_counts[load.key] for load in valid_loads}


@contextmanager
def records_of(
    load: ValidatedLoad, deliveries: Deliveries, warehouse: Warehouse
) -> Iterator[DataFrame]:
    """Yield a load's records: the raw table if the load is live, otherwise a staged copy valid only in this context."""
    with scratch_scope(warehouse.spark), warehouse.raw.draft() as draft:
        if draft.marks.get("load") != load.key:
            stage_load(draft, load, deliveries)
        yield draft.read(RAW_TABLE)


def load_report(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Run :func:`apply_loads` and return one report row per load request, including its read-back row count."""
    rows_loaded = [
        (load.load_id, row_count)
        for load, row_count in apply_loads(deliveries, warehouse).items()
    ]
    load_counts = create_local_dataframe(
        warehouse.spark, rows_loaded, "load_id bigint, rows_loaded bigint"
    )
    return (
        warehouse.audit.read("loads")
        .join(load_counts, "load_id", "left")
        .select(*REPORT_COLUMNS)
    )


def load_snapshot(
    source: str, warehouse: Warehouse, validate_only: bool = False, load_id: int = 0
) -> LoadOutcome:
    """Load a CSV file or folder as the new raw table. The whole delivery is rejected if any file is invalid.

    ``validate_only`` performs a dry run: the same validation is applied, but nothing is written to the warehouse.
    """
    delivery = read_delivery(warehouse.spark, source, load_id, validate_only)
    previous_key = warehouse.raw.current().marks.get("load")
    if validate_only:
        verdicts = materialize(validate_snapshot(delivery.parts))
        report = resolve_load_statuses(delivery.loads, verdicts).withColumn(
            "rows_loaded", lit(None).cast("bigint")
        )
    else:
        report = load_report(delivery, warehouse)
        verdicts = warehouse.audit.read("file_verdicts")
    if previous_key:
        report = _with_previous_live_load(
            report, previous_key, warehouse.raw.current().marks["load"]
        )
    return LoadOutcome(report.select(*REPORT_COLUMNS), verdicts)


def _with_previous_live_load(
    report: DataFrame, previous_key: str, current_key: str
) -> DataFrame:
    """Fill in ``live_load_id`` and ``is_repeat`` on a single-request report using the previously live load."""
    load_id, fingerprint = previous_key.split(":")
    return report.withColumns(
        {
            "live_load_id": coalesce("live_load_id", lit(int(load_id))),
            "is_repeat": (col("status") == "published")
            & lit(current_key.endswith(fingerprint)),
        }
    )
