"""End-to-end pipeline: load deliveries, rebuild the star schema, and publish it only if all checks pass."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ordermill.frames import create_local_dataframe
from ordermill.operators.check_suite import check_summary, failed_checks
from ordermill.operators.models import WEEKLY_VIEW
from ordermill.operators.validation import LOAD_ORDER
from ordermill.operators.weekly import WEEKLY_SCHEMA
from ordermill.plans.build import write_marts
from ordermill.plans.findings import LoadAuditTables
from ordermill.plans.load import ValidatedLoad, apply_loads, records_of
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.csv_records import Deliveries

CHECK_RESULTS = "check_results"


def refresh_warehouse(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Refresh a warehouse from its deliveries and return the weekly view with its ``load_id``.

    Each valid load is published as the raw table in order, then its marts are built and checked. The marts are
    published only if every check passes. All 65 results are saved to the audit table ``check_results``. A
    byte-identical redelivery reuses the existing results and marts, and a rerun skips completed builds.
    """
    apply_loads(
        deliveries, warehouse, then=partial(_write_audit_publish, deliveries, warehouse)
    )
    return read_published_weekly_view(warehouse)


def read_published_weekly_view(warehouse: Warehouse) -> DataFrame:
    """Return the weekly view with its source ``load_id`` as the first column. Empty until marts are published."""
    release = warehouse.marts.current()
    weekly = (
        warehouse.table(WEEKLY_VIEW)
        if release.number
        else create_local_dataframe(warehouse.spark, [], WEEKLY_SCHEMA)
    )
    return weekly.select(
        lit(release.marks.get("load_id")).cast("bigint").alias("load_id"), "*"
    )


def is_latest_load_published(warehouse: Warehouse) -> bool:
    """Return whether the marts reflect the latest load submitted for publishing, rather than an older passing one."""
    publish_requests = warehouse.audit.read("loads").filter(~col("validate_only"))
    latest_load = (
        publish_requests.orderBy(*map(desc, LOAD_ORDER))
        .select("load_id", "source_rows", "fingerprint")
        .first()
    )
    return latest_load is None or ValidatedLoad(
        *latest_load
    ).key == warehouse.marts.current().marks.get("checked_load")


def _write_audit_publish(
    deliveries: Deliveries,
    warehouse: Warehouse,
    load: ValidatedLoad,
    later: list[ValidatedLoad],
) -> None:
    """Write a load's marts to a draft, check the written files, and publish them if they pass and aren't stale."""
    check_results = LoadAuditTables(warehouse.audit, CHECK_RESULTS)
    with warehouse.marts.draft() as marts_draft:
        published_key = marts_draft.marks.get("checked_load") or ""
        is_newer_than_published = published_key not in [
            candidate.key for candidate in (load, *later)
        ]

        def should_publish() -> bool:
            return is_newer_than_published and not failed_checks(
                check_results.of_load(CHECK_RESULTS, load.load_id)
            )

        if not check_results.recall(load) or (
            should_publish() and not published_key.endswith(load.fingerprint)
        ):
            with records_of(load, deliveries, warehouse) as records:
                check_results.record(
                    load,
                    {
                        CHECK_RESULTS: check_summary(
                            write_marts(marts_draft, records)
                        ).coalesce(1)
                    },
                )
        if should_publish():
            marts_draft.publish(checked_load=load.key, load_id=load.load_id)
