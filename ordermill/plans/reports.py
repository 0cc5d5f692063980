"""Source profiling reports to run before a build, and mart acceptance reports to run after it."""

from datetime import date

from pyspark.sql import DataFrame

from ordermill.operators import profiling, verification
from ordermill.plans.warehouse import Warehouse
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import TableStore


def publish_source_profiles(
    raw: DataFrame, store: TableStore, **extra_reports: DataFrame
) -> dict[str, DataFrame]:
    """Publish a raw snapshot's profiles along with ``extra_reports``, and return them by name. Requires no marts."""
    with scratch_scope(store.spark):
        return _publish_reports(
            store, **profiling.build_source_profiles(raw), **extra_reports
        )


def publish_acceptance_reports(
    warehouse: Warehouse, week: date
) -> dict[str, DataFrame]:
    """Publish the acceptance reports on the stored marts to the audit store, and return them by name."""
    with scratch_scope(warehouse.spark):
        models = warehouse.models()
        weekly, expected_winning_weeks, leaderboard = run_in_parallel(
            warehouse.spark,
            lambda: models.agg_weekly_product,
            lambda: materialize(profiling.profile_winning_weeks(models.raw_orders)),
            lambda: verification.verify_week_leaderboard(
                models.fct_order_items, models.dim_product, week
            ),
        )
        return _publish_reports(
            warehouse.audit,
            verify_marts=verification.verify_marts(models),
            verify_winning_weeks=verification.compare_winning_weeks(
                weekly, expected_winning_weeks
            ),
            verify_week_leaderboard=leaderboard,
        )


def _publish_reports(store: TableStore, **reports: DataFrame) -> dict[str, DataFrame]:
    store.replace(**reports)
    release = store.current()
    return {name: release.read(name) for name in reports}
