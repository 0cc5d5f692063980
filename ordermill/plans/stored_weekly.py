"""Materialized weekly report, refreshed incrementally by week.

The stored table is the weekly ledger with top sellers flagged. Product names are resolved at read time, so a
rename applies to every week without rewriting any of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from ordermill.frames import join_null_safe
from ordermill.functions.periods import week_start
from ordermill.functions.text import parse_iso_date
from ordermill.operators.changes import changed_weeks
from ordermill.operators.staging import stg_order_items, stg_orders
from ordermill.operators.weekly import (
    flag_top_sellers,
    build_report_from_ledger,
    build_weekly_ledger,
)
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Draft, Release, TableStore

WEEKLY_LEDGER = "weekly_ledger"
REFRESHED_WEEKS = "refreshed_weeks"


def read_weekly_report(release: Release) -> DataFrame:
    """Read the stored weekly report, with each product's current name."""
    return build_report_from_ledger(release.read(WEEKLY_LEDGER))


def write_weekly_ledger(
    draft: Draft, ledger: DataFrame, replacing: DataFrame | None = None
) -> None:
    """Write a ledger of complete weeks, overwriting the weeks in ``replacing``, or the whole table if it is None.

    The table is clustered by week so that later refreshes can leave most of it untouched.
    """
    flagged_ledger = flag_top_sellers(materialize(ledger))
    if replacing is None:
        draft.write(WEEKLY_LEDGER, flagged_ledger, "week_start")
    else:
        draft.replace_keys(WEEKLY_LEDGER, replacing, flagged_ledger)


def filter_by_weeks(df: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return rows whose ``week_start`` is in ``weeks``. Distinct weeks are always few enough to broadcast."""
    return join_null_safe(df, broadcast(weeks), ["week_start"], "left_semi")


def initialize_weekly_report(store: TableStore, raw: DataFrame) -> None:
    """Bootstrap the weekly report from a snapshot. Does nothing if the store is not empty."""
    if store.is_empty():
        with scratch_scope(store.spark), store.draft() as draft:
            write_weekly_ledger(draft, _build_ledger_from_raw(raw))
            draft.publish()


def refresh_weekly_incremental(
    store: TableStore, prior: DataFrame, current: DataFrame
) -> DataFrame:
    """Update the report from the ``prior`` snapshot to the ``current`` one, and return it with a ``refreshed`` flag.

    Only weeks whose raw rows changed are parsed, aggregated and overwritten. Weeks with no sales left are deleted.
    """
    with scratch_scope(store.spark), store.draft() as draft:
        draft.write(REFRESHED_WEEKS, changed_weeks(prior, current))
        weeks = draft.read(REFRESHED_WEEKS)
        affected_orders = filter_by_weeks(
            current.withColumn("week_start", week_start(parse_iso_date("order_date"))),
            weeks,
        )
        write_weekly_ledger(
            draft, _build_ledger_from_raw(affected_orders), replacing=weeks
        )
        draft.publish()
    flagged_report = join_null_safe(
        read_weekly_report(draft),
        weeks.withColumn("refreshed", lit(True)),
        ["week_start"],
        "left",
    )
    return flagged_report.fillna(False, subset=["refreshed"])


def _build_ledger_from_raw(raw: DataFrame) -> DataFrame:
    return build_weekly_ledger(stg_order_items(stg_orders(raw)))
