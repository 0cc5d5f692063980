"""Split a snapshot into accepted and quarantined rows, as an alternative to rejecting the whole snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ordermill.operators.screening import QUALITY_FLAGS, flag_invalid_orders
from ordermill.plans.load import CountMismatchError
from ordermill.schema import RAW_COLUMNS
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.store import TableStore

ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS = "quarantined_orders"


def quarantine_orders(raw: DataFrame, store: TableStore) -> DataFrame:
    """Atomically publish the accepted and quarantined rows after reconciling their counts with the input.

    Both tables preserve the raw string values. Returns the quarantined rows, with one flag per failure reason.
    """
    with scratch_scope(store.spark), store.draft() as draft:
        draft.write_split(
            flag_invalid_orders(raw).select("source.*", *QUALITY_FLAGS, "quarantined"),
            when(col("quarantined"), QUARANTINED_ORDERS).otherwise(ACCEPTED_ORDERS),
            {
                ACCEPTED_ORDERS: RAW_COLUMNS,
                QUARANTINED_ORDERS: (*RAW_COLUMNS, *QUALITY_FLAGS),
            },
        )
        total_count, accepted_count, quarantined_count = run_in_parallel(
            store.spark,
            raw.count,
            draft.read(ACCEPTED_ORDERS).count,
            draft.read(QUARANTINED_ORDERS).count,
        )
        if accepted_count + quarantined_count != total_count:
            raise CountMismatchError(
                f"{accepted_count} accepted and {quarantined_count} quarantined rows, but {total_count} were read"
            )
        draft.publish()
    return draft.read(QUARANTINED_ORDERS)
