"""Full rebuild of the star schema, which picks up corrected and deleted orders without special handling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ordermill.frames import with_literal_columns, union_all
from ordermill.functions.periods import week_start
from ordermill.operators.marts import (
    LINE_FACT_COLUMNS,
    dim_customer,
    dim_product,
    fct_order_items,
)
from ordermill.operators.models import MART_TABLES, MODELS, Models
from ordermill.operators.staging import stg_customers, stg_order_items
from ordermill.plans.warehouse import Warehouse
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.store import Draft


def write_marts(draft: Draft, raw: DataFrame) -> Models:
    """Write the four mart tables to a draft and return the models backed by those tables.

    Order lines are written once, clustered by date so that queries filtered by week can skip data. The files also
    store product names, which are not part of the fact schema, so they can be reused as the staged lines.
    """
    models = Models(raw)

    def write_lines_and_products() -> DataFrame:
        lines_with_week = stg_order_items(models.stg_orders).withColumn(
            "week", week_start("order_date")
        )
        clustered = (
            lines_with_week.hint("rebalance", "week")
            .drop("week")
            .sortWithinPartitions("order_date")
        )
        lines = draft.write_wider("fct_order_items", clustered, LINE_FACT_COLUMNS)
        draft.write("dim_product", dim_product(lines))
        return lines

    lines, *_ = run_in_parallel(
        raw.sparkSession,
        write_lines_and_products,
        lambda: draft.write(
            "dim_customer", dim_customer(stg_customers(models.stg_orders))
        ),
        lambda: draft.write("fct_orders", models.fct_orders),
    )
    mart_tables = {table: draft.read(table) for table in MART_TABLES} | {
        "fct_order_items": fct_order_items(lines)
    }
    return models.replacing(
        stg_order_items=lines, stg_customers=mart_tables["dim_customer"], **mart_tables
    )


def publish_marts(warehouse: Warehouse) -> None:
    """Rebuild all four mart tables from the live snapshot and publish them atomically, without running checks."""
    with scratch_scope(warehouse.spark), warehouse.marts.draft() as draft:
        write_marts(draft, warehouse.raw_orders())
        draft.publish(checked_load=None, load_id=None)


def materialize_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild and document all eight models. Return each model's kind (table or view) and catalog row count."""
    publish_marts(warehouse)
    warehouse.register()
    return union_all(
        with_literal_columns(
            warehouse.table(model).agg(count("*").alias("row_count")),
            model=model,
            kind="table" if model in MART_TABLES else "view",
        )
        for model in MODELS
    )
