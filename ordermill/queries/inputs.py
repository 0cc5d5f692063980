"""Helpers for reading query inputs from a data directory and writing query outputs."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.models import Models
from ordermill.operators.staging import stg_order_items, stg_orders
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.csv_records import Deliveries, split_into_parts
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table, repartition_for_parsing

CURRENT_SNAPSHOT = "raw_orders"
PRIOR_SNAPSHOT = "raw_orders_prior"


def read_raw(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Read a raw snapshot, repartitioned for parsing its items."""
    return repartition_for_parsing(read_table(spark, data_dir, snapshot))


def read_headers(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Read a snapshot's staged orders without the item columns, so that they are pruned from the scan."""
    return stg_orders(read_table(spark, data_dir, snapshot)).drop(
        "order_items", "items_text"
    )


def read_orders(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Read a snapshot's staged orders."""
    return stg_orders(read_raw(spark, data_dir, snapshot))


def read_lines(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> DataFrame:
    """Read a snapshot's staged order lines, which include every column of ``fct_order_items``."""
    return stg_order_items(read_orders(spark, data_dir, snapshot))


def read_models(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> Models:
    """Return a snapshot's models, prepared for queries that need the order lines and both dimensions."""
    return Models(read_raw(spark, data_dir, snapshot)).prepared(
        "dim_product", "stg_customers"
    )


def read_unmaterialized_models(
    spark: SparkSession, data_dir: str, snapshot: str = CURRENT_SNAPSHOT
) -> Models:
    """Return a snapshot's models, for queries where reparsing the order lines is cheaper than materializing them."""
    return Models(
        read_raw(spark, data_dir, snapshot),
        stg_order_items=read_lines(spark, data_dir, snapshot),
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read the load requests and their files from the two landing tables."""
    files_df = read_table(spark, data_dir, "snapshot_files")
    return Deliveries(
        read_table(spark, data_dir, "snapshot_loads"), split_into_parts(files_df)
    )


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the table store at ``target``, or a new one in scratch space if no target is given."""
    return TableStore(spark, target or new_scratch_path(spark, "store"))


def open_warehouse(
    spark: SparkSession, target: str | None, raw_path: str | None = None
) -> Warehouse:
    """Open the warehouse at ``target``, or a scratch one with a unique namespace prefix to avoid collisions."""
    if target:
        return Warehouse(spark, target, raw_path=raw_path)
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        f"scratch_{uuid4().hex[:12]}_",
        raw_path,
    )


def stored(df: DataFrame, table_name: str, target: str | None) -> DataFrame:
    """Overwrite a table with ``df`` and read it back."""
    store = open_store(df.sparkSession, target)
    store.replace(**{table_name: df})
    return store.read(table_name)
