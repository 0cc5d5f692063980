"""Storage layout and catalog registration for a warehouse's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.models import MART_TABLES, Models
from ordermill.plans import views
from ordermill.schema import RAW_SCHEMA
from ordermill.sources.catalog import Catalog
from ordermill.sources.filesystem import SharedPath
from ordermill.sources.store import TableStore
from ordermill.sources.tables import repartition_for_parsing

RAW_TABLE = "raw_orders"


class Warehouse:
    """Three stores under ``root``: ``raw`` (the live snapshot), ``marts`` and ``audit`` (reports from past runs).

    ``prefix`` is prepended to the catalog namespace names. ``raw_path`` points to an externally managed Parquet
    snapshot to use as the source instead of the warehouse's own raw table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        raw_path: str | None = None,
    ):
        self.spark = spark
        self.raw = TableStore(spark, f"{root}/raw")
        self.marts = TableStore(spark, f"{root}/marts")
        self.audit = TableStore(spark, f"{root}/audit")
        self.catalog = Catalog(
            spark, str(SharedPath(spark, root) / "namespaces"), prefix
        )
        self._raw_path = raw_path and str(SharedPath(spark, raw_path))

    def raw_orders(self) -> DataFrame:
        """Read the live raw snapshot."""
        return repartition_for_parsing(
            self.spark.read.schema(RAW_SCHEMA).parquet(self._raw_location())
        )

    def models(self) -> Models:
        """Return models over the live snapshot and the published marts, which may come from an earlier snapshot."""
        release = self.marts.current()
        return Models(
            self.raw_orders(), **{table: release.read(table) for table in MART_TABLES}
        )

    def table(self, relation: str) -> DataFrame:
        """Read a table or view through the catalog, which must be up to date; see :meth:`register`."""
        return self.spark.table(self.catalog.name(relation))

    def register(self) -> None:
        """Sync the catalog with the published tables.

        The stores are the source of truth, so this also repairs the catalog after an interrupted run and populates
        it in a new session.
        """
        if not self._raw_path and self.raw.is_empty():
            return
        self.catalog.point_table(
            RAW_TABLE, StructType.fromDDL(RAW_SCHEMA), self._raw_location()
        )
        views.define_staging_views(self.catalog)
        release = self.marts.current()
        if all(table in release for table in MART_TABLES):
            for table in MART_TABLES:
                self.catalog.point_table(
                    table, release.read(table).schema, release.location(table)
                )
            views.define_weekly_view(self.catalog)

    def _raw_location(self) -> str:
        return self._raw_path or self.raw.current().location(RAW_TABLE)
