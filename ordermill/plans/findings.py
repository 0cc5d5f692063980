"""Audit tables that hold per-load results, such as check results, and retain them across later loads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.frames import with_literal_columns, create_local_dataframe
from ordermill.plans.load import ValidatedLoad
from ordermill.session import run_in_parallel
from ordermill.sources.store import TableStore


class LoadAuditTables:
    """A group of tables keyed by ``load_id``, with the fingerprint of each recorded load tracked in store metadata."""

    def __init__(self, store: TableStore, *tables: str):
        self._store = store
        self._tables = tables
        self._mark = f"loads_in_{tables[0]}"

    def record(self, load: ValidatedLoad, tables: Mapping[str, DataFrame]) -> None:
        """Atomically publish a load's rows to all tables, replacing any existing rows for that load."""
        load_id = lit(load.load_id).cast("bigint")
        load_key = create_local_dataframe(
            self._store.spark, [(load.load_id,)], "load_id bigint"
        )
        with self._store.draft() as draft:
            writes = [
                partial(
                    draft.replace_keys,
                    table,
                    load_key,
                    with_literal_columns(tables[table], load_id=load_id),
                )
                for table in self._tables
            ]
            run_in_parallel(self._store.spark, *writes)
            draft.publish(
                **{
                    self._mark: draft.marks.get(self._mark, {})
                    | {str(load.load_id): load.fingerprint}
                }
            )

    def recall(self, load: ValidatedLoad) -> bool:
        """Return whether results exist for a load, first copying them from a byte-identical delivery if needed."""
        fingerprints = self._store.current().marks.get(self._mark, {})
        if fingerprints.get(str(load.load_id)) == load.fingerprint:
            return True
        duplicate_id = next(
            (
                int(load_id)
                for load_id, fingerprint in fingerprints.items()
                if fingerprint == load.fingerprint
            ),
            None,
        )
        if duplicate_id is not None:
            self.record(
                load,
                {table: self.of_load(table, duplicate_id) for table in self._tables},
            )
        return duplicate_id is not None

    def of_load(self, table: str, load_id: int) -> DataFrame:
        """Return a table's rows for one load, without the ``load_id`` column."""
        return self._store.read(table).filter(col("load_id") == load_id).drop("load_id")

    def read(self, table: str, schema: str) -> DataFrame:
        """Return a table's rows for all loads, or an empty DataFrame of ``load_id`` plus ``schema`` if it is missing."""
        release = self._store.current()
        if table in release:
            return release.read(table)
        return create_local_dataframe(
            self._store.spark, [], f"load_id bigint, {schema}"
        )
