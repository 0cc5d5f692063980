"""Copy-on-write Parquet tables with atomic multi-table commits.

Overwriting a Parquet table deletes its data first, so a failed job would leave readers with nothing. Instead, a job
writes to its own staging folder, the *draft*, and then publishes a small JSON manifest, the *release*, that
lists each table's data paths. Readers use the highest-numbered release::

    <root>/releases/0000000002.json
    <root>/data/<draft>/<table>/part-....parquet

A table that is updated by key is range-partitioned on that key, with one folder per range, and an update rewrites
only the affected partitions.

A job that fails before publishing has no visible effect. Published files are never deleted, so in-flight
reads are safe. A store supports one writer at a time; a concurrent writer is rejected when it publishes.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ordermill.frames import join_null_safe
from ordermill.session import run_in_parallel
from ordermill.sources import key_ranges
from ordermill.sources.filesystem import ManagedFolder, SharedPath, escape_glob


class ConcurrentPublishError(RuntimeError):
    """Another job published to the store after this draft was created."""


class Release:
    """A point-in-time view of a store's tables, with the progress markers (``marks``) recorded by jobs."""

    def __init__(
        self,
        store: "TableStore",
        number: int,
        tables: dict[str, dict],
        marks: dict[str, Any],
    ):
        self.number = number
        self.marks = dict(marks)
        self._store = store
        self._tables = dict(tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        return self._read_paths(table, self._entry(table)["paths"])

    def matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the single-column ``keys_df``, using a null-safe semi join.

        If the table is partitioned by that key, only the matching partitions are read. ``keys_df`` should be
        materialized or cheap to recompute.
        """
        (key,), entry = keys_df.columns, self._entry(table)
        paths = entry["paths"]
        if entry.get("key") == key:
            matching_ranges = key_ranges.collect_range_ids(keys_df, key, entry["cuts"])
            paths = [
                path
                for range_id, path in zip(entry["ranges"], paths)
                if range_id in matching_ranges
            ]
        return join_null_safe(
            self._read_paths(table, paths), keys_df, [key], "left_semi"
        )

    def location(self, table: str) -> str:
        """Return the table's data path: a folder, or a glob if merges have spread it over several folders."""
        paths = self._entry(table)["paths"]
        pattern = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
        return f"{self._store.data}/{pattern}"

    def folders(self) -> set[str]:
        """Return the names of the data folders referenced by this release."""
        return {
            path.partition("/")[0]
            for entry in self._tables.values()
            for path in entry["paths"]
        }

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(
                f"No table {table} has been published in {self._store.root}"
            )
        return self._tables[table]

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        reader = self._store.spark.read.schema(
            StructType.fromJson(self._entry(table)["schema"])
        )
        return reader.parquet(
            *[escape_glob(f"{self._store.data}/{path}") for path in paths]
        )


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published.

    Each table can be modified once per draft. Different tables may be modified from different threads.
    """

    def __init__(self, base: Release):
        super().__init__(base._store, base.number + 1, base._tables, base.marks)
        self.base = base
        self._name = f"{self.number:010d}-{uuid4().hex}"
        self._folder = ManagedFolder(self._store.data, self._name)
        self._may_be_live = False

    def write(self, table: str, rows: DataFrame, key: str | None = None) -> None:
        """Create or overwrite the table, range-partitioned by the numeric or date column ``key`` if given."""
        if key:
            self._write_ranges(table, rows, key, cuts=[], kept={})
        else:
            self._write(table, rows, kept_paths=[])

    def write_wider(
        self, table: str, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Overwrite the table, exposing only ``columns`` in its schema. All columns are stored and returned."""
        self.write(table, rows)
        stored_df = self.read(table)
        self._tables[table]["schema"] = rows.select(*columns).schema.jsonValue()
        return stored_df

    def write_split(
        self,
        rows: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing rows by ``target_table``. ``columns`` lists columns per table."""
        rows.withColumn("table", target_table).write.partitionBy("table").parquet(
            str(self._folder), mode="append"
        )
        for table, column_names in columns.items():
            projected_df = rows.select(*column_names)
            if (self._folder / f"table={table}").exists():
                self._tables[table] = {
                    "schema": projected_df.schema.jsonValue(),
                    "paths": [f"{self._name}/table={table}"],
                }
            else:
                self.write(table, projected_df.limit(0))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it doesn't exist."""
        self._write(table, rows, self._entry(table)["paths"] if table in self else [])

    def replace_keys(self, table: str, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete rows whose key is in the single-column ``keys_df``, then insert ``rows``, which must have no other keys.

        Only the affected partitions are read and rewritten. A table not yet partitioned by that key gets a one-time
        full rewrite. Key matching is null-safe. ``keys_df`` is read twice, so it should be materialized or cheap.
        """
        (key,) = keys_df.columns
        if table not in self:
            self.write(table, rows, key)
            return
        entry, cuts, kept = self._entry(table), [], {}
        if entry.get("key") == key:
            cuts = entry["cuts"]
            affected_ranges = key_ranges.collect_range_ids(keys_df, key, cuts)
            kept = {
                range_id: path
                for range_id, path in zip(entry["ranges"], entry["paths"])
                if range_id not in affected_ranges
            }
        existing_df = self._read_paths(
            table, sorted(set(entry["paths"]) - set(kept.values()))
        )
        unchanged_df = join_null_safe(existing_df, keys_df, [key], "left_anti")
        self._write_ranges(
            table,
            unchanged_df.unionByName(rows.to(existing_df.schema)),
            key,
            cuts,
            kept,
        )

    def publish(self, **marks: Any) -> None:
        """Atomically commit all changes together with the given progress markers."""
        self.marks.update(marks)
        manifest = self._folder / "release.json"
        manifest.write_text(json.dumps({"tables": self._tables, "marks": self.marks}))
        # A rename that raises may still have succeeded, in which case the data files must not be deleted.
        self._may_be_live = True
        if not manifest.rename_to_new(self._store.release_file(self.number)):
            self._may_be_live = False
            raise ConcurrentPublishError(
                f"Release {self.number} of {self._store.root} already exists"
            )

    def discard_unless_published(self) -> None:
        if not self._may_be_live:
            self._folder.delete()

    def _write(self, table: str, rows: DataFrame, kept_paths: list[str]) -> None:
        rows.write.parquet(f"{self._folder}/{table}")
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "paths": [*kept_paths, f"{self._name}/{table}"],
        }

    def _write_ranges(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        cuts: list[float],
        kept: dict[int, str],
    ) -> None:
        """Write ``rows`` to the partitions not in ``kept``. If any are oversized, split them and rewrite."""
        observation = Observation()
        initial_folder = ManagedFolder(self._folder, table)
        paths = self._write_by_range(
            rows.observe(observation, count("*").alias("rows")), table, key, cuts
        )
        if paths.keys() & kept.keys():
            raise ValueError(
                f"Some rows for {table} have a {key} that isn't among those to replace"
            )
        self._set_ranges(table, rows, key, cuts, kept | paths)
        if paths and observation.get["rows"] >= 2 * key_ranges.ROWS_PER_RANGE:
            written_df = self._read_paths(table, list(paths.values()))
            if new_cuts := key_ranges.compute_split_points(written_df, key, cuts):
                merged_cuts = sorted({*cuts, *new_cuts})
                renumbered_paths = {
                    bisect_right(merged_cuts, cuts[n - 1]) if n > 0 else n: path
                    for n, path in kept.items()
                }
                paths = self._write_by_range(
                    written_df, f"{table}-cut", key, merged_cuts
                )
                self._set_ranges(
                    table, rows, key, merged_cuts, renumbered_paths | paths
                )
                initial_folder.delete()

    def _write_by_range(
        self, rows: DataFrame, folder_name: str, key: str, cuts: list[float]
    ) -> dict[int, str]:
        partition_column = key_ranges.RANGE_COLUMN
        folder = self._folder / folder_name
        bucketed_df = key_ranges.with_key_range(rows, key, cuts)
        bucketed_df = (
            bucketed_df.hint("rebalance", partition_column) if cuts else bucketed_df
        )
        bucketed_df.write.partitionBy(partition_column).parquet(
            str(folder), mode="append"
        )
        partition_names = [
            name
            for name in folder.child_names()
            if name.startswith(f"{partition_column}=")
        ]
        return {
            int(name.partition("=")[2]): f"{self._name}/{folder_name}/{name}"
            for name in partition_names
        }

    def _set_ranges(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        cuts: list[float],
        paths: dict[int, str],
    ) -> None:
        layout = {"key": key, "cuts": cuts, "ranges": sorted(paths)}
        # An empty table has no partitions, so point it at its empty folder.
        table_paths = [paths[range_id] for range_id in layout["ranges"]] or [
            f"{self._name}/{table}"
        ]
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "paths": table_paths,
            **layout,
        }


class TableStore:
    """A folder of tables that are published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.data = self.root / "data"
        self._releases = self.root / "releases"

    def release_file(self, number: int) -> SharedPath:
        return self._releases / f"{number:010d}.json"

    def current(self) -> Release:
        """Return the latest published release. Release 0 is the empty store."""
        stems = [name.removesuffix(".json") for name in self._releases.child_names()]
        number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if number == 0:
            return Release(self, 0, {}, {})
        return Release(
            self, number, **json.loads(self.release_file(number).read_text())
        )

    def is_empty(self) -> bool:
        return self.current().number == 0

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the named tables and publish them in one release."""
        with self.draft() as draft:
            run_in_parallel(
                self.spark,
                *[partial(draft.write, table, rows) for table, rows in tables.items()],
            )
            draft.publish()

    def compact(self, table: str) -> None:
        """Compact a table fragmented by many small merges or appends, without changing its rows."""
        with self.draft() as draft:
            draft.write(
                table,
                draft.read(table).hint("rebalance"),
                draft._entry(table).get("key"),
            )
            draft.publish()

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current release doesn't reference, for a retention job to delete later.

        They come from earlier releases or killed jobs. Drafts that may still be in progress are excluded.
        """
        release = self.current()
        finished_folders = {
            name
            for name in self.data.child_names()
            if int(name.partition("-")[0]) <= release.number
        }
        return [
            f"{self.data}/{name}"
            for name in sorted(finished_folders - release.folders())
        ]

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a draft of the next release. Its files are discarded unless the block publishes it."""
        draft = Draft(self.current())
        try:
            yield draft
        finally:
            draft.discard_unless_published()
