"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, lets each reader prune columns and
tells the planner its true size, which is what a broadcast should be decided on.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from ordermill.sources.filesystem import ManagedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Broadcast threshold. At about 100 bytes per row, this gives a hash table of roughly 64 MB.
BROADCAST_ROWS = 500_000

_active_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[str, ManagedFolder] = {}
_folders_lock = Lock()
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured, except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the active :func:`scratch_scope` exits, or else on application exit."""
    return (
        f"{_active_scope.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit, so that long-running jobs don't accumulate them."""
    folder = ManagedFolder(_get_application_folder(spark), f"scope-{uuid4().hex}")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.delete()


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back in its own session, or in ``reader`` if given."""
    spark = reader or frame.sparkSession
    folder = ManagedFolder(
        _active_scope.get() or _get_application_folder(spark), f"table-{uuid4().hex}"
    )
    frame.write.mode("append").parquet(str(folder))
    materialized_df = spark.read.schema(frame.schema).parquet(str(folder))
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_observing(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` observed during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def materialize_for_join(
    frame: DataFrame, row_weight: Column | None = None
) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it is small enough. Otherwise it is shuffled.

    For variable-size rows, ``row_weight`` gives each row's size as an equivalent number of narrow rows.
    """
    materialized_df, metrics = materialize_observing(
        frame, rows=count("*") if row_weight is None else F.sum(row_weight)
    )
    return broadcast_if_small(materialized_df, metrics["rows"] or 0)


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows``, the DataFrame's size in narrow rows, is at most ``BROADCAST_ROWS``."""
    return broadcast(frame) if rows <= BROADCAST_ROWS else frame


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch tables backing results of :func:`materialize`. The DataFrames must not be read again."""
    for frame in materialized_dfs:
        _table_folders.pop(frame).delete()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    with _folders_lock:
        scratch_root = get_scratch_root(spark)
        if scratch_root not in _application_folders:
            folder = ManagedFolder(
                SharedPath(spark, scratch_root), f"ordermill-{uuid4().hex}"
            )
            folder.delete_on_exit()
            _application_folders[scratch_root] = folder
        return _application_folders[scratch_root]
