"""Recommended Spark session settings and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the feed's deduplication state (seen message IDs) on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid the slow variant-decoding workaround on executors; see ``functions.items.fallback_json_elements``.
    "spark.executorEnv.LC_CTYPE": "C.UTF-8",
    # Running the check suite generates more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These features add overhead to every plan and aren't needed in a single-user batch application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ordermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure the master and resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Returns the results in input order. Waits for all actions to finish before raising any exception.
    """
    # Copy the caller's job group and local properties per action; threads sharing a copy would overwrite each other's.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
