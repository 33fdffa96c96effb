"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    # Joins on hot customer and account keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow AQE to coalesce the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Most jobs share their first stages, so a large codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is never evicted, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the call site of every Column operator makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for this library. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("twinledger").config(
        map=SESSION_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action per item concurrently, inheriting the caller's job group, scheduler pool and `delivery` context."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
