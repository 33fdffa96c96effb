"""Stage or cache intermediate results so they survive executor loss, and clean them up after use."""

import secrets
import threading
import weakref
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from twinledger.sources.files import StoragePath

_CACHE_ID_COLUMN = "cache_id"
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by `spark.checkpoint.dir`, else one in the warehouse, unless a cluster cannot share that."""
    if (
        location := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return StoragePath(spark, location)
    folder = StoragePath(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/twinledger"
    )
    if folder.is_local() and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that all executors reach; {folder.location} is local"
        )
    return folder


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a new scratch folder with the same lifetime as a staged result."""
    return str(output) if output else f"{get_scoped_scratch(spark).location}/{job_name}"


@contextmanager
def delivery() -> Iterator[None]:
    """Open a cleanup scope for running jobs and writing or collecting their results.

    Lazy results depend on the data their jobs staged or cached, all of which is released when the
    scope exits. Outside a scope, staged data is kept until the application exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


class Scratch:
    """Stages intermediate results as Parquet in the shared folder.

    Staging materializes a result once, truncates its lineage, and gives the planner size statistics
    for broadcast decisions. When used as a context manager, deletes the staged files on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = get_shared_folder(spark).new_folder("scratch")
        self._numbers = count()
        self.location = self._folder.location

    def stage(self, rows: DataFrame) -> DataFrame:
        path = f"{self.location}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def stage_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Stage a DataFrame and observe a count or sum metric during the same write."""
        observation = Observation()
        staged_df = self.stage(rows.observe(observation, metric.alias("measure")))
        return staged_df, observation.get["measure"] or 0

    def remove_at_exit(self) -> None:
        self._folder.remove_at_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()


def get_scoped_scratch(
    spark: SparkSession, scratch_cls: type[Scratch] = Scratch
) -> Scratch:
    """Create scratch space that is deleted when the current `delivery` scope exits, or else at application exit."""
    scratch = scratch_cls(spark)
    if (cleanup_stack := _CLEANUP_STACK.get()) is None:
        scratch.remove_at_exit()
        return scratch
    return cleanup_stack.enter_context(scratch)


def stage_dataframe(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame in scoped scratch space so lazy results can still read it after the caller returns."""
    return get_scoped_scratch(rows.sparkSession).stage(rows)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block."""
    cached_df = _cache_with_unique_plan(rows)
    try:
        yield cached_df.drop(_CACHE_ID_COLUMN)
    finally:
        cached_df.unpersist()


def derive_from_cache(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Cache `rows` and return the lazy result of applying `transform`.

    The cache is released when the `delivery` scope exits or, outside a scope, when the result is garbage collected.
    Downstream DataFrames remain valid afterwards because caching preserves lineage.
    """
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        return transform(cleanup_stack.enter_context(held(rows)))
    cached_df = _cache_with_unique_plan(rows)
    result_df = transform(cached_df.drop(_CACHE_ID_COLUMN))

    def release_cache() -> None:
        if cached_df.sparkSession.sparkContext._jsc is not None:
            cached_df.unpersist()

    # Garbage collection may interrupt a JVM call, so unpersist on a separate thread with its own Py4J connection.
    weakref.finalize(
        result_df, lambda: threading.Thread(target=release_cache).start()
    ).atexit = False
    return result_df


def _cache_with_unique_plan(rows: DataFrame) -> DataFrame:
    """Persist with a unique column so Spark cannot reuse a stale cache for an identical plan over newer files."""
    return rows.withColumn(_CACHE_ID_COLUMN, lit(secrets.randbits(63))).persist()
