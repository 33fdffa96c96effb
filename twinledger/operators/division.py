"""High-cardinality aggregations with a bounded partition size.

Spark partially aggregates rows before a shuffle. When most groups have only one or two rows, each task just buffers
and then spills its entire input. This module first repartitions the rows into enough tasks, then aggregates them.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from twinledger.operators.joins import MAX_HOT_KEYS

ROWS_PER_TASK = 500_000
# Keys with more rows than this are treated as hot keys and aggregated map-side. Does not affect results.
HEAVY_ROWS = 20_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for the given row count, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


class KeyPartitioner:
    """Skew-aware partitioner for `key`, sized from `rows` with each row weighted by `times`. Scans the key once."""

    def __init__(self, rows: DataFrame, key: str, times: int = 1):
        row_count, top_keys = rows.selectExpr(
            "count(*)", f"approx_top_k(xxhash64({key}), {MAX_HOT_KEYS})"
        ).first()
        self._key = key
        self._tasks = task_count(rows.sparkSession, row_count * times)
        self._heavy = [
            key_hash
            for key_hash, frequency in top_keys
            if frequency * times > HEAVY_ROWS
        ]

    def aggregate(
        self, rows: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `agg_func`, whose grouping columns must include the key. The result stays partitioned by the key."""
        if not self._heavy:
            return agg_func(self._divided(rows))
        is_hot_key = xxhash64(self._key).isin(self._heavy)
        return agg_func(self._divided(rows.filter(~is_hot_key))).union(
            self._divided(agg_func(rows.filter(is_hot_key)))
        )

    def _divided(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._tasks, self._key)
