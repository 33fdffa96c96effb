"""DataFrame helpers shared by the corpus operators."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from twinledger.sources.scratch import Scratch, get_scoped_scratch

# Composite document key used inside operators, since ids may be null or duplicated. See `to_keyed_text`.
KEY_COLUMNS = ("doc", "tag")
NULL_ID = 2**63 - 1

_STEP_SETTINGS = {
    # Delete a step's shuffle files once its result is written, so disk usage does not accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

Batches = Iterator[pa.RecordBatch]


class StagingContext(Scratch):
    """Scratch space that stages DataFrames with Spark settings that limit disk and memory usage."""

    # The settings are session-wide, so only the last concurrent step to finish restores the original values.
    _lock = threading.Lock()
    _settings_before: ClassVar[dict[SparkSession, list[dict]]] = defaultdict(list)

    def stage(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        with self._lock:
            self._settings_before[spark].append(_swap_settings(spark, _STEP_SETTINGS))
        try:
            return super().stage(df)
        finally:
            with self._lock:
                _swap_settings(spark, self._settings_before[spark].pop())


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings


def stage_result(df: DataFrame) -> DataFrame:
    """Stage an operator's final step, which must remain readable by the operator's lazily evaluated result."""
    return get_scoped_scratch(df.sparkSession, StagingContext).stage(df)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def to_keyed_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a non-null document key, `doc_id`, sanitized `text` and any `extra_columns`, dropping other columns.

    The key consists of the id (with nulls sorting last) and a hash of the text. Rows share a key only if both match.
    """
    doc_id = col("doc_id").cast("bigint")
    doc = coalesce(doc_id, lit(NULL_ID))
    tag = xxhash64(col("text").cast("string"))
    return docs.select(
        doc.alias("doc"),
        tag.alias("tag"),
        doc_id.alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the input in a `row` struct to avoid collisions with operator columns."""
    return to_keyed_text(docs, struct("*").alias("row")).select(*KEY_COLUMNS, "row")


def drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join the documents against `rejected_df` on the document key, preserving all their columns."""
    rejected_keys = stage_result(rejected_df.select(*KEY_COLUMNS).distinct())
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(rejected_keys), list(KEY_COLUMNS), "left_anti")
        .select("row.*")
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most `max_rows`. Larger inputs use a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`. Tied rows are either all included or all excluded."""
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*").alias("rows"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) <= limit
    ]
    return (
        counts_df.filter(col("count") >= int(top_counts[-1]))
        if len(top_counts)
        else counts_df.limit(0)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
