"""Pack document chunks into training sequences using best-fit decreasing bin packing.

As in Ding et al., "Fewer truncations improve language modeling", 2024, a segment tree over the remaining
capacities finds the best-fitting open sequence in logarithmic time. Chunks of equal length are interchangeable,
so they are placed in bulk. The plan therefore needs only a histogram of chunk lengths, and is identical
to running best-fit decreasing one chunk at a time over the whole corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from twinledger.llm.frames import stage_result


class Placement(NamedTuple):
    """An assignment of `pieces` equal-length chunks, starting at `first_rank`, to consecutive sequences, `each` per sequence."""

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, keeping all input columns.

    Offsets are contiguous from 0. Duplicate rows are placed separately. The placement of equal-length chunks
    depends on the input partitioning, but the lengths in each sequence do not. Chunks whose length is null,
    below 1 or above the capacity get nulls in both columns. Existing `sequence_id` and `offset` columns
    are overwritten. Empty input gives an empty result.
    """
    spark = chunks.sparkSession
    wrapped_rows = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("bigint")
    )
    # Materialize these nondeterministic ids so that they stay stable if a downstream task is retried.
    rows = stage_result(
        wrapped_rows.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    has_valid_length = col("length").between(1, capacity)
    partition_counts = rows.filter(has_valid_length).groupBy("length", "part").count()
    histogram = dict(partition_counts.groupBy("length").sum("count").collect())

    # Number equal-length chunks within each input partition to avoid skewing a common length onto one task.
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = partition_counts.select(
        "length", "part", (cumulative_count - col("count")).alias("before")
    )
    numbered = rows.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "part").orderBy("serial")),
    )
    ranked = numbered.join(rank_offsets, ["length", "part"], "left").withColumn(
        "rank", expr("before + number - 1")
    )

    # The plan's size depends only on the capacity, since each length splits just a few sequence ranges.
    placements = np.array(
        list(best_fit_decreasing(histogram, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = spark.createDataFrame(pa.table(list(placements.T), Placement._fields))
    join_condition = expr(
        "length = planned_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    return ranked.join(
        broadcast(plan.withColumnRenamed("length", "planned_length")),
        join_condition,
        "left",
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place chunks, longest first, into the open sequence with the smallest remaining capacity that fits them.

    A sequence that receives a chunk remains the best fit for that length until another no longer fits.
    It therefore receives as many as fit, as do other sequences with the same remaining capacity.
    """
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_unplaced := count - num_placed:
            free_space = open_sequences.tightest(length) or capacity
            per_sequence = min(free_space // length, num_unplaced)
            if free_space == capacity:
                sequence_ids = range(
                    num_sequences,
                    num_sequences := num_sequences + num_unplaced // per_sequence,
                )
            else:
                sequence_ids = open_sequences.take(
                    free_space, num_unplaced // per_sequence
                )
            yield Placement(
                length,
                num_placed,
                len(sequence_ids) * per_sequence,
                per_sequence,
                sequence_ids.start,
                capacity - free_space,
            )
            num_placed += len(sequence_ids) * per_sequence
            open_sequences.add(free_space - per_sequence * length, sequence_ids)


class OpenSequences:
    """Ranges of sequence ids keyed by remaining capacity, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None if no open sequence fits it."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, sequence_ids: range) -> None:
        self._runs[free_space].append(sequence_ids)
        self._update(free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to `max_count` consecutive sequence ids with the given remaining capacity."""
        sequence_ids = self._runs[free_space].pop()
        if sequence_ids[max_count:]:
            self._runs[free_space].append(sequence_ids[max_count:])
        self._update(free_space)
        return sequence_ids[:max_count]

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
