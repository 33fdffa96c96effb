"""Detect duplicate keys when records far outnumber documents.

Records are shuffled as arrays, with one row per block and shard, and `expected_records` determines the
number of shards. Each block sends one record per key to that key's shard. Its other records with that key are
already known to be duplicates and are spread across all shards to avoid skew from hot keys.

Rows are sorted within partitions first so that a retried task builds the same blocks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from twinledger.llm.arrays import to_list_array, mix64, run_offsets
from twinledger.llm.frames import Batches
from twinledger.sources.schemas import Schema, to_ddl

BLOCK_RECORDS = 400_000
SHARD_RECORDS = 200_000
MIN_SHARDS = 64

Emitter = Callable[[Batches], Batches]


def find_duplicate_key_records(
    df: DataFrame,
    sort_columns: Sequence[str],
    emit: Emitter,
    schema: Schema,
    expected_records: int,
) -> DataFrame:
    """Apply `emit` to `df` and return the emitted records whose bigint `key` occurs more than once."""

    def select_duplicates(packed: pa.Table) -> pa.Table:
        records, is_duplicate = _unpack_shard(packed, list(schema))
        return records.filter(is_duplicate)

    return _group_by_shard(
        df, sort_columns, emit, schema, expected_records
    ).applyInArrow(select_duplicates, to_ddl(schema))


def count_singleton_keys(
    df: DataFrame, id_column: str, emit: Emitter, expected_records: int
) -> DataFrame:
    """Count the globally unique keys per bigint `id_column` value as `lone_keys`, omitting IDs that have none."""

    def count_singletons(packed: pa.Table) -> pa.Table:
        records, is_duplicate = _unpack_shard(packed, ["key", id_column])
        return pa.table(
            pc.value_counts(records[id_column].filter(~is_duplicate)).flatten(),
            [id_column, "count"],
        )

    shards = _group_by_shard(
        df, [id_column], emit, {"key": "bigint", id_column: "bigint"}, expected_records
    )
    counts = shards.applyInArrow(count_singletons, f"{id_column} bigint, count bigint")
    return counts.groupBy(id_column).agg(F.sum("count").alias("lone_keys"))


def _group_by_shard(
    df: DataFrame,
    sort_columns: Sequence[str],
    emit: Emitter,
    schema: Schema,
    expected_records: int,
) -> GroupedData:
    num_shards = max(MIN_SHARDS, expected_records // SHARD_RECORDS)

    def assign_shards(batches: Batches) -> Batches:
        for block in _coalesce_batches(emit(batches)):
            keys = block["key"].to_numpy()
            first_idx, is_duplicate = _find_firsts_and_duplicates(keys)
            shard_ids = np.arange(len(keys)) % num_shards
            shard_ids[first_idx] = mix64(keys[first_idx]) % num_shards
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            block = block.append_column("repeats", pa.array(is_duplicate)).take(order)
            offsets = run_offsets(shard_ids[order])
            packed = {
                name: to_list_array(block[name], offsets)
                for name in (*schema, "repeats")
            }
            yield pa.record_batch({"shard": shard_ids[order[offsets[:-1]]], **packed})

    array_ddl = to_ddl(
        {name: f"array<{data_type}>" for name, data_type in schema.items()}
    )
    sharded = df.sortWithinPartitions(*sort_columns).mapInArrow(
        assign_shards, f"shard bigint, {array_ddl}, repeats array<boolean>"
    )
    return sharded.groupBy("shard")


def _unpack_shard(
    packed: pa.Table, columns: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return one shard's records and a mask of those whose key is duplicated anywhere in the input."""
    records = pa.table({name: pc.list_flatten(packed[name]) for name in columns})
    _, is_duplicate = _find_firsts_and_duplicates(records["key"].to_numpy())
    return records, is_duplicate | pc.list_flatten(packed["repeats"]).to_numpy()


def _coalesce_batches(batches: Batches) -> Batches:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= BLOCK_RECORDS:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)


def _find_firsts_and_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key and a mask of all positions whose key occurs more than once."""
    codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return run_offsets(np.maximum.accumulate(codes))[:-1], np.bincount(codes)[codes] > 1
