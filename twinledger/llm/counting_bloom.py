"""A sharded counting Bloom filter that proves most hashes in a table unique without comparing them.

Each hash increments a few counters in one shard. Tasks sketch their own rows, and the sketches are summed per shard.
A duplicate hash raises all its counters to two, so a hash with any lower counter is unique. Counters saturate at two,
which also bounds what a task sends under skew, such as when a third of the rows share one hash.

The filter grows with the table. Only one bit per counter is collected to the driver, and above a size limit the shard
bitmaps are ORed together first. This raises the false positive rate but never causes false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from twinledger.llm import arrays
from twinledger.llm.frames import Batches
from twinledger.llm.packed import (
    Rows,
    single_row_batch,
    pack_columns,
    stream_groups,
    unpack_columns,
)

MIN_SHARDS = 16
SHARD_COUNTERS = 2**22
SKETCH_ROWS = 2**20


@dataclass(frozen=True)
class BloomConfig:
    """Filter sizing. The defaults give a false positive rate of about 1 in 1,400, or 1 in 10 at a billion rows."""

    counters_per_row: float = 32
    probes: int = 3
    max_sieve_bytes: int = 64 << 20


@dataclass(frozen=True)
class _FilterLayout:
    """A layout of `shards` shards with `width` counters each, mapped onto `slots` bitmaps in the final filter."""

    shards: int
    width: int
    slots: int
    probes: int

    def counters(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's shard and its counter indices within that shard, one row per hash."""
        mixed = arrays.mix64(
            hashes.view(np.uint64)[:, None] + arrays.odd_constants(self.probes + 1)
        )
        return (mixed[:, :1] % self.shards).view(np.int64), (
            mixed[:, 1:] % self.width
        ).view(np.int64)

    def sketch(self, batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_rows(batches, SKETCH_ROWS):
            shard, counter = self.counters(batch[0].to_numpy())
            indices, counts = np.unique(
                shard * self.width + counter, return_counts=True
            )
            for shard_id, in_shard in arrays.group_by_shard(indices // self.width):
                deltas = np.diff(indices[in_shard] % self.width, prepend=0)
                yield single_row_batch(
                    shard=shard_id,
                    sketch=pack_columns(deltas, np.minimum(counts[in_shard], 2)),
                )

    def merge(self, sketches: Rows) -> Batches:
        counters = np.zeros(self.width, np.uint8)
        for row in sketches:
            deltas, counts = unpack_columns(row["sketch"])
            indices = np.cumsum(deltas)
            slot = row["shard"] % self.slots
            counters[indices] = np.minimum(counters[indices] + counts, 2)
        yield single_row_batch(
            slot=slot, bits=np.packbits(counters == 2, bitorder="little").tobytes()
        )


@dataclass(frozen=True)
class RepeatFilter:
    """A bitmap of the merged counters that reached two, capped at `max_sieve_bytes` so it can be shipped to tasks."""

    shape: _FilterLayout
    bits: np.ndarray

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Flag possible duplicates. Returns False only for hashes that occur at most once."""
        shard, counter = self.shape.counters(hashes)
        return (
            self.bits[shard % self.shape.slots, counter >> 3] >> (counter & 7) & 1
        ).all(axis=1)


def build_repeat_filter(
    df: DataFrame, column: str, config: BloomConfig = BloomConfig()
) -> RepeatFilter:
    """Build the filter from a column of non-null 64-bit hashes. `df` is read twice, so it should be staged."""
    num_counters = math.ceil(df.count() * config.counters_per_row) + 1
    num_shards = max(
        MIN_SHARDS,
        math.ceil(num_counters / min(SHARD_COUNTERS, 8 * config.max_sieve_bytes)),
    )
    shard_bytes = math.ceil(num_counters / num_shards / 8)
    layout = _FilterLayout(
        num_shards,
        8 * shard_bytes,
        min(num_shards, config.max_sieve_bytes // shard_bytes),
        config.probes,
    )

    sketches = df.select(column).mapInArrow(
        layout.sketch, "shard bigint, sketch binary"
    )
    bitmaps = stream_groups(
        sketches, ["shard"], [], layout.merge, "slot bigint, bits binary"
    )
    if layout.slots < num_shards:
        bitmaps = stream_groups(
            bitmaps, ["slot"], [], _merge_bitmaps, "slot bigint, bits binary"
        )
    bits = np.zeros((layout.slots, shard_bytes), np.uint8)
    for slot, bitmap in bitmaps.collect():
        bits[slot] = np.frombuffer(bitmap, np.uint8)
    return RepeatFilter(layout, bits)


def _merge_bitmaps(bitmaps: Rows) -> Batches:
    def bitwise_or(acc: dict, row: dict) -> dict:
        return acc | {
            "bits": (
                np.frombuffer(acc["bits"], np.uint8)
                | np.frombuffer(row["bits"], np.uint8)
            ).tobytes()
        }

    yield single_row_batch(**reduce(bitwise_or, bitmaps))
