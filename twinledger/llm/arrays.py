"""NumPy and Arrow helpers that run inside Spark tasks: rebatching, word tokenization and 64-bit hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def odd_constants(count: int) -> np.ndarray:
    """Generate a deterministic sequence of pseudorandom odd integers for use as seeds and multipliers."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(3)


_DOUBLING_MULTIPLIERS = odd_constants(32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with its row indices, both in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_offsets(shards[order])):
        yield int(shards[order[start]]), order[start:end]


def hash_lookup(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each uint64 hash in `table`, or -1 if it is absent.

    Each slot stores the lowest-index entry that hashes to it. Colliding entries are rehashed with a new multiplier.
    """
    result = np.full(len(values), -1)
    multiplier = np.array([GOLDEN_RATIO_64])
    query_indices = np.arange(len(values))
    entry_indices = np.arange(len(table), dtype=np.int32)
    keys = table
    while len(query_indices) and len(entry_indices):
        bits = (4 * len(entry_indices)).bit_length()
        slots = np.full(2**bits, len(table), np.int32)
        entry_slots = (keys * multiplier >> 64 - bits).view(np.int64)
        np.minimum.at(slots, entry_slots, entry_indices)
        candidates = slots.take((values * multiplier >> 64 - bits).view(np.int64))
        is_occupied = candidates < len(table)
        is_match = table.take(candidates, mode="clip") == values
        result[query_indices] = np.where(is_occupied & is_match, candidates, -1)
        unresolved = np.flatnonzero(is_occupied & ~is_match)
        collided = np.flatnonzero(table.take(slots.take(entry_slots)) != keys)
        query_indices = query_indices[unresolved]
        values = values[unresolved]
        entry_indices = entry_indices[collided]
        keys = keys[collided]
        multiplier = mix64(multiplier) | np.uint64(1)
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value, which Spark copies in bulk instead of element by element."""
    buffers = [
        None,
        pa.py_buffer(np.int32(offsets * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about `target_bytes` in the given columns. Rows are never split."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        # Add a fixed per-row overhead, since even empty rows use memory downstream.
        cumulative_bytes = pending_bytes + np.cumsum(row_bytes + 64)
        start = 0
        for end in (
            np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=0)) + 1
        ):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, start = [], end
        if start < len(batch):
            pending.append(batch[start:])
        pending_bytes = cumulative_bytes[-1] % target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of `batch_size` rows. The last batch may be smaller."""
    pending, rows_needed = [], batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*pending, batch[:rows_needed]])
            batch = batch[rows_needed:]
            pending = []
            rows_needed = batch_size
        pending.append(batch)
        rows_needed -= len(batch)
    if rows_needed < batch_size:
        yield pa.concat_batches(pending)


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, each word's start and end in it, and each text's offsets into the word arrays.

    Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
    """
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    word_boundaries = np.flatnonzero(
        np.diff((data != 32) & (data - 9 > 4), prepend=False)
    )
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2]
    return data, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word after ASCII lowercasing. Return the hashes and each text's offsets into them."""
    data, starts, ends, offsets = find_word_spans(pc.ascii_lower(texts))
    chunks = sliding_uint64(data)
    lengths = ends - starts

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, offsets


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to `width` by repeatedly combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padded past the end."""
    hashes = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    for step, multiplier in zip(
        doubling_steps(width), _DOUBLING_MULTIPLIERS, strict=False
    ):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def window_counts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the full sliding windows of size `width` between each pair of consecutive offsets."""
    return np.maximum(np.diff(offsets) - width + 1, 0)
