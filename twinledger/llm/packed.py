"""Compressed binary encoding of small-integer columns, for shuffles with one record per token."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from twinledger.llm.frames import Batches

Rows = Iterator[dict]

_HEADER_DTYPE = np.dtype("<u4")
_ROWS_PER_BATCH = 64


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize integer columns of any length as byte planes, so that small and frequent values compress well."""
    compressor = zstandard.ZstdCompressor(level=1)
    header = [len(columns)]
    planes = []
    for column in columns:
        values = column.astype("<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        column_planes = [
            compressor.compress(values.view(np.uint8)[byte_index::8].tobytes())
            for byte_index in range(byte_width)
        ]
        header += [len(values), *map(len, column_planes), *[0] * (8 - byte_width)]
        planes += column_planes
    return b"".join([np.array(header, _HEADER_DTYPE).tobytes(), *planes])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_columns` into 64-bit integer columns."""
    num_columns = int(np.frombuffer(packed, _HEADER_DTYPE, 1)[0])
    header = np.frombuffer(packed, _HEADER_DTYPE, 1 + 9 * num_columns)
    decompressor = zstandard.ZstdDecompressor()
    offset = header.nbytes
    columns = []
    for length, *plane_sizes in header[1:].reshape(num_columns, 9).tolist():
        values = np.zeros(length, "<i8")
        for byte_index, size in enumerate(filter(None, plane_sizes)):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                decompressor.decompress(packed[offset : offset + size]), np.uint8
            )
            offset += size
        columns.append(values)
    return columns


def single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def stream_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    process_group: Callable[[Rows], Batches],
    schema: str,
) -> DataFrame:
    """Call `process_group` with an iterator over each group's sorted rows, so that no group has to fit in memory."""

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for _, group in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter(*group_keys),
        ):
            yield from process_group(group)

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(process_partition, schema)
    )
