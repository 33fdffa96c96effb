"""Route integer records to shards with a multi-hop shuffle that keeps packets large at any shard count.

If each sender wrote to every shard, packets would shrink as the data grows, so fan-out is capped at `MAX_FAN`.
Each hop replaces one digit of the sender's shard ID with the corresponding digit of the record's target.
Intermediate shards forward the records, so every shard handles about the same number of records in each hop.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinledger.llm.arrays import run_offsets
from twinledger.llm.frames import Batches
from twinledger.llm.packed import Rows, pack_columns, stream_groups, unpack_columns

MAX_FAN = 256
PACKET_SCHEMA = "shard bigint, packet binary"

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Routes:
    """Routing topology that connects `fan ** hops` shards."""

    fan: int
    hops: int

    @classmethod
    def between(cls, shards: int) -> "Routes":
        """Return the topology with the fewest hops that connects at least `shards` shards."""
        hops = max(1, math.ceil(math.log(shards, MAX_FAN)))
        return cls(math.ceil(shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan**self.hops

    def send(self, sender: int, records: Columns, hop: int = 0) -> Batches:
        """Pack records into `PACKET_SCHEMA` batches for one hop. The first column holds each record's target shard."""
        stride = self.fan**hop
        base_shard = sender - sender // stride % self.fan * stride
        digits = (records[0] // stride % self.fan).astype(
            np.min_scalar_type(self.fan - 1)
        )
        order = np.argsort(digits, kind="stable")
        digits, *columns = (column.take(order) for column in (digits, *records))
        offsets = run_offsets(digits)
        packets = [
            pack_columns(*(column[start:end] for column in columns))
            for start, end in pairwise(offsets)
        ]
        if packets:
            yield pa.record_batch(
                {
                    "shard": base_shard + np.int64(digits[offsets[:-1]]) * stride,
                    "packet": packets,
                }
            )

    def receive(
        self,
        packets: DataFrame,
        process: Callable[[int, Columns], Batches],
        schema: str,
    ) -> DataFrame:
        """Call `process` with each shard's ID and all records sent to it, in no particular order."""
        for hop in range(1, self.hops):
            packets = _opened(packets, partial(self.send, hop=hop), PACKET_SCHEMA)
        return _opened(
            packets, lambda shard, records: process(shard, records[1:]), schema
        )


def _opened(
    packets: DataFrame, process: Callable[[int, Columns], Batches], schema: str
) -> DataFrame:
    def unpack_and_process(rows: Rows) -> Batches:
        shard_ids, unpacked = zip(
            *((row["shard"], unpack_columns(row["packet"])) for row in rows),
            strict=True
        )
        return process(
            shard_ids[0],
            [np.concatenate(column) for column in zip(*unpacked, strict=True)],
        )

    return stream_groups(packets, ["shard"], [], unpack_and_process, schema)
