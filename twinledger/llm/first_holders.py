"""Putting keyed intervals of documents beside the earliest interval with the same key, without a row for each.

A block of intervals asks each key's shard once, naming its own earliest holder. The shard answers with the
earliest of all, if several documents hold the key. The answers go to the block's *home* shard, where its other
holders of those keys wait. So a key costs its shard one record per block, however many documents hold it, and the
pairs of one document come together again and can be merged before they become rows.

Rows are put in order first, so that a task which is run again forms the same blocks.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from twinledger.llm import arrays
from twinledger.llm.frames import KEY_COLUMNS, Batches
from twinledger.llm.repeats import Emitter
from twinledger.llm.routing import PACKET_SCHEMA, Columns, Routes

BLOCK_RECORDS = 400_000
MIN_SHARDS = 16

INTERVAL_COLUMNS = (*KEY_COLUMNS, "first", "last")
SOURCE_COLUMNS = tuple(f"source_{name}" for name in INTERVAL_COLUMNS)

# A record asks for a key that one document of its block holds, or that several do, or it waits for the answer.
_ASKS_FOR_ONE, _ASKS_FOR_SEVERAL, _WAITS = range(3)

Pairs = dict[str, np.ndarray]
Merger = Callable[[Pairs], pa.RecordBatch]


def join_first_occurrences(
    rows: DataFrame,
    order: Sequence[str],
    emit: Emitter,
    expected: int,
    merge: Merger,
    schema: str,
) -> DataFrame:
    """What `merge` makes of pairs of an `INTERVAL` and its `SOURCE`, a shard of them at a time.

    `emit` turns the rows into about `expected` records of a `key` and an interval. Each is paired with the first
    interval of its key, unless it starts there itself or no other document has the key.
    """
    routes = Routes.between(max(MIN_SHARDS, expected // BLOCK_RECORDS))
    ask = partial(_route_by_key, emit=emit, routes=routes, block_records=BLOCK_RECORDS)
    questions = rows.sortWithinPartitions(*order).mapInArrow(ask, PACKET_SCHEMA)
    answers = routes.receive(
        questions, partial(_resolve_first_occurrences, routes=routes), PACKET_SCHEMA
    )
    return routes.receive(
        answers, lambda _, records: map(merge, _build_pairs(records)), schema
    )


def _route_by_key(
    batches: Batches, emit: Emitter, routes: Routes, block_records: int
) -> Batches:
    for block in arrays.rebatch_by_rows(emit(batches), block_records):
        key, doc, tag, first, last = (
            block[name].to_numpy() for name in ("key", *INTERVAL_COLUMNS)
        )
        home = xxhash.xxh3_64_intdigest(key + doc) % routes.shards
        holder = doc, tag, first, last - first
        earliest, is_shared = _find_earliest(key, holder)
        asks = earliest == np.arange(len(key))
        target = np.where(
            asks, (arrays.mix64(key) % routes.shards).view(np.int64), home
        )
        role = np.where(
            asks, np.where(is_shared, _ASKS_FOR_SEVERAL, _ASKS_FOR_ONE), _WAITS
        ).astype(np.uint8)
        yield from routes.send(
            home, [target, np.broadcast_to(home, len(key)), role, key, *holder]
        )


def _resolve_first_occurrences(shard: int, records: Columns, routes: Routes) -> Batches:
    home, role, key, *holder = records
    earliest, is_shared = _find_earliest(key, holder)
    is_shared[earliest[role == _ASKS_FOR_SEVERAL]] = True
    sent = np.flatnonzero(is_shared[earliest] | (role == _WAITS))
    sources = (column[earliest[sent]] for column in holder)
    return routes.send(
        shard, [*(column[sent] for column in (home, role, key, *holder)), *sources]
    )


def _build_pairs(records: Columns) -> list[Pairs]:
    """The pairs of a home shard, unless it has none."""
    role, key, *holders = records
    answers = np.flatnonzero(role != _WAITS)
    found = arrays.hash_lookup(key.view(np.uint64), key[answers].view(np.uint64))
    own = [column[found >= 0] for column in holders[:4]]
    source = [c[answers[found[found >= 0]]] for c in holders[4:]]
    is_later = np.any([own[field] != source[field] for field in range(3)], axis=0)
    columns = [
        column
        for doc, tag, first, more in (own, source)
        for column in (doc, tag, first, first + more)
    ]
    pairs = {
        name: column[is_later]
        for name, column in zip(INTERVAL_COLUMNS + SOURCE_COLUMNS, columns, strict=True)
    }
    return [pairs] if is_later.any() else []


def _find_earliest(key: np.ndarray, holder: Columns) -> tuple[np.ndarray, np.ndarray]:
    """For each record, where the least holder of its key is. For those least, whether another document has the key."""
    ordered = np.sort(key)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    again = again[arrays.run_offsets(again)[:-1]]
    numbers = arrays.hash_lookup(key.view(np.uint64), again.view(np.uint64))
    repeated = left = np.flatnonzero(numbers >= 0)
    least = np.empty(len(again), np.int64)
    for column in holder:
        groups = numbers[left]
        values = column[left].astype(np.int64)
        least[groups] = values
        np.minimum.at(least, groups, values)
        left = left[values == least[groups]]
    least[numbers[left]] = left
    earliest = np.arange(len(key))
    is_shared = np.zeros(len(key), bool)
    earliest[repeated] = firsts = least[numbers[repeated]]
    doc, tag = holder[:2]
    is_shared[
        firsts[(doc[repeated] != doc[firsts]) | (tag[repeated] != tag[firsts])]
    ] = True
    return earliest, is_shared
