"""Tests for shard routing, hash lookups and first-occurrence joins, checked against plain Python references."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from twinledger.llm import arrays
from twinledger.llm.first_holders import (
    INTERVAL_COLUMNS,
    SOURCE_COLUMNS,
    join_first_occurrences,
)
from twinledger.llm.packed import unpack_columns
from twinledger.llm.routing import MAX_FAN, Routes

HASHES = st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1), max_size=200)


@given(HASHES, HASHES)
def test_hash_lookup_returns_index_of_first_occurrence(values, table):
    indices = arrays.hash_lookup(
        np.array(values + table, np.uint64), np.array(table, np.uint64)
    )
    assert indices.tolist() == [
        table.index(value) if value in table else -1 for value in values + table
    ]


@pytest.mark.parametrize(
    "shards", [1, 2, MAX_FAN, MAX_FAN + 1, MAX_FAN**2, 10**6, 10**9]
)
def test_fan_out_never_exceeds_limit(shards):
    routes = Routes.between(shards)
    assert routes.fan <= MAX_FAN
    assert shards <= routes.shards < 1.2 * shards + 1


def test_every_record_reaches_its_shard_after_the_last_hop():
    routes = Routes(fan=3, hops=3)
    in_flight = [
        (sender, [np.arange(27), np.full(27, sender)]) for sender in (0, 14, 26)
    ]
    for hop in range(routes.hops):
        packets = [
            row
            for shard, records in in_flight
            for batch in routes.send(shard, records, hop)
            for row in batch.to_pylist()
        ]
        in_flight = [(row["shard"], unpack_columns(row["packet"])) for row in packets]
    delivered = sorted(
        (shard, *target, *sender) for shard, (target, sender) in in_flight
    )
    assert delivered == [
        (shard, shard, sender) for shard in range(27) for sender in (0, 14, 26)
    ]


@pytest.mark.parametrize("fan", [4, MAX_FAN])
def test_joins_intervals_to_first_occurrence_of_key_across_blocks_and_hops(
    spark, monkeypatch, fan
):
    monkeypatch.setattr("twinledger.llm.routing.MAX_FAN", fan)
    monkeypatch.setattr("twinledger.llm.first_holders.BLOCK_RECORDS", 100)
    rng, by_key = random.Random(1), defaultdict(list)
    for start in range(3000):
        key = 7 if start % 3 == 0 else rng.randint(-700, 700)
        by_key[key].append(
            (
                rng.randint(-5, 5),
                rng.choice([0, -(2**63)]),
                start,
                start + rng.randint(0, 300),
            )
        )
    by_key[2**63 - 1] = [(1, 0, start, start) for start in range(250)]
    records = [
        (key, *interval) for key, intervals in by_key.items() for interval in intervals
    ]
    df = spark.createDataFrame(records, ["key", *INTERVAL_COLUMNS]).repartition(3)

    schema = ", ".join(f"{name} bigint" for name in INTERVAL_COLUMNS + SOURCE_COLUMNS)
    pairs = join_first_occurrences(
        df, ["last"], iter, len(records), pa.record_batch, schema
    ).collect()
    shared = [
        sorted(group)
        for group in by_key.values()
        if len({interval[:2] for interval in group}) > 1
    ]
    assert sorted(map(tuple, pairs)) == sorted(
        (*later, *first) for first, *rest in shared for later in rest
    )
