"""Tests for the skew handling and query plans that limit task memory and shuffle size on large ledgers."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import assert_matches_spec, assert_same_rows, configured
from tests.test_plans import get_explain_output
from twinledger.catalog import discover_jobs
from twinledger.operators.books import account_balances
from twinledger.operators.division import KeyPartitioner
from twinledger.plans.warehouse.queries import ledger_table, merge_delivery
from twinledger.sources.bank import Bank
from twinledger.sources.published import DatePartitionedTable
from twinledger.sources.versioned import VersionedTable

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the partitioning thresholds so a small dataset has hot account and customer keys and spans several tasks."""
    monkeypatch.setattr("twinledger.operators.division.ROWS_PER_TASK", 2000)
    monkeypatch.setattr("twinledger.operators.division.HEAVY_ROWS", 1)
    monkeypatch.setattr("twinledger.operators.division.MAX_HOT_KEYS", 10)


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash or range exchange in the physical plan."""
    exchanges = re.findall(
        r"Exchange \w+partitioning\((.*)\)", get_explain_output(df, "simple")
    )
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_deposit_flow_bridge_shuffles_by_account_once(spark, awkward_bank):
    bridge_df = discover_jobs()["deposit_flow_bridge"](spark, awkward_bank)
    assert shuffle_keys(bridge_df) == [["to_date", "from_date"], ["account_no"]]


def test_rows_per_task_stay_bounded_as_skewed_input_grows(spark, small_tasks):
    def count_by_task(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("key", "spark_partition_id() AS task")
            .groupBy("key", "task")
            .count()
        )

    for num_rows in (30_000, 90_000):
        skewed_df = spark.range(0, num_rows, 1, num_rows // 3000).selectExpr(
            "if(id % 3 = 0, NULL, id) AS key"
        )
        counts = (
            KeyPartitioner(skewed_df, "key")
            .aggregate(skewed_df, count_by_task)
            .groupBy("task")
            .sum("count")
            .collect()
        )
        assert sum(count for _, count in counts) == num_rows
        assert max(count for _, count in counts) < 2600


def test_deposit_flow_bridge_matches_spec_with_hot_keys(
    spark, awkward_bank, small_tasks
):
    assert_matches_spec(
        discover_jobs()["deposit_flow_bridge"](spark, awkward_bank),
        "deposit_flow_bridge",
        awkward_bank,
    )


def test_account_balances_are_aggregated_after_repartitioning(
    spark, awkward_bank, request
):
    ledger_df = Bank(spark, awkward_bank).ledger()
    totals_df = account_balances(ledger_df)
    assert shuffle_keys(totals_df) == [["account_no"]]
    request.getfixturevalue("small_tasks")
    assert_same_rows(account_balances(ledger_df).collect(), totals_df.collect())


def test_segment_outcomes_shuffle_history_only_by_account_and_customer(
    spark, awkward_bank
):
    with configured(spark, NO_BROADCAST):
        shuffles = shuffle_keys(
            discover_jobs()["segment_outcomes"](spark, awkward_bank)
        )
    assert ["account_no"] in shuffles
    date_shuffles = [
        keys for keys in shuffles if {"snapshot_date", "as_of_date"} & {*keys}
    ]
    assert date_shuffles == [["as_of_date", "final_segmentation_priority", "to_date"]]


def test_segment_outcomes_match_spec_with_hot_keys(spark, awkward_bank, small_tasks):
    with configured(spark, NO_BROADCAST):
        assert_matches_spec(
            discover_jobs()["segment_outcomes"](spark, awkward_bank),
            "segment_outcomes",
            awkward_bank,
        )


def test_publishes_multiple_date_partitions_in_one_write(spark, tmp_path):
    may, june, july, august = (date(2025, month, 28) for month in (5, 6, 7, 8))
    expected = [(may, 1), (may, 2), (june, 3), (None, 4)]
    df = spark.createDataFrame([*expected, (august, 5)], "as_of_date date, id bigint")
    table = DatePartitionedTable(spark, str(tmp_path), dict(df.dtypes))
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        table.write(df, [may, june, None])
    assert write_spy.call_count == 1

    table.write(table.read(), [june, july])
    assert_same_rows(table.read().collect(), expected)
    assert table.is_complete(july)
    assert len(list(tmp_path.iterdir())) == len(table.current()) == 4


def test_ledger_merge_shuffles_batch_once(spark, awkward_bank, tmp_path):
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        merge_delivery(
            ledger_table(spark, tmp_path), Bank(spark, awkward_bank).ledger()
        )
    assert shuffle_keys(writer_spy.call_args.args[1]) == [
        ["snapshot_date", "account_no", "line_no"]
    ]


@pytest.mark.parametrize("words", [1, 2**20])
def test_merge_on_read_uses_only_broadcast_joins_and_is_correct_for_any_filter_size(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr("twinledger.sources.versioned._SIEVE_WORDS", words)
    table = VersionedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "value": "bigint"},
        "id % 2",
        ["id"],
        ["value"],
    )
    initial = dict.fromkeys([None, *range(300)], 5)
    updates = {None: 6} | {key: key % 9 for key in range(200, 400)}
    for values in (initial, updates):
        table.commit(
            spark.createDataFrame(list(values.items()), "id bigint, value bigint")
        )
    with configured(spark, NO_BROADCAST):
        assert set(
            re.findall(r"\w+Join", get_explain_output(table.read(), "simple"))
        ) == {"BroadcastHashJoin"}
        expected = [
            (key, max(initial.get(key, 0), updates.get(key, 0)))
            for key in initial | updates
        ]
        assert_same_rows(table.read().collect(), expected)
