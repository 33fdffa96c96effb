"""Tests for physical plan properties that determine how the jobs scale on a cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests.banks import TINY_DATE
from tests.support import (
    make_account,
    assert_matches_spec,
    balance,
    configured,
    customer,
    append_rows,
    rows,
    write_bank,
)
from twinledger.catalog import discover_jobs
from twinledger.operators import calendar
from twinledger.operators.summaries import with_cumulative_shares
from twinledger.plans.run import Run

# Simulate large inputs: disable broadcast joins and treat partitions of a few kilobytes as large.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_jit_compilable(df: DataFrame) -> None:
    """Assert that no generated method exceeds 8,000 bytes, above which the JVM skips JIT compilation."""
    df.collect()
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(-?\d+)", get_explain_output(df, "codegen")
        )
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) <= 8000


@pytest.fixture(scope="module")
def lopsided_bank(tmp_path_factory) -> str:
    """Write a skewed dataset: one customer and one joint account each have a third of the loan account rows."""
    size, dates = 6000, ("2025-03-31", TINY_DATE)
    uniform_rows = [make_account(f"{n}", n, n % 7) for n in range(size)]
    hot_customer_rows = [make_account(f"x{n}", 0, n % 7) for n in range(size)]
    hot_account_rows = [make_account("pool", n, n % 7) for n in range(size)]
    accounts = uniform_rows + hot_customer_rows + hot_account_rows
    loan_lines = list(enumerate(row["account_no"] for row in accounts[: 2 * size + 20]))
    bank_path = write_bank(
        tmp_path_factory.mktemp("lopsided"),
        customers=[customer(n) for n in range(size)],
        deposit_balances=[balance(day, "A", 1) for day in dates],
        loan_balances=[
            balance(day, account_no, n, line_no=n)
            for day in dates
            for n, account_no in loan_lines
        ],
    )
    for part in range(4):
        append_rows(bank_path, "loan_accounts", accounts[part::4])
    return bank_path


def test_segmentation_pushes_down_date_filter_and_prunes_columns(spark, small_sample):
    plan = get_explain_output(discover_jobs()["value_flag"](spark, small_sample))
    scans = re.findall(r"PushedFilters: (.*snapshot_date.*)\nReadSchema: (.*)", plan)
    assert len(scans) == 2
    for pushed_filters, read_schema in scans:
        assert "EqualTo(snapshot_date," in pushed_filters
        assert (
            read_schema
            == "struct<snapshot_date:date,account_no:string,balance:decimal(19,2)>"
        )


def test_segmentation_scans_each_table_once_and_eagerly_reads_only_dates(
    spark, small_sample
):
    with configured(spark, LARGE_INPUT_CONF), mock.patch.object(
        type(spark.range(0)), "collect", autospec=True
    ) as mock_collect:
        mock_collect.side_effect = lambda df: list(df.toLocalIterator())
        plan = get_explain_output(
            discover_jobs()["final_segment"](spark, small_sample), "simple"
        )
    assert plan.count("FileScan") == 6
    # Two of these shuffles come from the product master join, which is normally a broadcast join (disabled here).
    assert plan.count("Exchange hashpartitioning") <= 7
    eager_plans = "".join(
        get_explain_output(call.args[0]) for call in mock_collect.call_args_list
    )
    assert (
        re.findall("ReadSchema: (.*)", eager_plans)
        == ["struct<snapshot_date:date>"] * 2
    )


def test_pipeline_run_scans_snapshot_dates_once(spark, small_sample):
    with mock.patch.object(
        calendar, "rows_by_date", wraps=calendar.rows_by_date
    ) as scan_spy:
        run = Run(spark, small_sample)
        assert run.as_of and run.closing_dates and run.month_ends("loan")
    assert scan_spy.call_count == 1


@pytest.mark.parametrize("name", ["account_breakdown", "balance_reconciliation"])
def test_hot_customer_triggers_skew_join_with_customer_master(
    spark, lopsided_bank, name
):
    with configured(spark, LARGE_INPUT_CONF):
        result = discover_jobs()[name](spark, lopsided_bank)
        assert_matches_spec(result, name, lopsided_bank)
    assert re.search(
        r"Join\(skew=true\) \[customer_id", get_explain_output(result, "simple")
    )


@pytest.mark.parametrize(
    "name",
    ["customer_base", "final_segment", "product_holdings", "branch_product_balances"],
)
def test_hot_keys_trigger_skew_join_without_changing_results(
    spark, lopsided_bank, name
):
    with configured(spark, LARGE_INPUT_CONF):
        result = discover_jobs()[name](spark, lopsided_bank)
        assert_matches_spec(result, name, lopsided_bank)
    assert re.search(
        r"Join\(skew=true\) \[key_hash", get_explain_output(result, "simple")
    )


@pytest.mark.parametrize("name", ["segment_migration", "debt_group_trend"])
def test_account_with_many_holders_is_salted_before_history_join(
    spark, lopsided_bank, tiny_bank, name
):
    result = discover_jobs()[name](spark, lopsided_bank)
    assert_matches_spec(result, name, lopsided_bank)
    assert "salt#" in get_explain_output(result)
    assert "salt#" not in get_explain_output(discover_jobs()[name](spark, tiny_bank))


@pytest.mark.parametrize(
    "name",
    [
        "customer_profile",
        "activation_score",
        "threshold_scenarios",
        "segment_migration",
    ],
)
def test_rule_codegen_is_jit_compilable(spark, small_sample, name):
    assert_jit_compilable(discover_jobs()[name](spark, small_sample))


@pytest.mark.parametrize("hash_join_limit", ["0", "64m"])
@pytest.mark.parametrize("dates", [1, 12])
def test_published_rows_codegen_is_jit_compilable_with_shuffle_join(
    spark, small_sample, dates, hash_join_limit
):
    run = Run(spark, small_sample)
    with configured(
        spark,
        LARGE_INPUT_CONF
        | {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_join_limit},
    ):
        assert_jit_compilable(run.published(run.closing_dates[-dates:]))


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_sample):
    plan = get_explain_output(
        discover_jobs()["balance_decline_rank"](spark, small_sample), "simple"
    )
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_full_ranking_is_exact_across_range_partitions_with_many_ties(spark):
    amounts_df = spark.range(900).selectExpr(
        "'loan' AS book", "id", "if(id % 3 = 0, 50, id % 101 + 1) AS amount"
    )
    with configured(spark, LARGE_INPUT_CONF):
        ranked_df = with_cumulative_shares(amounts_df, "book", "amount", "id")
        actual = rows(ranked_df, "rank", "id", "cumulative_share")
    assert len(ranked_df.inputFiles()) == 32

    sorted_rows = sorted(amounts_df.collect(), key=lambda row: (-row.amount, row.id))
    running_totals = list(accumulate(row.amount for row in sorted_rows))
    assert actual == [
        (rank + 1, row.id, running_totals[rank] / running_totals[-1])
        for rank, row in enumerate(sorted_rows)
    ]
