"""Tests for the main segmentation job, using a dataset small enough to verify by hand."""

import gc
import math
import time
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.banks import TINY_DATE, awkward, tiny
from tests.support import (
    make_account,
    assert_matches_spec,
    assert_same_rows,
    balance,
    customer,
    append_rows,
    rows,
    write_bank,
)
from twinledger import Settings, Thresholds, delivery
from twinledger.plans.history.queries import segment_migration
from twinledger.plans.run import Run
from twinledger.plans.segments.queries import (
    customer_segments,
    product_segment,
    threshold_scenarios,
)

METRIC_COLUMNS = (
    "customer_id",
    "current_deposit_balance",
    "current_loan_balance",
    "num_deposit_accounts",
    "num_loan_accounts",
    "num_products",
    "num_product_group",
    "relationship_tenure_days",
    "num_active_accounts",
    "num_closed_accounts_90d",
    "worst_debt_group",
    "has_collateral_loan",
    "final_segmentation_priority",
)


@pytest.fixture
def segments_of(spark, tmp_path):
    """Return a function that segments the tiny dataset plus extra rows and keys the results by customer ID."""

    def run_segmentation(**extra_rows) -> dict:
        tables = {
            name: [*table, *extra_rows.get(name, ())] for name, table in tiny().items()
        }
        return {
            row.customer_id: row
            for row in customer_segments(
                spark, write_bank(tmp_path, **tables)
            ).collect()
        }

    return run_segmentation


def test_tiny_bank_returns_expected_metrics_in_priority_order(spark, tiny_bank):
    result = customer_segments(spark, tiny_bank).collect()
    assert {row.as_of_date for row in result} == {TINY_DATE}
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in result] == [
        (2, 0, 100, 0, 1, 0, 0, -5, 1, 0, 0, 0, 2),
        (1, 600, 400, 2, 1, 3, 2, 365, 2, 1, 1, 0, 10),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 19),
    ]


def test_sorts_by_priority_then_value_then_score_then_id(spark, sample):
    def sort_key(row) -> tuple:
        score = -math.inf if row.risk_score is None else row.risk_score
        return (
            row.final_segmentation_priority,
            -row.total_relationship_value,
            -score,
            row.customer_id,
        )

    result = customer_segments(spark, sample).collect()
    assert result == sorted(result, key=sort_key)


def test_duplicate_rows_affect_sums_but_not_counts(segments_of):
    row = segments_of(
        **{name: tiny()[name][:1] for name in ("deposit_accounts", "deposit_balances")}
    )[1]
    assert (
        row.current_deposit_balance,
        row.num_deposit_accounts,
        row.num_active_accounts,
    ) == (2400, 2, 2)
    assert row.current_loan_balance == 400


def test_product_in_two_groups_counts_both_without_duplicating_balance(segments_of):
    row = segments_of(products=[{"product_code": 1001, "product_group": "Payroll"}])[1]
    assert (row.num_products, row.num_product_group, row.current_deposit_balance) == (
        3,
        3,
        600,
    )


def test_joint_account_balance_counts_in_full_for_each_holder(segments_of):
    segments = segments_of(deposit_accounts=[make_account("A", 3)])
    assert (
        segments[1].current_deposit_balance
        == segments[3].current_deposit_balance
        == 600
    )


def test_account_with_conflicting_rows_counts_once_per_status(segments_of):
    row = segments_of(
        loan_accounts=[
            make_account("M", 2, 7001, closed="2025-06-01"),
            make_account("M", 2, 5501),
        ]
    )[2]
    assert (
        row.num_loan_accounts,
        row.num_active_accounts,
        row.num_closed_accounts_90d,
    ) == (1, 1, 1)
    assert (row.current_loan_balance, row.num_products, row.has_collateral_loan) == (
        300,
        2,
        1,
    )


def test_book_without_as_of_snapshot_is_not_forward_filled(segments_of):
    row = segments_of(loan_balances=[balance("2025-07-15", "A", 70)])[1]
    assert (row.as_of_date, row.current_deposit_balance, row.current_loan_balance) == (
        date(2025, 7, 15),
        0,
        70,
    )


def test_empty_book_is_ignored_when_resolving_as_of_date(spark, tmp_path):
    bank_path = write_bank(tmp_path, **tiny() | {"loan_balances": []})
    assert rows(
        customer_segments(spark, bank_path), "as_of_date", "current_deposit_balance"
    )[-1] == (date(2025, 7, 31), 999)


def test_as_of_date_and_thresholds_are_configurable(spark, tiny_bank):
    later_df = customer_segments(spark, tiny_bank, Settings(as_of=date(2025, 7, 31)))
    assert rows(
        later_df, "customer_id", "current_deposit_balance", "relationship_tenure_days"
    )[0] == (1, 999, 396)

    thresholds = Thresholds(unsecured_products=(), recent_closure_days=91)
    custom_df = customer_segments(spark, tiny_bank, Settings(thresholds=thresholds))
    actual = rows(
        custom_df, "customer_id", "has_collateral_loan", "num_closed_accounts_90d"
    )
    assert actual == [(1, 1, 2), (2, 0, 0), (3, 0, 0)]


def test_warns_when_configured_as_of_date_has_no_snapshots(spark, tiny_bank, caplog):
    assert Run(spark, tiny_bank, Settings(as_of=TINY_DATE)).as_of == TINY_DATE
    assert not caplog.messages
    assert Run(spark, tiny_bank, Settings(as_of=date(2025, 6, 29))).as_of == date(
        2025, 6, 29
    )
    assert caplog.messages == [
        "neither book has a snapshot on 2025-06-29, so every balance is 0"
    ]


def test_multi_date_run_matches_single_date_runs(spark, tmp_path):
    tables = awkward()
    # Add a borrower with two loans: one with a negative debt group and one with no balance rows.
    tables["customers"] += [customer(900)]
    tables["loan_accounts"] += [make_account("N1", 900), make_account("N2", 900)]
    tables["loan_balances"] += [balance(TINY_DATE, "N1", 5, debt_group=-1)]
    run = Run(spark, write_bank(tmp_path, **tables))
    dates = [date(2024, 11, 30), date(2025, 4, 30), TINY_DATE]
    assert_same_rows(
        run.published(dates).collect(),
        [row for day in dates for row in run.published([day]).collect()],
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(seed=st.integers())
def test_result_is_independent_of_row_order_and_older_snapshots(
    spark, tmp_path_factory, seed
):
    tables = awkward(seed)
    recent_and_reversed = {
        name: [
            row
            for row in reversed(table)
            if row.get("snapshot_date", TINY_DATE) >= TINY_DATE
        ]
        for name, table in tables.items()
    }
    result = customer_segments(
        spark, write_bank(tmp_path_factory.mktemp("recent"), **recent_and_reversed)
    )
    assert_matches_spec(
        result,
        "customer_segments",
        write_bank(tmp_path_factory.mktemp("whole"), **tables),
    )


def test_scenarios_can_override_rule_thresholds_but_not_feature_parameters(
    spark, tiny_bank
):
    lenient_df = threshold_scenarios(
        spark, tiny_bank, scenarios={"now": {}, "lenient": {"lowest_safe_score": 450}}
    )
    assert rows(lenient_df.filter("moved_in > 0")) == [("lenient", 12, 1, 1, 100)]
    with pytest.raises(ValueError, match="closure window"):
        threshold_scenarios(
            spark,
            tiny_bank,
            scenarios={"now": {}, "longer": {"recent_closure_days": 180}},
        )


def test_rerun_reads_new_rows_while_previous_result_is_still_referenced(
    spark, tmp_path
):
    bank_path = write_bank(tmp_path, **tiny())
    first_df = customer_segments(spark, bank_path)
    assert rows(first_df, "current_deposit_balance")[-1] == (600,)
    append_rows(bank_path, "deposit_balances", [balance(TINY_DATE, "A", 5)])
    rerun_df = customer_segments(spark, bank_path)
    assert rows(rerun_df, "current_deposit_balance")[-1] == (605,)


def count_cached_rdds(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_cache_is_released_when_delivery_context_exits(spark, tiny_bank):
    spark.catalog.clearCache()
    initial_count = count_cached_rdds(spark)
    with delivery():
        result = customer_segments(spark, tiny_bank)
        assert len(result.collect()) == 3
        assert count_cached_rdds(spark) == initial_count + 1
    assert count_cached_rdds(spark) == initial_count


def test_cache_is_released_on_garbage_collection_outside_delivery_context(
    spark, tiny_bank
):
    spark.catalog.clearCache()
    initial_count = count_cached_rdds(spark)
    result = customer_segments(spark, tiny_bank)
    derived_df = result.select("customer_id")
    result.collect()
    assert count_cached_rdds(spark) == initial_count + 1

    del result
    gc.collect()
    deadline = time.monotonic() + 30
    while count_cached_rdds(spark) > initial_count and time.monotonic() < deadline:
        time.sleep(0.05)
    assert count_cached_rdds(spark) == initial_count
    assert rows(derived_df) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "query", [customer_segments, product_segment, segment_migration]
)
def test_product_counts_are_exact_with_high_cardinality_codes(spark, tmp_path, query):
    tables = awkward()
    extra_codes = [-(2**63), *range(100, 2100)]
    tables["products"] += [
        {"product_code": code, "product_group": f"G{code % 150}"}
        for code in extra_codes[::2]
    ]
    tables["deposit_accounts"] += [
        make_account(f"{code % 70:03}", code % 9, code) for code in extra_codes
    ]
    bank_path = write_bank(tmp_path, **tables)
    assert_matches_spec(query(spark, bank_path), query.__name__, bank_path)
