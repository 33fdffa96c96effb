"""Tests for batch job outputs, idempotent reruns and recovery from interruption."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.banks import TINY_DATE, tiny
from tests.support import (
    make_account,
    assert_matches_spec,
    assert_same_rows,
    balance,
    customer,
    data_files,
    append_rows,
    rows,
    stopping_at,
    stored_rows,
    write_bank,
)
from twinledger import Settings
from twinledger.operators.warehouse import DuplicateKeyError, get_latest_versions
from twinledger.plans.care.queries import care_report
from twinledger.plans.history.queries import history_table, segment_history_merge
from twinledger.plans.portfolio.queries import portfolio_report
from twinledger.plans.profile.queries import find_profiles, profile_report
from twinledger.plans.risk.queries import risk_report
from twinledger.plans.run import Run
from twinledger.plans.segments import publishing
from twinledger.plans.warehouse.queries import (
    ledger_table,
    merge_delivery,
    star_model_load,
    validate_bank_tables,
)
from twinledger.sources.bank import Bank
from twinledger.sources.files import StoragePath
from twinledger.sql_specs import has_spec

PAGES = {
    portfolio_report: {"total", "segment", "product", "activity", "trend"},
    profile_report: {"customer_profile", "customer_radar", "account_breakdown"},
    risk_report: {
        "cases",
        "at_risk_kpis",
        "at_risk_mix",
        "debt_group_trend",
        "risk_score_box",
        "npl_provision",
    },
    care_report: {
        "call_list",
        "care_kpis",
        "cross_sell_matrix",
        "balance_decline_rank",
        "maturity_tracker",
        "activation_score_box",
        "activation_workload",
    },
}


def folders(path: Path) -> set[str]:
    return {
        child.name
        for child in path.iterdir()
        if child.is_dir() and child.name != "_superseded"
    }


@pytest.mark.parametrize("page", PAGES)
def test_report_page_overwrites_all_datasets(
    spark, tiny_bank, awkward_bank, tmp_path, page
):
    page(spark, tiny_bank, output=tmp_path)
    assert_matches_spec(
        page(spark, awkward_bank, output=tmp_path), page.__name__, awkward_bank
    )
    assert folders(tmp_path) == PAGES[page]
    for name in filter(has_spec, PAGES[page]):
        assert_matches_spec(
            spark.read.parquet(str(tmp_path / name)), name, awkward_bank
        )


def test_profile_lookup_reads_only_stored_report(spark, tmp_path):
    tables = tiny() | {
        "customers": [
            customer(1, customer_name="Ánh Works"),
            customer(2, customer_name="Other"),
        ]
    }
    report_path = str(tmp_path / "page")
    profile_report(spark, write_bank(tmp_path / "bank", **tables), output=report_path)
    for search_term in (1, "1", "ÁNH"):
        datasets = find_profiles(spark, report_path, search_term)
        assert {name: rows(df, "customer_id") for name, df in datasets.items()} == {
            "customer_profile": [(1,)],
            "customer_radar": [(1,)],
            "account_breakdown": [(1,)] * 4,
        }
        assert not any(
            "/bank/" in file for df in datasets.values() for file in df.inputFiles()
        )


def test_validation_quarantines_invalid_rows_without_modifying_input(
    spark, tiny_bank, awkward_bank, tmp_path
):
    input_files = data_files(tiny_bank)
    validate_bank_tables(spark, awkward_bank, output=tmp_path)
    validate_bank_tables(spark, tiny_bank, output=tmp_path)

    def read_quarantine(table: str) -> list[tuple]:
        return rows(
            spark.read.parquet(str(tmp_path / "quarantine" / table)),
            "account_no",
            "failed_checks",
        )

    assert read_quarantine("deposit_accounts") == [
        ("B", ["no_product"]),
        ("Z", ["no_customer"]),
    ]
    assert read_quarantine("deposit_balances") == [("B", ["null_amount"])]
    assert read_quarantine("loan_balances") == [("M", ["invalid_debt_group"])]
    assert data_files(tiny_bank) == input_files


def test_star_schema_load_overwrites_all_tables(
    spark, tiny_bank, awkward_bank, tmp_path
):
    star_model_load(spark, awkward_bank, output=tmp_path)
    assert_matches_spec(
        star_model_load(spark, tiny_bank, output=tmp_path), "star_model_load", tiny_bank
    )
    assert folders(tmp_path) == {
        "dim_customers",
        "dim_branches",
        "dim_products",
        "fact_balances",
    }
    assert folders(tmp_path / "fact_balances") == {
        "snapshot_date=2025-06-30",
        "snapshot_date=2025-07-31",
    }
    assert spark.read.parquet(str(tmp_path / "dim_customers")).count() == 3


def test_star_schema_load_fails_on_duplicate_dimension_key(spark, tmp_path):
    bank = write_bank(tmp_path / "bank", **tiny(), branches=[{"branch_id": 7}] * 2)
    with pytest.raises(DuplicateKeyError, match="table branches has key 7"):
        star_model_load(spark, bank, output=tmp_path / "model")
    assert not (tmp_path / "model").exists()


def test_publish_writes_all_columns_partitioned_by_date(spark, awkward_bank, tmp_path):
    publishing.publish_segments(
        spark, awkward_bank, Settings(as_of=date(2025, 5, 31)), tmp_path
    )
    published_df = publishing.publish_segments(spark, awkward_bank, output=tmp_path)
    assert_matches_spec(published_df, "customer_segments", awkward_bank)
    assert folders(tmp_path / "segments") == {
        "as_of_date=2025-05-31",
        "as_of_date=2025-06-30",
    }


def test_backfill_resumes_without_rewriting_completed_dates(
    spark, awkward_bank, tmp_path
):
    with stopping_at(StoragePath, "create_text", 3):
        publishing.segment_backfill(
            spark, awkward_bank, output=tmp_path, dates_per_pass=4
        )
    table = publishing.segment_table(spark, tmp_path)
    completed_dates = list(table.current())
    existing_files = table.read().inputFiles()
    assert len(completed_dates) == 3

    resumed_df = publishing.segment_backfill(
        spark, awkward_bank, output=tmp_path, dates_per_pass=6
    )
    assert_matches_spec(resumed_df, "segment_backfill", awkward_bank)
    assert sorted(table.read(completed_dates).inputFiles()) == sorted(existing_files)
    assert [version.number for version in table.current().values()] == [1] * 9


def test_late_refresh_matches_full_run_and_is_idempotent(spark, awkward_bank, tmp_path):
    for expect_changes in (True, False):
        report_df = publishing.segment_late_refresh(
            spark, awkward_bank, output=tmp_path
        )
        assert (
            report_df.filter("first_value <> total_relationship_value").isEmpty()
            != expect_changes
        )
        assert_matches_spec(
            publishing.segment_table(spark, tmp_path).read(),
            "customer_segments",
            awkward_bank,
        )


def test_refreshing_unpublished_date_raises(spark, tiny_bank, tmp_path):
    run = Run(spark, tiny_bank)
    with pytest.raises(LookupError, match=str(TINY_DATE)):
        publishing.upsert_affected_customers(
            run, publishing.segment_table(spark, tmp_path), run.bank.ledger()
        )


def test_history_merge_is_atomic_and_idempotent(spark, awkward_bank, tmp_path):
    march_history = rows(
        segment_history_merge(
            spark, awkward_bank, Settings(as_of=date(2025, 3, 31)), tmp_path
        )
    )
    with stopping_at(StoragePath, "create_text", 1):
        segment_history_merge(spark, awkward_bank, output=tmp_path)
    assert rows(history_table(spark, tmp_path).read()) == march_history

    closed_files = history_table(spark, tmp_path).read(["2025-03-31"]).inputFiles()
    merged_df = segment_history_merge(spark, awkward_bank, output=tmp_path)
    assert_matches_spec(merged_df, "segment_history_merge", awkward_bank)
    assert set(closed_files) <= set(merged_df.inputFiles())

    files_before = data_files(tmp_path)
    segment_history_merge(spark, awkward_bank, output=tmp_path)
    assert data_files(tmp_path) == files_before


def test_history_merge_applies_late_arriving_rows_to_merged_dates(spark, tmp_path):
    april = date(2025, 4, 30)
    may = date(2025, 5, 31)
    june = date(2025, 6, 30)
    bank = write_bank(
        tmp_path / "bank", customers=[customer(1)], loan_accounts=[make_account("L", 1)]
    )

    def append_and_merge(*snapshots: tuple) -> list[tuple]:
        for book in ("deposit", "loan"):
            append_rows(
                bank,
                f"{book}_balances",
                [balance(day, "L", 50, debt_group=group) for day, group in snapshots],
            )
        merged_df = segment_history_merge(spark, bank, output=tmp_path / "history")
        assert_matches_spec(merged_df, "segment_history_merge", bank)
        return rows(merged_df, "valid_from", "final_segmentation_priority", "closings")

    assert append_and_merge((april, 1), (may, 1)) == [(april, 17, 2)]
    assert append_and_merge((may, 4), (june, 1)) == [
        (april, 17, 1),
        (may, 1, 1),
        (june, 17, 1),
    ]
    assert append_and_merge((april, 4)) == [(april, 1, 2), (june, 17, 1)]


def test_late_batch_writes_only_its_own_rows(spark, sample, tmp_path):
    ledger_df = Bank(spark, sample).ledger()
    table = ledger_table(spark, tmp_path)
    merge_delivery(table, ledger_df)
    files_before = data_files(tmp_path)
    merge_delivery(table, ledger_df.limit(100))
    assert (
        stored_rows(data_files(tmp_path).keys() - files_before)
        <= 100
        < stored_rows(files_before) / 100
    )


def test_history_merge_drops_date_superseded_within_same_month(
    spark, awkward_bank, tmp_path
):
    segment_history_merge(
        spark, awkward_bank, Settings(as_of=date(2025, 6, 13)), tmp_path
    )
    merged_df = segment_history_merge(spark, awkward_bank, output=tmp_path)
    assert_matches_spec(merged_df, "segment_history_merge", awkward_bank)


def test_ledger_merge_handles_split_out_of_order_and_replayed_batches(
    spark, awkward_bank, tmp_path
):
    ledger_df = Bank(spark, awkward_bank).ledger()
    first, second, third = (
        ledger_df.filter(pmod(F.hash("loaded_at", "balance"), lit(3)) == bucket)
        for bucket in range(3)
    )
    merge_delivery(ledger_table(spark, tmp_path), third)
    with stopping_at(StoragePath, "create_text", 1):
        merge_delivery(ledger_table(spark, tmp_path), first)
    for batch_df in (first, second, third):
        merge_delivery(ledger_table(spark, tmp_path), batch_df)
    stored_df = ledger_table(spark, tmp_path).read()
    assert_same_rows(
        stored_df.collect(),
        get_latest_versions(ledger_df).select(stored_df.columns).collect(),
    )
