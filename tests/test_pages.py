"""Tests for report pages and work lists built from stored results, and for table cleansing."""

import math
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.banks import awkward, tiny
from tests.support import (
    make_account,
    assert_matches_spec,
    balance,
    configured,
    customer,
    data_files,
    to_remote_path,
    rows,
    stopping_at,
    write_bank,
)
from twinledger import Settings
from twinledger.plans.care.queries import activation_allocation, cross_sell_campaign
from twinledger.plans.pages.queries import (
    current_report_path,
    read_filtered_page,
    filtered_pages,
    published_report_refresh,
)
from twinledger.plans.profile.queries import open_profiles, profile_report
from twinledger.plans.warehouse.queries import cleanse_bank_tables
from twinledger.sources.files import StoragePath
from twinledger.sources.retention import expire
from twinledger.sql_specs import has_spec

TODAY = "2025-06-30"


def test_report_refresh_is_atomic_and_reuses_published_segments(
    spark, awkward_bank, tmp_path
):
    published_report_refresh(
        spark, awkward_bank, Settings(as_of=date(2025, 5, 31)), tmp_path
    )
    may_report_path = current_report_path(spark, tmp_path)
    # The first commit record publishes the segments; the second would publish the report.
    with stopping_at(StoragePath, "create_text", 2):
        published_report_refresh(spark, awkward_bank, output=tmp_path)
    assert current_report_path(spark, tmp_path) == may_report_path

    segment_files = data_files(tmp_path / "segments")
    published_report_refresh(spark, awkward_bank, output=tmp_path)
    assert data_files(tmp_path / "segments") == segment_files
    dataset_paths = [
        path
        for path in Path(current_report_path(spark, tmp_path)).glob("*/*")
        if path.is_dir()
    ]
    assert len(dataset_paths) == 21
    for path in dataset_paths:
        if has_spec(path.name):
            assert_matches_spec(spark.read.parquet(str(path)), path.name, awkward_bank)

    # The interrupted refresh also left an orphaned directory that was never committed as a version.
    assert [entry[1:] for entry in expire(spark, tmp_path / "report", keep=1)] == [
        (None, True),
        (1, True),
    ]
    assert (
        data_files(tmp_path / "report")
        == data_files(current_report_path(spark, tmp_path))
        != {}
    )


def test_reads_filtered_page_from_stored_panels(spark, awkward_bank, tmp_path):
    filtered_pages(spark, awkward_bank, output=tmp_path)
    for branch_id, count in Counter(
        row["branch_id"] for row in awkward()["customers"]
    ).items():
        assert rows(
            read_filtered_page(spark, tmp_path, "branch", branch_id).filter(
                "panel = 'total'"
            ),
            "customers",
        ) == [(count,)]


def test_profile_files_are_range_partitioned_by_customer_id(
    spark, awkward_bank, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        profile_report(spark, awkward_bank, output=tmp_path)
    files = sorted(data_files(tmp_path / "customer_profile"))
    ids = [
        customer_id
        for file in files
        for customer_id in pq.read_table(file)["customer_id"].to_pylist()
    ]
    assert len(files) > 1 and ids == sorted(ids)
    assert rows(
        open_profiles(spark, tmp_path, [57, 57, 12345]), "customer_id", "book"
    ) == [(57, None)]


def test_campaign_excludes_loan_offers_for_potential_risk_customers(spark, tmp_path):
    bank = write_bank(
        tmp_path / "bank",
        customers=[customer(1), customer(2, 400), customer(3, 400)],
        products=[
            {"product_code": code, "product_group": "G", "product_name": f"P{code}"}
            for code in (1, 2, 7)
        ],
        deposit_accounts=[
            make_account("D", customer_id, code)
            for customer_id, code in [(1, 1), (2, 1), (9, 1), (8, 2)]
        ],
        loan_accounts=[make_account("L", 9, 7)],
        deposit_balances=[balance(TODAY, "D", 5)],
        loan_balances=[balance(TODAY, "L", 5)],
    )
    offers_df = cross_sell_campaign(spark, bank, output=tmp_path / "campaign")
    expected = [(1, "P7", "P1", 1 / 3), (2, "P2", None, 0), (3, "P1", None, 0)]
    assert (
        rows(offers_df, "customer_id", "offer_name", "basis_name", "overlap")
        == expected
    )
    matrix_df = spark.read.parquet(str(tmp_path / "campaign" / "cross_sell_matrix"))
    assert rows(
        matrix_df.filter("row_product = 7 AND col_product = 1"), "row_name", "col_name"
    ) == [("P7", "P1")]


@pytest.mark.parametrize("managers", [0, 7])
def test_allocation_minimizes_reassignments_under_equal_manager_capacity(
    spark, tmp_path, managers
):
    manager_ids = [0] * 30 + [1] * 9 + [2] * 3 + [None] * 5 + [99] * 6
    bank = write_bank(
        tmp_path,
        customers=[
            customer(i, 700 if i % 3 else None, manager_id=manager_id)
            for i, manager_id in enumerate(manager_ids)
        ],
        managers=[{"manager_id": manager_id} for manager_id in range(managers)],
        deposit_accounts=[make_account("D", i) for i in range(len(manager_ids))],
        deposit_balances=[balance(TODAY, "other", 1)],
    )
    allocations = sorted(
        activation_allocation(spark, bank).collect(),
        key=lambda row: (-row.activation_score, row[0]),
    )
    assert len(allocations) == len(manager_ids)
    if not managers:
        assert {row[3:] for row in allocations} == {(True, None, None)}
        return
    capacity = math.ceil(len(manager_ids) / managers)
    customer_counts = Counter()
    call_orders = defaultdict(list)
    for row in allocations:
        customer_counts[row.manager_id] += 1
        assert row.reassigned == (
            row.manager_id not in range(managers)
            or customer_counts[row.manager_id] > capacity
        )
        assert row.reassigned == (row.assigned_manager_id != row.manager_id)
        call_orders[row.assigned_manager_id].append(row.call_order)
    assert set(call_orders) <= set(range(managers))
    assert all(
        order == list(range(1, capacity + 1))[: len(order)]
        for order in call_orders.values()
    )


def test_cleansing_normalizes_text_deduplicates_and_is_idempotent(spark, tmp_path):
    tables = tiny()
    tables["customers"] = [
        customer(1, status="\tActive\xa0", customer_name=" Ánh \n Co"),
        customer(3, None, " "),
    ]
    tables["deposit_accounts"] += [
        make_account("A", 1, 1001, "2024-06-30", closed="2026-01-01"),
        make_account("A", 3),
    ]
    tables["loan_balances"] += [balance(TODAY, "A", 300, debt_group=1, delay=9)]
    bank = write_bank(tmp_path / "raw", **tables)
    input_files = data_files(bank)
    assert rows(cleanse_bank_tables(spark, bank, output=tmp_path / "once")) == [
        (1, "Ánh Co", "Active", 1900, 10, 900, 10),
        (3, None, None, 600, 13, 600, 13),
    ]
    rerun_df = cleanse_bank_tables(
        spark, str(tmp_path / "once"), output=tmp_path / "twice"
    )
    assert rows(rerun_df, "raw_value", "clean_value") == [(600, 600), (900, 900)]
    accounts_df = spark.read.parquet(
        str(tmp_path / "once" / "deposit_accounts.parquet")
    ).filter("account_no = 'A'")
    assert rows(accounts_df, "customer_id", "close_date") == [
        (1, date(2026, 1, 1)),
        (3, None),
    ]
    assert data_files(bank) == input_files

    clean_dir = tmp_path / "once"
    files_before = data_files(tmp_path)
    (tmp_path / "link").symlink_to(clean_dir)
    for path_alias in (
        clean_dir,
        f"{clean_dir}/",
        f"file://{clean_dir}",
        f"{tmp_path}/twice/../once",
        tmp_path / "link",
        to_remote_path(clean_dir),
    ):
        with pytest.raises(ValueError, match="input"):
            cleanse_bank_tables(spark, str(clean_dir), output=path_alias)
    with pytest.raises(ValueError, match="input"):
        cleanse_bank_tables(spark, bank, output=bank)
    assert data_files(tmp_path) == files_before
