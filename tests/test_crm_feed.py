"""Tests for task generation and delivery storage in the CRM change feed."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from unittest import mock

import pytest

from tests.banks import TINY_DATE
from tests.support import (
    make_account,
    balance,
    customer,
    data_files,
    rows,
    stopping_at,
    write_bank,
)
from twinledger import CarePolicy, Settings
from twinledger.functions.rules import PRIORITY_COLUMN, TOTAL_VALUE_COLUMN
from twinledger.operators.changes import REASON_COLUMNS, apply_tasks, segment_changes
from twinledger.plans.care.queries import care_worklist
from twinledger.plans.crm.queries import crm_change_feed, list_deliveries, read_delivery
from twinledger.plans.run import Run
from twinledger.sources.files import StoragePath

APRIL, MAY = date(2025, 4, 30), date(2025, 5, 31)


def test_segment_changes_cover_all_task_types_including_added_and_removed_customers(
    spark,
):
    def make_segments_df(priorities: dict[int, int], total_value: int):
        records = [(*pair, Decimal(total_value)) for pair in priorities.items()]
        df = spark.createDataFrame(
            records,
            f"customer_id bigint, {PRIORITY_COLUMN} int, {TOTAL_VALUE_COLUMN} decimal(38,2)",
        )
        return df.selectExpr("*", *(f"0 AS {name}" for name in REASON_COLUMNS))

    before_df = make_segments_df({1: 8, 2: 6, 3: 6, 4: 7, 5: 1, 6: 6, 7: 11}, 10)
    after_df = make_segments_df({1: 6, 2: 8, 3: 7, 4: 10, 5: 2, 6: 6, 8: 18}, 7)
    assert rows(
        segment_changes(before_df, after_df, CarePolicy()).drop(
            "from_priority", "to_priority"
        )
    ) == [
        (1, None, "retention", "open", "", -3),
        (2, "retention", None, "withdraw", "", -3),
        (3, "retention", "expansion", "replace", "", -3),
        (4, "expansion", "expansion", "inform", "", -3),
        (5, None, None, "inform", "", -3),
        (7, "activation", None, "withdraw", ",".join(REASON_COLUMNS), -10),
        (8, None, "activation", "open", ",".join(REASON_COLUMNS), 7),
    ]


def test_loan_becoming_non_performing_emits_withdraw_task(spark, tmp_path):
    bank_path = write_bank(
        tmp_path,
        customers=[customer(1, manager_id=99), customer(2)],
        products=[{"product_code": 1001, "product_group": "Any"}],
        deposit_accounts=[make_account("D", 2)],
        loan_accounts=[make_account("L", 1)],
        deposit_balances=[balance(MAY, "D", 5), balance(TINY_DATE, "D", 9)],
        loan_balances=[
            balance(MAY, "L", 100, debt_group=1),
            balance(TINY_DATE, "L", 130, debt_group=4),
        ],
    )
    assert rows(crm_change_feed(spark, bank_path)) == [
        (
            1,
            99,
            MAY,
            TINY_DATE,
            10,
            1,
            "expansion",
            None,
            "withdraw",
            "worst_debt_group,risk_flag,risk_segment",
            30,
        )
    ]
    assert crm_change_feed(spark, bank_path, to_date=MAY).count() == 0
    with pytest.raises(ValueError, match="earlier date"):
        crm_change_feed(spark, bank_path, from_date=TINY_DATE, to_date=MAY)


def test_deliveries_update_worklist_incrementally_and_are_replaced_independently(
    spark, awkward_bank, tmp_path
):
    feed_dir = tmp_path / "crm"
    marts_dir = tmp_path / "marts"
    date_pairs = list(pairwise([APRIL, MAY, TINY_DATE]))

    def publish_delivery(
        date_pair: tuple[date, date], policy: CarePolicy | None = None
    ) -> None:
        crm_change_feed(
            spark,
            awkward_bank,
            Settings(care=policy or CarePolicy()),
            feed_dir,
            marts_dir,
            *date_pair,
        )

    publish_delivery(date_pairs[0])
    with mock.patch(
        "twinledger.plans.crm.queries.CHANGES", ["no_such_column"]
    ), pytest.raises(Exception, match="such"):
        publish_delivery(date_pairs[1])
    segment_files = data_files(marts_dir)
    first_delivery_files = data_files(feed_dir)
    with stopping_at(StoragePath, "create_text", 1):
        publish_delivery(date_pairs[1])
    assert list_deliveries(spark, feed_dir) == date_pairs[:1] and len(
        data_files(feed_dir)
    ) > len(first_delivery_files)
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, feed_dir, *date_pairs[1])

    with mock.patch.object(
        Run,
        "published",
        side_effect=AssertionError("a published date was segmented again"),
    ):
        publish_delivery(date_pairs[1], CarePolicy(retention=(1,)))
        publish_delivery(date_pairs[1])
    assert (
        data_files(marts_dir) == segment_files
        and data_files(feed_dir).items() > first_delivery_files.items()
    )

    worklist_df = care_worklist(spark, awkward_bank, Settings(as_of=APRIL))
    expected = rows(care_worklist(spark, awkward_bank), "customer_id", "action")
    assert (
        list_deliveries(spark, feed_dir) == date_pairs
        and rows(worklist_df, "customer_id", "action") != expected
    )
    for date_pair in (*date_pairs, date_pairs[-1]):
        worklist_df = apply_tasks(
            worklist_df, read_delivery(spark, feed_dir, *date_pair)
        )
    assert rows(worklist_df) == expected
