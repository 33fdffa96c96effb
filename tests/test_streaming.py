"""Tests for the streaming jobs with incremental input, out-of-order data and crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from tests.banks import TINY_DATE, awkward, tiny
from tests.support import (
    make_account,
    assert_matches_spec,
    balance,
    customer,
    data_files,
    append_rows,
    rows,
    stopping_at,
    stored_rows,
    write_bank,
)
from twinledger import FeedPolicy, Settings
from twinledger.catalog import discover_jobs
from twinledger.sources.bank import Bank
from twinledger.sources.files import StoragePath
from twinledger.sources.scratch import Scratch
from twinledger.streaming.book_totals import stream_book_totals
from twinledger.streaming.customer_segments import stream_customer_segments
from twinledger.streaming.deposit_drop_alerts import stream_deposit_drop_alerts
from twinledger.streaming.feed import is_batch_applied
from twinledger.streaming.load_monitor import stream_load_monitor

STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
TWO_TABLE_STREAMS = (
    "stream_book_totals",
    "stream_customer_segments",
    "stream_deposit_drop_alerts",
)
FEEDS = ("deposit_balances", "loan_balances")
SETTINGS = Settings(feeds=FeedPolicy(buckets=2))
BILLION = 10**9


def append_feed_batch(bank_path: str, batch_index: int, num_batches: int) -> None:
    for feed in FEEDS:
        append_rows(bank_path, feed, awkward()[feed][batch_index::num_batches])


@pytest.fixture
def bank(tmp_path) -> str:
    """Write the edge-case dataset with empty balance feeds."""
    return write_bank(tmp_path / "bank", **awkward() | dict.fromkeys(FEEDS, ()))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.mark.parametrize("name", STREAMS)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, bank, output, name
):
    append_feed_batch(bank, 0, 2)
    with stopping_at(Scratch, "__exit__", 1):
        STREAMS[name](spark, bank, SETTINGS, output)
    append_feed_batch(bank, 1, 2)
    assert_matches_spec(STREAMS[name](spark, bank, SETTINGS, output), name, bank)


@pytest.mark.parametrize("name", TWO_TABLE_STREAMS)
def test_crash_between_state_and_result_commits_loses_no_data(
    spark, bank, output, name
):
    append_feed_batch(bank, 0, 2)
    assert_matches_spec(STREAMS[name](spark, bank, SETTINGS, output), name, bank)
    append_feed_batch(bank, 1, 2)
    with stopping_at(StoragePath, "create_text", 2):
        STREAMS[name](spark, bank, SETTINGS, output)
    assert_matches_spec(STREAMS[name](spark, bank, SETTINGS, output), name, bank)


@pytest.mark.parametrize("name", STREAMS)
def test_late_rows_have_bounded_write_amplification(spark, tmp_path, output, name):
    ids = range(4000)
    dates = ("2025-04-30", "2025-05-31", TINY_DATE)
    accounts = [make_account(str(n), n) for n in ids]
    balances = [
        balance(day, str(n), 20 * BILLION, debt_group=3) for day in dates for n in ids
    ]
    tables = dict.fromkeys(FEEDS, balances) | dict.fromkeys(
        ("deposit_accounts", "loan_accounts"), accounts
    )
    bank_path = write_bank(
        tmp_path / "bank", customers=list(map(customer, ids)), **tables
    )
    STREAMS[name](spark, bank_path, SETTINGS, output)
    initial_files = data_files(output)
    for feed in FEEDS:
        append_rows(
            bank_path,
            feed,
            [
                balance(dates[n % 3], str(n), 9 * BILLION, debt_group=5, delay=70)
                for n in range(50)
            ],
        )
    assert_matches_spec(
        STREAMS[name](spark, bank_path, SETTINGS, output), name, bank_path
    )
    assert 0 < stored_rows(data_files(output).keys() - initial_files) <= 200


def test_checkpoint_older_than_table_is_rejected():
    table = SimpleNamespace(stamp={"batch_id": 4})
    assert [is_batch_applied(table, batch_id) for batch_id in (4, 5)] == [True, False]
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_batch_applied(table, 0)


def test_redelivered_rows_are_deduplicated_across_micro_batches(
    spark, awkward_bank, bank, output
):
    for _ in range(2):
        append_feed_batch(bank, 0, 1)
    single_file_settings = Settings(
        feeds=replace(SETTINGS.feeds, max_batch_bytes=1, max_folders=1)
    )
    assert_matches_spec(
        stream_book_totals(spark, bank, single_file_settings, output),
        "stream_book_totals",
        awkward_bank,
    )


def test_segments_use_latest_date_reached_by_both_feeds(spark, tmp_path, output):
    bank_path = write_bank(tmp_path / "bank", **tiny() | {"loan_balances": []})

    def run_and_get_first_customer() -> tuple:
        segments_df = stream_customer_segments(spark, bank_path, SETTINGS, output)
        assert_matches_spec(segments_df, "stream_customer_segments", bank_path)
        return rows(segments_df)[0][1:4]

    assert run_and_get_first_customer() == (date(2025, 7, 31), 999, 0)
    append_rows(bank_path, "loan_balances", tiny()["loan_balances"])
    assert run_and_get_first_customer() == (TINY_DATE, 600, 400)
    append_rows(
        bank_path,
        "deposit_balances",
        [balance(TINY_DATE, "A", 5), balance("2025-05-31", "A", 1)],
    )
    assert run_and_get_first_customer() == (TINY_DATE, 605, 400)
    append_rows(bank_path, "loan_balances", [balance("2025-08-31", "M", 1)])
    assert run_and_get_first_customer() == (date(2025, 7, 31), 999, 0)


def test_late_rows_update_and_retract_drop_alerts(spark, tmp_path, output):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    march = date(2025, 3, 31)
    bank_path = write_bank(tmp_path / "bank")

    def ingest_and_get_alerts(*snapshots: tuple) -> list[tuple]:
        append_rows(
            bank_path,
            "deposit_balances",
            [balance(day, "A", billions * BILLION) for day, billions in snapshots],
        )
        alerts_df = stream_deposit_drop_alerts(spark, bank_path, SETTINGS, output)
        return rows(alerts_df, "snapshot_date", "previous_date", "balance_change")

    assert ingest_and_get_alerts((january, 20), (march, 18)) == [(march, january, -0.1)]
    assert ingest_and_get_alerts((february, 36)) == [(march, february, -0.5)]
    assert ingest_and_get_alerts((march, 18)) == []
    assert ingest_and_get_alerts((january, 28)) == [(february, january, -0.25)]


def test_supports_date_partitioned_and_empty_feeds(spark, tiny_bank, tmp_path, output):
    feeds_dir = tmp_path / "feeds"
    Bank(spark, tiny_bank)["deposit_balances"].write.parquet(
        f"{feeds_dir}/deposit_balances.parquet", None, "snapshot_date"
    )
    (feeds_dir / "loan_balances.parquet").mkdir()
    assert (
        rows(stream_load_monitor(spark, str(feeds_dir), SETTINGS, output), "book")
        == [("deposit",)] * 2
    )
    append_rows(feeds_dir, "loan_balances", tiny()["loan_balances"])
    assert_matches_spec(
        stream_load_monitor(spark, str(feeds_dir), SETTINGS, output),
        "stream_load_monitor",
        tiny_bank,
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, bank, output
):
    interval_settings = Settings(feeds=FeedPolicy(interval="100 milliseconds"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_load_monitor, spark, bank, interval_settings, output
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_feed_batch(bank, 0, 1)
            # Wait twice: the in-flight trigger may have listed the directories before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_spec(future.result(), "stream_load_monitor", bank)
