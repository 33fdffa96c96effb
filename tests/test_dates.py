"""Tests for snapshot date discovery from partition names, and for partition pruning by date."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.banks import EDGE_CASE_DATES, TINY_DATE, awkward
from tests.support import (
    assert_matches_spec,
    balance,
    bytes_read,
    day,
    append_rows,
    to_remote_path,
    rows,
)
from twinledger import Layout, Settings
from twinledger.catalog import discover_jobs
from twinledger.plans.dates import SnapshotCalendar
from twinledger.plans.run import Run
from twinledger.sources.bank import Bank
from twinledger.sources.declaration import SchemaError
from twinledger.sources.schemas import BALANCE_TABLES, BOOKS, TABLE_SCHEMAS

APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
JULY = date(2025, 7, 4)


def partition(
    spark,
    source_path: str,
    bank_path: Path,
    *partition_exprs: str,
    keep_date: bool = True,
) -> str:
    """Write the edge-case dataset with partitioned balance tables. Each expression must end in its column name."""
    for name in TABLE_SCHEMAS.keys() - BALANCE_TABLES:
        append_rows(bank_path, name, awkward()[name])
    for name in BALANCE_TABLES:
        df = Bank(spark, source_path)[name].selectExpr(
            "*", *(expr for expr in partition_exprs if " AS " in expr)
        )
        df = df if keep_date else df.drop("snapshot_date")
        df.write.parquet(
            str(bank_path / f"{name}.parquet"),
            partitionBy=[expr.split()[-1] for expr in partition_exprs],
        )
    return to_remote_path(bank_path)


def corrupt_other_partitions(bank_path: Path, *partitions: str) -> None:
    """Corrupt every balance file outside the given partitions, so that opening any of them fails."""
    other_files = [
        f
        for f in bank_path.glob("*_balances*/**/*.parquet")
        if not any(f"{suffix}/" in str(f) for suffix in partitions)
    ]
    assert other_files
    for file in other_files:
        file.write_text("not a Parquet file")
        file.with_name(f".{file.name}.crc").unlink()


@pytest.fixture(scope="module")
def one_date_readable(spark, awkward_bank, tmp_path_factory) -> str:
    bank_path = tmp_path_factory.mktemp("partitioned")
    location = partition(spark, awkward_bank, bank_path, "snapshot_date")
    corrupt_other_partitions(bank_path, str(TINY_DATE))
    return location


@pytest.mark.parametrize(
    "name",
    [
        "customer_segments",
        "publish_segments",
        "snapshot_slice",
        "loan_metrics",
        "product_holdings",
        "customer_search",
        "profile_report",
        "care_report",
        "npl_provision",
    ],
)
def test_single_date_job_prunes_other_partitions(
    spark, awkward_bank, one_date_readable, name
):
    assert_matches_spec(
        discover_jobs()[name](spark, one_date_readable), name, awkward_bank
    )


def test_full_history_job_validates_every_partition(spark, one_date_readable):
    with pytest.raises(SchemaError, match="snapshot_date=202"):
        discover_jobs()["loan_deposit_trend"](spark, one_date_readable)


@pytest.mark.parametrize(
    ("name", "other"),
    [
        ("as_of_date", JULY),
        ("materialize_segments", MAY),
        ("segment_migration", "2025-03-31"),
    ],
)
def test_two_date_job_prunes_other_partitions(
    spark, awkward_bank, tmp_path, name, other
):
    location = partition(spark, awkward_bank, tmp_path, "snapshot_date")
    corrupt_other_partitions(tmp_path, str(TINY_DATE), str(other))
    assert_matches_spec(discover_jobs()[name](spark, location), name, awkward_bank)


def test_explicit_as_of_date_prunes_other_partitions(spark, awkward_bank, tmp_path):
    location = partition(spark, awkward_bank, tmp_path, "snapshot_date")
    april_settings = Settings(as_of=APRIL)
    corrupt_other_partitions(tmp_path, str(APRIL))
    actual, expected = (
        rows(discover_jobs()["final_segment"](spark, path, april_settings))
        for path in (location, awkward_bank)
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("keys", "source", "folder"),
    [
        (["line_no % 2 AS feed", "snapshot_date"], None, "2025-06-30"),
        (["snapshot_date", "line_no % 2 AS feed"], None, "2025-06-30"),
        (["snapshot_date AS taken"], "taken", "2025-06-30"),
        (
            ["date_format(snapshot_date, 'yyyyMMdd') AS dt"],
            "to_date(string(dt), 'yyyyMMdd')",
            "20250630",
        ),
        (
            [
                f"{part}(snapshot_date) AS {part[0]}"
                for part in ("year", "month", "day")
            ],
            "make_date(y, m, d)",
            "6/d=30",
        ),
    ],
)
def test_discovers_dates_from_nested_renamed_and_encoded_partitions(
    spark, awkward_bank, tmp_path, keys, source, folder
):
    location = partition(spark, awkward_bank, tmp_path, *keys, keep_date=source is None)
    corrupt_other_partitions(tmp_path, folder)
    layout = Layout(
        columns={name: {"snapshot_date": source} for name in BALANCE_TABLES if source}
    )
    actual_df = discover_jobs()["snapshot_slice"](
        spark, location, Settings(layout=layout)
    )
    assert_matches_spec(actual_df, "snapshot_slice", awkward_bank)


def test_discovers_dates_from_catalog_table_partitions(spark, awkward_bank, tmp_path):
    for name in BALANCE_TABLES:
        df = Bank(spark, awkward_bank)[name]
        df.write.saveAsTable(
            f"dated_{name}", partitionBy="snapshot_date", path=str(tmp_path / name)
        )
    corrupt_other_partitions(tmp_path, str(TINY_DATE))
    layout = Layout("table", tables={name: f"dated_{name}" for name in BALANCE_TABLES})
    actual_df = discover_jobs()["snapshot_slice"](
        spark, "default", Settings(layout=layout)
    )
    assert_matches_spec(actual_df, "snapshot_slice", awkward_bank)


def test_date_discovery_ignores_empty_partitions(spark, awkward_bank, tmp_path):
    location = partition(spark, awkward_bank, tmp_path, "snapshot_date")
    empty_table = pq.read_table(f"{awkward_bank}/loan_balances.parquet").drop(
        ["snapshot_date"]
    )[:0]
    for partition_value in (
        JULY,
        "2025-06-01",
        "2025-07-31",
        "__HIVE_DEFAULT_PARTITION__",
    ):
        (tmp_path / f"loan_balances.parquet/snapshot_date={partition_value}").mkdir()
    pq.write_table(
        empty_table,
        tmp_path / f"loan_balances.parquet/snapshot_date={JULY}/part.parquet",
    )
    run = Run(spark, location)
    assert (run.as_of, run.close_before(run.as_of)) == (TINY_DATE, MAY)
    assert run.dates("loan") == sorted(map(day, EDGE_CASE_DATES["loan"]))
    assert rows(discover_jobs()["as_of_date"](spark, location)) == [
        (JULY, TINY_DATE, TINY_DATE)
    ]


@pytest.mark.parametrize("unlisted", [date(1980, 1, 1), JULY])
def test_unpartitioned_date_discovery_scans_only_files_without_statistics(
    spark, tmp_path, unlisted
):
    for name, snapshot_date in product(BALANCE_TABLES, (MAY, unlisted)):
        append_rows(tmp_path, name, [balance(snapshot_date, "A", 1)])
    for file in tmp_path.glob("*/*"):
        table = pq.read_table(file)
        if has_statistics := table["snapshot_date"][0].as_py() == MAY:
            earlier_dates = pa.array(
                np.random.default_rng(1).integers(0, 20_000, 400_000, np.int32)
            ).cast(pa.date32())
            table = pa.concat_tables(
                [
                    table,
                    table.take([0] * len(earlier_dates)).set_column(
                        0, "snapshot_date", earlier_dates
                    ),
                ]
            )
        pq.write_table(table, file, write_statistics=has_statistics)
    bytes_before = bytes_read(spark)
    assert Run(spark, to_remote_path(tmp_path)).as_of == max(MAY, unlisted)
    assert (
        bytes_read(spark) - bytes_before
        < sum(file.stat().st_size for file in tmp_path.glob("*/*")) / 20
    )


def test_calendar_matches_row_dates_for_all_combinations_of_partition_states():
    snapshot_dates = (APRIL, MAY, JULY)

    def make_stub_table(states: tuple[str, ...]) -> SimpleNamespace:
        state_by_date = dict(zip(snapshot_dates, states, strict=True))
        return SimpleNamespace(
            partitions={
                snapshot_date: []
                for snapshot_date in snapshot_dates
                if state_by_date[snapshot_date] != "absent"
            },
            read=lambda dates: SimpleNamespace(
                isEmpty=lambda: state_by_date[dates[0]] != "full"
            ),
            all_dates=lambda: [
                snapshot_date
                for snapshot_date in snapshot_dates
                if state_by_date[snapshot_date] == "full"
            ],
        )

    for states in product(
        product(("full", "empty", "absent"), repeat=len(snapshot_dates)),
        repeat=len(BOOKS),
    ):
        tables = dict(zip(BOOKS, map(make_stub_table, states), strict=True))
        dates_per_book = [set(table.all_dates()) for table in tables.values()]
        calendar = SnapshotCalendar(
            SimpleNamespace(balances=tables.get, tables=lambda *names: [])
        )
        assert calendar.reached_by_both() == min(
            map(max, filter(None, dates_per_book)), default=None
        )
        assert [*map(calendar.latest, BOOKS)] == [
            max(book_dates, default=None) for book_dates in dates_per_book
        ]
        assert calendar.last_in_common(MAY) == max(
            set.intersection(*dates_per_book) - {JULY}, default=None
        )
