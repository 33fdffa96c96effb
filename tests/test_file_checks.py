"""Tests for per-file schema validation on the executors, including on file systems that only Spark can access."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from tests.banks import TINY_DATE, tiny
from tests.support import (
    balance,
    bytes_read,
    counting_jobs,
    customer,
    append_rows,
    to_remote_path,
    rows,
    write_bank,
)
from twinledger import Layout
from twinledger.plans.warehouse.queries import scan_bank_tables
from twinledger.sources.bank import Bank
from twinledger.sources.declaration import SchemaError
from twinledger.sources.schemas import TABLE_SCHEMAS

OUTLIER_FILE_NAME = "part-007 é+%[1]"
WRITERS = {"parquet": pq.write_table, "orc": orc.write_table}


@pytest.fixture(scope="module")
def sound(tiny_bank) -> pa.Table:
    return pq.read_table(f"{tiny_bank}/loan_balances.parquet")


def write_loans(
    bank_path: Path,
    valid_table: pa.Table,
    num_files: int,
    odd: pa.Table | None = None,
    file_format: str = "parquet",
) -> str:
    """Write valid loan balance files plus an optional outlier, `odd`, and return a path that Arrow cannot open."""
    table_dir = bank_path / f"loan_balances.{file_format}"
    table_dir.mkdir(parents=True)
    for i in range(num_files):
        WRITERS[file_format](valid_table, table_dir / f"part-{i:03}.{file_format}")
    if odd is not None:
        WRITERS[file_format](odd, table_dir / f"{OUTLIER_FILE_NAME}.{file_format}")
    return to_remote_path(bank_path)


def cast_column(table: pa.Table, column: str, dtype: pa.DataType) -> pa.Table:
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(dtype)
    )


def complaint(
    spark, location: str, layout: Layout | None = None, segmentation_only: bool = False
) -> str:
    with pytest.raises(SchemaError, match="^table loan_balances: ") as exc_info:
        Bank(spark, location, layout, segmentation_only).tables("loan_balances")
    assert OUTLIER_FILE_NAME in str(exc_info.value)
    return str(exc_info.value)


def test_arrow_cannot_open_simulated_remote_paths(tiny_bank):
    with pytest.raises((OSError, pa.ArrowInvalid)):
        pq.read_table(to_remote_path(f"{tiny_bank}/loan_balances.parquet"))


def test_scan_counts_match_for_local_and_remote_paths(spark, tmp_path):
    bank_path = write_bank(tmp_path, **tiny())
    append_rows(bank_path, "customers", [customer(4, None)])
    remote_counts = rows(scan_bank_tables(spark, to_remote_path(bank_path)))
    assert ("customers", "risk_score", 4, 2) in remote_counts
    assert remote_counts == rows(scan_bank_tables(spark, bank_path))


@pytest.mark.parametrize("column", TABLE_SCHEMAS["loan_balances"])
def test_reports_file_with_missing_column_of_any_type(spark, sound, tmp_path, column):
    assert f"column {column} is missing" in complaint(
        spark, write_loans(tmp_path, sound, 12, sound.drop([column]))
    )


@pytest.mark.parametrize(
    ("column", "kind", "found"),
    [
        ("balance", pa.float64(), "double"),
        ("balance", pa.decimal128(22, 5), "decimal(22,5)"),
        ("balance", pa.decimal128(30, 2), "decimal(30,2)"),
        ("debt_group", pa.string(), "string"),
        ("debt_group", pa.int64(), "bigint"),
        # Spark would silently accept each of these type mismatches.
        ("snapshot_date", pa.int32(), "int"),
        ("line_no", pa.timestamp("us"), "timestamp_ntz"),
        ("account_no", pa.binary(), "binary"),
        ("loaded_at", pa.timestamp("us", "UTC"), "timestamp"),
    ],
)
def test_reports_file_with_type_mismatch(spark, sound, tmp_path, column, kind, found):
    location = write_loans(tmp_path, sound, 12, cast_column(sound, column, kind))
    assert f"column {column} is {found}, expected" in complaint(spark, location)


@pytest.mark.parametrize("column", ["debt_group", "snapshot_date", "balance"])
def test_reports_orc_file_with_missing_column(spark, sound, tmp_path, column):
    valid_table = sound.drop(["loaded_at"])
    location = write_loans(tmp_path, valid_table, 12, valid_table.drop([column]), "orc")
    assert f"column {column} is missing" in complaint(
        spark, location, Layout("orc"), segmentation_only=True
    )


@pytest.mark.parametrize("source", ["grade", "int(grade) + 0"])
def test_validates_mapped_column_by_physical_name(spark, sound, tmp_path, source):
    location = write_loans(
        tmp_path, sound.rename_columns({"debt_group": "grade"}), 12, odd=sound
    )
    layout = Layout(columns={"loan_balances": {"debt_group": source}})
    assert f"column debt_group is missing, expected int from {source}" in complaint(
        spark, location, layout
    )


def test_reports_corrupt_file(spark, sound, tmp_path):
    location = write_loans(tmp_path, sound, 12, sound)
    # Truncate the file to simulate an interrupted upload.
    corrupt_file = tmp_path / "loan_balances.parquet" / f"{OUTLIER_FILE_NAME}.parquet"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-20])
    assert "footer" in complaint(spark, location)


def test_allows_files_to_differ_in_column_order_and_unused_columns(
    spark, sound, tmp_path
):
    extended_table = sound.append_column("note", pa.array(["a", "b"]))
    reordered_table = sound.select(sound.column_names[::-1]).append_column(
        "note", pa.array([1, 2])
    )
    assert (
        Bank(spark, write_loans(tmp_path, extended_table, 12, reordered_table))[
            "loan_balances"
        ].count()
        == 26
    )


def test_nulls_and_extreme_values_are_not_reported_as_missing_columns(spark, tmp_path):
    for debt_group in (None, *range(-(2**31), 12 - 2**31)):
        append_rows(
            tmp_path,
            "loan_balances",
            [balance(TINY_DATE, "", None, debt_group=debt_group)],
        )
    append_rows(tmp_path, "loan_balances", [])
    assert Bank(spark, to_remote_path(tmp_path))["loan_balances"].count() == 13


def test_reads_empty_directory_as_empty_table(spark, sound, tmp_path):
    df = Bank(spark, write_loans(tmp_path, sound, 0))["loan_balances"]
    assert (df.dtypes, df.count()) == (list(TABLE_SCHEMAS["loan_balances"].items()), 0)


@pytest.mark.parametrize("fault", [None, "missing", "mistyped"])
def test_spark_job_count_is_independent_of_file_count(spark, sound, tmp_path, fault):
    invalid_table = {
        "missing": sound.drop(["debt_group"]),
        "mistyped": cast_column(sound, "balance", pa.float64()),
    }.get(fault)
    job_counts = set()
    for num_files in (10, 300):
        location = write_loans(
            tmp_path / str(num_files), sound, num_files, invalid_table
        )
        with counting_jobs(spark) as job_ids:
            assert (
                complaint(spark, location)
                if fault
                else Bank(spark, location).tables("loan_balances")
            )
        job_counts.add(len(job_ids))
    assert len(job_counts) == 1 and 0 < job_counts.pop() <= 5


def test_validation_reads_only_footers_of_valid_files(spark, sound, tmp_path):
    rng, large_table = random.Random(1), sound.take([0] * 100_000)
    large_table = large_table.set_column(
        1,
        "account_no",
        pa.array([f"{rng.getrandbits(60)}" for _ in range(len(large_table))]),
    )
    location = write_loans(tmp_path, large_table, 3)
    bytes_before = bytes_read(spark)
    Bank(spark, location).tables("loan_balances")
    assert (
        0
        < bytes_read(spark) - bytes_before
        < sum(file.stat().st_size for file in tmp_path.glob("*/*")) / 100
    )
