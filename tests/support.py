"""Test helpers for building small synthetic bank datasets and comparing results with their SQL specs."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from twinledger.sources.schemas import AMOUNT_TYPE, TABLE_SCHEMAS
from twinledger.sql_specs import load_sql_spec

Tables = Mapping[str, Sequence[dict]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(19, 2),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def day(text: str | date | None) -> date | None:
    return date.fromisoformat(text) if isinstance(text, str) else text


def customer(
    customer_id: int,
    risk_score: int | None = 700,
    status: str | None = "Active",
    **more,
) -> dict:
    return {
        "customer_id": customer_id,
        "risk_score": risk_score,
        "status": status,
        **more,
    }


def make_account(
    account_no: str,
    customer_id: int | None,
    product=1001,
    opened="2020-01-01",
    closed=None,
    **dates,
) -> dict:
    row = {
        "account_no": account_no,
        "customer_id": customer_id,
        "product_code": product,
    }
    return row | {
        name: day(value)
        for name, value in {"open_date": opened, "close_date": closed, **dates}.items()
    }


def balance(
    snapshot_date,
    account_no: str,
    amount,
    averages=None,
    debt_group=None,
    line_no: int = 1,
    delay: int = 1,
) -> dict:
    """Build a balance row. The quarterly and yearly `averages` default to `amount`."""
    amounts = [
        None if value is None else Decimal(str(value))
        for value in (amount, *(averages or (amount, amount)))
    ]
    return {
        "snapshot_date": day(snapshot_date),
        "account_no": account_no,
        "line_no": line_no,
        **dict(
            zip(
                ("balance", "avg_balance_quarter", "avg_balance_year"),
                amounts,
                strict=True,
            )
        ),
        "debt_group": debt_group,
        "loaded_at": datetime.combine(
            day(snapshot_date) + timedelta(delay), time(2, 30)
        ),
    }


def append_rows(
    bank_path: str | Path, table_name: str, records: Sequence[dict]
) -> None:
    """Atomically append the records to a table as one Parquet file. Omitted columns are written as null."""
    table_dir = Path(bank_path, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    staging_file = table_dir / ".incoming"
    pq.write_table(pa.Table.from_pylist(list(records), schema), staging_file)
    staging_file.rename(table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet")


def write_bank(bank_path: Path, **tables: Sequence[dict]) -> str:
    """Write all eight source tables and return their root path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(bank_path, name, tables.get(name, ()))
    return str(bank_path)


def run_sql(bank_path: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(bank_path).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(sql)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted with nulls first, selecting only `columns` if given."""
    return _sorted_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(
    actual_df: DataFrame, spec_name: str, bank_path: str, *spec_dirs: Path
) -> None:
    cursor = run_sql(bank_path, load_sql_spec(spec_name, *spec_dirs))
    expected_dtypes = [
        (column, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in cursor.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), cursor.fetchall())


def data_files(directory: str | Path) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def stored_rows(files: Iterable[str]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def to_remote_path(path: str | Path) -> str:
    """Convert a local path to a URI that Spark can open but Arrow cannot, to simulate cloud storage."""
    return f"viewfs://store{path}"


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes that a local session has read through Hadoop file systems so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


class SimulatedCrash(RuntimeError):
    """A failure injected by a test."""


@contextmanager
def stopping_at(owner: type, method: str, call: int) -> Iterator[None]:
    """Raise `SimulatedCrash` in place of the given call (1-based) to a method, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_or_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, crash_or_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    original_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
