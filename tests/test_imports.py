"""Tests for loading bank tables from caller-supplied DataFrames and from CSV and JSON Lines exports."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, rand

from tests.support import (
    assert_matches_spec,
    counting_jobs,
    data_files,
    to_remote_path,
    rows,
)
from twinledger import Layout, Settings, Thresholds
from twinledger.catalog import discover_jobs
from twinledger.plans.segments.queries import segment_tables
from twinledger.sources.bank import Bank
from twinledger.sources.declaration import SchemaError
from twinledger.sources.schemas import AMOUNT_TYPE, SEGMENTATION_TABLES, TABLE_SCHEMAS
from twinledger.sources.text import read_text_table

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Synthetic names covering edge cases that text formats often fail to round-trip.
NAMES = [
    None,
    "",
    " ",
    " a ",
    "a\nb",
    "a\r\nb",
    "\r",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a,b;c",
    "#a",
    "\0",
    "\\N",
]
NAMES += ["null", "﻿a", "\t", "007", "é é", " ", "x" * 50_000]


def load_tables(spark, bank: str) -> dict[str, DataFrame]:
    tables = Bank(spark, bank, segmentation_only=True).tables(*SEGMENTATION_TABLES)
    return dict(zip(SEGMENTATION_TABLES, tables, strict=True))


def test_segmentation_matches_hand_computed_values(spark, tiny_bank):
    tables = {
        name: spark.createDataFrame(df.collect(), df.schema)
        for name, df in load_tables(spark, tiny_bank).items()
    }
    columns = ("customer_id", "total_relationship_value", "final_segmentation_priority")
    assert [*map(tuple, segment_tables(tables).select(*columns).collect())] == [
        (2, 100, 2),
        (1, 1000, 10),
        (3, 0, 19),
    ]
    july_settings = Settings(date(2025, 7, 31), Thresholds(lowest_safe_score=701))
    assert rows(segment_tables(tables, settings=july_settings), *columns) == [
        (1, 999, 4),
        (2, 0, 5),
        (3, 0, 19),
    ]


def test_segmentation_handles_renamed_and_extra_columns_in_any_row_or_column_order(
    spark, awkward_bank
):
    input_files = data_files(awkward_bank)
    tables = {}
    column_mappings = {}
    for table, df in load_tables(spark, awkward_bank).items():
        canonical_names = df.columns
        # Swap the first two column names and add special characters to the rest.
        source_names = [
            canonical_names[1],
            canonical_names[0],
            *(f"`{column}`.Số 1" for column in canonical_names[2:]),
        ]
        column_mappings[table] = dict(zip(canonical_names, source_names, strict=True))
        extra_columns = (
            lit(b"decoy").alias(column)
            for column in (*canonical_names[2:], "book", "as_of_date", "line_no")
        )
        tables[table] = (
            df.select(*canonical_names[::-1])
            .toDF(*source_names[::-1])
            .select(*extra_columns, "*")
            .orderBy(rand(1))
        )
    assert_matches_spec(
        segment_tables(tables, column_mappings), "customer_segments", awkward_bank
    )
    assert data_files(awkward_bank) == input_files


def test_required_columns_are_validated_before_any_spark_job_runs(spark, tiny_bank):
    tables = load_tables(spark, tiny_bank)
    with counting_jobs(spark) as started_jobs:
        for name, df in tables.items():
            for column in df.columns:
                invalid_dfs = {
                    "missing": df.drop(column),
                    "double": df.withColumn(column, lit(1.0)),
                }
                for actual_type, invalid_df in invalid_dfs.items():
                    with pytest.raises(
                        SchemaError,
                        match=f"^table {name}: column {column} is {actual_type}, expected",
                    ):
                        segment_tables(tables | {name: invalid_df})
    assert not started_jobs


def test_dataframe_and_file_inputs_raise_same_schema_error(spark, tiny_bank, tmp_path):
    invalid_df = (
        load_tables(spark, tiny_bank)["customers"]
        .drop("status")
        .withColumn("risk_score", lit("700"))
    )
    invalid_df.write.parquet(str(tmp_path / "customers.parquet"))
    expected = "table customers: column status is missing, expected string; column risk_score is string, expected int"
    for source in ({"customers": invalid_df}, str(tmp_path)):
        with pytest.raises(SchemaError, match=expected):
            Bank(spark, source, segmentation_only=True).tables("customers")


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (
            {"customers": {"status": "state"}},
            "customers: column status is missing, expected string from `state`",
        ),
        ({"customers": {"stauts": "status"}}, "customers: column stauts is mapped"),
        ({"clients": {"status": "state"}}, "clients: column status is mapped"),
    ],
)
def test_invalid_column_mapping_raises_schema_error(spark, tiny_bank, names, complaint):
    with pytest.raises(SchemaError, match=complaint):
        segment_tables(load_tables(spark, tiny_bank), names)


def test_missing_table_or_duplicate_column_raises_schema_error(spark, tiny_bank):
    tables = load_tables(spark, tiny_bank)
    with pytest.raises(
        SchemaError, match="table products: column product_code is ambiguous"
    ):
        segment_tables(
            tables
            | {"products": tables["products"].selectExpr("*", "1L AS PRODUCT_CODE")}
        )
    del tables["products"]
    with pytest.raises(SchemaError, match="table products: not among the tables given"):
        segment_tables(tables)


@pytest.mark.parametrize(
    "name", ["scan_bank_tables", "as_of_date", "risk_report", "segment_migration"]
)
def test_batch_jobs_accept_dataframes_instead_of_a_path(spark, awkward_bank, name):
    tables = dict(
        zip(
            TABLE_SCHEMAS, Bank(spark, awkward_bank).tables(*TABLE_SCHEMAS), strict=True
        )
    )
    assert_matches_spec(discover_jobs()[name](spark, tables), name, awkward_bank)


def test_layout_supports_mixed_file_formats_and_catalog_tables(
    spark, awkward_bank, tmp_path
):
    tables = load_tables(spark, awkward_bank)
    tables["customers"].withColumnRenamed("risk_score", "Score").write.csv(
        f"{tmp_path}/crm", sep=";", **CSV_WRITE_OPTIONS
    )
    tables["deposit_balances"].repartition(3).write.csv(
        f"{tmp_path}/deposit_balances.csv", **CSV_WRITE_OPTIONS
    )
    tables["deposit_accounts"].write.parquet(f"{tmp_path}/deposit_accounts.parquet")
    for name in ("loan_accounts", "loan_balances"):
        tables[name].write.json(f"{tmp_path}/{name}.json")
    tables["products"].createOrReplaceTempView("product_master")
    layout = Layout(
        format="json",
        formats={
            "customers": "csv",
            "deposit_balances": "csv",
            "deposit_accounts": "parquet",
            "products": "table",
        },
        tables={"customers": "crm", "products": "product_master"},
        columns={"customers": {"risk_score": "score"}},
        options={"customers": {"sep": ";"}},
    )
    result_df = discover_jobs()["customer_segments"](
        spark, to_remote_path(tmp_path), Settings(layout=layout)
    )
    assert_matches_spec(result_df, "customer_segments", awkward_bank)


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("csv", CSV_WRITE_OPTIONS),
        ("csv", CSV_WRITE_OPTIONS | {"compression": "gzip"}),
        ("json", {}),
    ],
)
def test_text_formats_round_trip_all_values(spark, tmp_path, file_format, options):
    amounts = [
        None,
        Decimal("99999999999999999.99"),
        Decimal("-12345678901234567.01"),
        Decimal("0.10"),
    ]
    values = list(product(NAMES, amounts, [None, date(1900, 1, 1), date(9999, 12, 31)]))
    source_df = spark.createDataFrame(
        values * 2, f"name string, amount {AMOUNT_TYPE}, opened date"
    )
    source_df.write.save(str(tmp_path / "export"), file_format, **options)
    result_df = read_text_table(
        spark, str(tmp_path / "export"), file_format, dict(source_df.dtypes)
    ).select(source_df.columns)
    assert (result_df.dtypes, rows(result_df)) == (source_df.dtypes, rows(source_df))


def test_windows_csv_preserves_embedded_line_breaks(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        '﻿id,name\r\n 1,"a\r\nb\nc"\r\n"",""\r\n3,\r\n'.encode()
    )
    result_df = read_text_table(
        spark, str(tmp_path / "export.csv"), "csv", {"id": "int"}
    )
    assert rows(result_df, "id", "name") == [(None, ""), (1, "a\r\nb\nc"), (3, None)]


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        (AMOUNT_TYPE, "1.005"),
        (AMOUNT_TYPE, "1e17"),
        ("int", "1.5"),
        ("int", "3000000000"),
        ("date", "2025"),
    ],
)
@pytest.mark.parametrize(
    ("file_format", "content"), [("csv", "v\n{}\n"), ("json", '{{"v": {}}}\n')]
)
def test_lossy_or_invalid_cast_raises_instead_of_rounding(
    spark, tmp_path, kind, text, file_format, content
):
    (tmp_path / "export").write_text(content.format(text))
    with pytest.raises(
        Exception, match=f"table ledger: column v holds '{text}', expected .*export"
    ):
        read_text_table(
            spark, str(tmp_path / "export"), file_format, {"v": kind}, "ledger"
        ).collect()


@pytest.mark.parametrize(
    ("file_format", "content"),
    [("csv", "product_code\n1\n"), ("json", '{"product_code": 1}\n')],
)
def test_missing_export_column_raises_schema_error(
    spark, tmp_path, file_format, content
):
    (tmp_path / f"products.{file_format}").write_text(content)
    with pytest.raises(
        SchemaError, match="table products: column product_group is missing"
    ):
        Bank(spark, str(tmp_path), Layout(file_format)).tables("products")


def test_rejects_csv_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_text_table(spark, str(tmp_path), "csv", {}).collect()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_empty_export_loads_as_empty_table(spark, tmp_path, file_format):
    (tmp_path / f"products.{file_format}").touch()
    assert Bank(spark, str(tmp_path), Layout(file_format))["products"].count() == 0
