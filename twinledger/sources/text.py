"""Lossless readers for CSV and JSON Lines exports."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif, raise_error, trim, when

from twinledger.sources.declaration import quote_identifier
from twinledger.sources.schemas import Schema

TEXT_FORMATS = ("csv", "json")


def read_text_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    types: Schema,
    name: str | None = None,
    **options: str,
) -> DataFrame:
    """Read "csv" with a header row or "json" with one object per line, casting the columns listed in `types`.

    Strings keep their padding, quotes and line breaks, and account numbers keep their leading zeros. In CSV, an
    unquoted empty field is null and a quoted one is an empty string. A value that cannot be cast losslessly, such as
    an amount with three decimal places, fails the job with an error giving the table `name`, column and file.
    Malformed records also fail the job. Columns missing from the files are omitted. `options`, such as `sep` or
    `encoding`, are passed to the Spark reader.

    Multiline CSV files are not splittable, so export large tables as multiple files or pass `multiLine="false"`.
    JSON is read twice because schema inference is needed to distinguish a missing column from an all-null one.
    """
    if file_format == "csv":
        raw_df = spark.read.options(**_infer_csv_options(spark, path) | options).csv(
            path
        )
    else:
        raw_df = spark.read.options(
            **{"mode": "FAILFAST", "primitivesAsString": True} | options
        ).json(path)
    if not raw_df.columns:
        return raw_df.select(
            *(lit(None).cast(dtype).alias(column) for column, dtype in types.items())
        )
    target_types = {column.lower(): dtype for column, dtype in types.items()}
    parsed_columns = (
        _parse_column(name or path, column, target_types.get(column.lower(), "string"))
        for column in raw_df.columns
    )
    return raw_df.select(*parsed_columns)


def _infer_csv_options(spark: SparkSession, path: str) -> dict[str, object]:
    # With an explicit line separator, Spark preserves line breaks inside values.
    header = spark.read.text(path, lineSep="\n").first()
    return {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "lineSep": (
            "\r\n" if header and header.value.rstrip("\0").endswith("\r") else "\n"
        ),
        "escape": '"',
        # Use a random null marker, since the default would convert empty strings to null.
        "nullValue": uuid4().hex,
    }


def _parse_column(table_name: str, column: str, dtype: str) -> Column:
    text = col(quote_identifier(column))
    if dtype == "string":
        return text
    text = nullif(trim(text.cast("string")), lit(""))
    value = text.try_cast(dtype)
    is_valid = value.isNotNull()
    if dtype.startswith("decimal"):
        is_valid = value.cast("decimal(38,18)") == text.try_cast("decimal(38,18)")
    elif dtype == "date":
        is_valid = text.startswith(value.cast("string"))
    error_message = concat(
        lit(f"table {table_name}: column {column} holds '"),
        text,
        lit(f"', expected {dtype} (in "),
        col("_metadata.file_path"),
        lit(")"),
    )
    return (
        when(text.isNull() | is_valid, value)
        .otherwise(raise_error(error_message))
        .alias(column)
    )
