"""Distributed schema validation for every Parquet or ORC file in a table, on any storage Spark can read.

By default, Spark infers the schema from a single file. It then reads a column missing from another file as nulls,
and an integer stored in a date column as a date. Two passes over the footers catch both problems, regardless of
the file count. The first merges the schemas, which fails on conflicting types. The second assigns each column a
sentinel default value and filters on it. Column statistics let Spark skip valid files, so it only scans files in
which a column is missing or has an unreadable type.
"""

import re
from collections.abc import Sequence
from decimal import Decimal
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, url_decode, when
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from twinledger.sources.declaration import (
    MISSING_TABLE,
    TableDeclaration,
    quote_identifier,
)
from twinledger.sources.files import list_input_files, literal

# A sentinel value for each type, outside the range of any real data.
_SENTINEL_VALUES = {
    "tinyint": 7 - 2**7,
    "smallint": 7 - 2**15,
    "int": 7 - 2**31,
    "bigint": 7 - 2**63,
    "float": -3.3e38,
    "double": -1.7e308,
    "string": "\U0010ffff absent",
    "date": "+99999-01-01",
    "timestamp": "+99999-01-01",
    "timestamp_ntz": "+99999-01-01",
}
# Extract the unreadable file or the two conflicting schemas from Spark error messages.
_FAILED_FILE_PATTERN = re.compile(
    r"while reading file (.+?)\. (.*?)(?:\. |\s*SQLSTATE)"
)
_CONFLICTING_SCHEMA_PATTERN = re.compile(r'^"(STRUCT<.*>)"', re.MULTILINE)


class ValidatingFileReader:
    """Reads and validates a table's files and folders. `options`, including the format, go to the Spark reader."""

    def __init__(
        self, spark: SparkSession, declaration: TableDeclaration, **options: str
    ):
        self._spark = spark
        self._declaration = declaration
        self._options = options

    def open(self, paths: Sequence[str]) -> DataFrame | None:
        """Return the raw data, or None if there are no files. Raise `SchemaError` naming an invalid file and column."""
        try:
            return self._checked(list(paths))
        except Py4JJavaError as error:
            if not (match := _FAILED_FILE_PATTERN.search(str(error))):
                raise
            file, reason = match.groups()
            if "CANNOT_READ_FILE_FOOTER" not in str(error):
                self._inspect(file := unquote(file))
            raise self._declaration.error(
                reason or "a file cannot be read", file
            ) from error
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _checked(self, paths: list[str]) -> DataFrame:
        variant_dfs = self._merged(paths)
        raw_df = variant_dfs[0] if len(variant_dfs) == 1 else self._load(paths)
        files = list_input_files(raw_df)
        if self._declaration.faults(raw_df):
            self._inspect(files[0])
        if len(files) > 1:
            validated_files = []
            while candidate_file := self._first_with_a_gap(
                paths, raw_df, validated_files
            ):
                self._inspect(candidate_file)
                validated_files.append(candidate_file)
            if self._is_mistyped(variant_dfs):
                self._inspect(self._first_mistyped(files))
        return raw_df

    def _merged(self, paths: list[str]) -> list[DataFrame]:
        """Read with schema merging. If the merge fails, return two empty DataFrames with the conflicting schemas."""
        try:
            return [self._load(paths, mergeSchema=True)]
        except Py4JJavaError as error:
            if not (schemas := _CONFLICTING_SCHEMA_PATTERN.findall(str(error))):
                raise
            return [self._spark.createDataFrame([], schema) for schema in schemas[:2]]

    def _first_with_a_gap(
        self, paths: list[str], raw_df: DataFrame, validated_files: Sequence[str]
    ) -> str | None:
        """Return the first unvalidated file that yields a sentinel default, which indicates a missing column."""
        input_types = self._declaration.inputs(raw_df)
        fields = StructType.fromDDL(
            ", ".join(
                f"{quote_identifier(name)} {dtype}"
                for name, dtype in input_types.items()
            )
        )
        defaults = [
            (field, value)
            for field in fields
            if (value := _sentinel_sql(field.dataType))
        ]
        if not defaults:
            return None
        schema = StructType(
            [
                StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": value})
                for f, value in defaults
            ]
        )
        sentinel_df = self._load(paths, schema=schema).filter(
            " OR ".join(f"{quote_identifier(f.name)} = {v}" for f, v in defaults)
        )
        path_col = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return sentinel_df.agg(
            F.min(when(~path_col.isin(list(validated_files)), path_col))
        ).first()[0]

    def _first_mistyped(self, files: Sequence[str]) -> str:
        """Binary search for a file with a wrong but readable column type, such as an int in a date column."""
        while len(files) > 1:
            left = files[: len(files) // 2]
            right = files[len(files) // 2 :]
            files = (
                left
                if self._is_mistyped(self._merged([*map(literal, left)]))
                else right
            )
        return files[0]

    def _is_mistyped(self, variant_dfs: Sequence[DataFrame]) -> bool:
        """Return whether any schema variant has a type mismatch. Conflicts in unused columns are allowed."""
        return any(
            actual != MISSING_TABLE
            for df in variant_dfs
            for actual in self._declaration.faults(df).values()
        )

    def _inspect(self, file: str) -> None:
        self._declaration.conform(self._load([literal(file)]), file)

    def _load(self, paths: list[str], **overrides) -> DataFrame:
        return self._spark.read.load(paths, **self._options | overrides)


def _sentinel_sql(dtype: DataType) -> str | None:
    value = _SENTINEL_VALUES.get(dtype.simpleString())
    if isinstance(dtype, DecimalType):
        value = Decimal(f"{7 - 10**dtype.precision}e-{dtype.scale}")
    return None if value is None else f"CAST('{value}' AS {dtype.simpleString()})"
