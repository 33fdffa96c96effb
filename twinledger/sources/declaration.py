"""Schema validation and source column mapping for input tables."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from twinledger.sources.schemas import Schema

MISSING_TABLE = "missing"

_IDENTIFIER_PATTERN = re.compile(r"`((?:[^`]|``)+)`|([^\W\d]\w*)")


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return f"`{name.replace('`', '``')}`"


@dataclass(frozen=True)
class TableDeclaration:
    """A table's required `columns`. `sources` maps renamed or derived columns to their SQL expressions."""

    table: str
    columns: Schema
    sources: Mapping[str, str] = field(default_factory=dict)

    def source(self, column: str) -> str:
        return self.sources.get(column, column)

    def stored_name(self, column: str) -> str | None:
        """Return the source column that maps directly to `column`, or None if it is derived from an expression."""
        match = _IDENTIFIER_PATTERN.fullmatch(self.source(column).strip())
        return match and _unquote_identifier(match)

    def stored_types(self) -> dict[str, str]:
        """Return the expected types of the directly mapped source columns."""
        return {
            source_name: dtype
            for column, dtype in self.columns.items()
            if (source_name := self.stored_name(column))
        }

    def inputs(self, source_df: DataFrame) -> dict[str, str]:
        """Return the source columns to read, with their types. Columns used only in expressions keep their source type."""
        expected_types = self.stored_types()
        referenced_names = {
            _unquote_identifier(match).lower()
            for column in self.columns
            for match in _IDENTIFIER_PATTERN.finditer(self.source(column))
        }
        referenced_names -= set(map(str.lower, expected_types))
        return expected_types | {
            name: dtype
            for name, dtype in source_df.dtypes
            if name.lower() in referenced_names
        }

    def faults(self, source_df: DataFrame) -> dict[str, str]:
        """Map each column that fails validation to its actual type, or to the reason it cannot be resolved."""
        actual_types = {
            column: self._type_in(source_df, column) for column in self.columns
        }
        return {
            column: dtype
            for column, dtype in actual_types.items()
            if dtype != self.columns[column]
        }

    def conform(self, source_df: DataFrame, file: str = "") -> DataFrame:
        """Validate the schema and select the declared columns. No implicit casts are applied."""
        if mismatches := self.faults(source_df):
            raise self.error(
                "; ".join(
                    self._complaint(*mismatch) for mismatch in mismatches.items()
                ),
                file,
            )
        select_exprs = (
            f"{self.sources[column]} AS {column}" if column in self.sources else column
            for column in self.columns
        )
        return source_df.selectExpr(*select_exprs)

    def error(self, message: str, file: str = "") -> SchemaError:
        return SchemaError(f"table {self.table}: {message}{file and f' (in {file})'}")

    @contextmanager
    def naming_errors(self) -> Iterator[None]:
        """Re-raise a Spark `AnalysisException` as a `SchemaError` that includes the table name."""
        try:
            yield
        except AnalysisException as error:
            raise self.error(str(error)) from error

    def _type_in(self, source_df: DataFrame, column: str) -> str:
        if source_name := self.stored_name(column):
            matching_types = [
                dtype
                for name, dtype in source_df.dtypes
                if name.lower() == source_name.lower()
            ]
            return (
                "ambiguous"
                if len(matching_types) > 1
                else next(iter(matching_types), MISSING_TABLE)
            )
        try:
            return source_df.selectExpr(self.sources[column]).dtypes[0][1]
        except AnalysisException as error:
            return (
                MISSING_TABLE
                if "UNRESOLVED_COLUMN" in str(error)
                else f"not computable ({error.getCondition()})"
            )

    def _complaint(self, column: str, actual_type: str) -> str:
        source_suffix = (
            f" from {self.sources[column]}" if column in self.sources else ""
        )
        return f"column {column} is {actual_type}, expected {self.columns[column]}{source_suffix}"


def _unquote_identifier(match: re.Match) -> str:
    return match[2] or match[1].replace("``", "`")
