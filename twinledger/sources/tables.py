"""Input tables backed by files, a catalog or a DataFrame, with shared schema validation."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twinledger.functions.dates import Dates, snapshot_date_filter
from twinledger.sources.declaration import TableDeclaration, quote_identifier
from twinledger.sources.file_checks import ValidatingFileReader
from twinledger.sources.files import StoragePath, list_input_files, literal
from twinledger.sources.footers import (
    create_aggregate_pushdown_session,
    read_row_group_dates,
)
from twinledger.sources.published import NULL_PARTITION, create_empty_df
from twinledger.sources.schemas import to_ddl

# Maps each snapshot date to its relative partition paths, such as "snapshot_date=2025-06-30".
Partitions = Mapping[date, Sequence[str]]


class InputTable(ABC):
    """A lazily loaded table. Subclasses expose snapshot dates when they are available without a scan."""

    def __init__(self, spark: SparkSession, declaration: TableDeclaration):
        self._spark = spark
        self._declaration = declaration

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to the given snapshot dates."""
        return (
            self._whole
            if dates is None
            else self._holding(dates).filter(snapshot_date_filter(dates))
        )

    @property
    def partitions(self) -> Partitions | None:
        """Partition paths by date, or None if not date-partitioned. No files are read, so partitions may be empty."""
        return None

    def latest_date(self) -> date | None:
        """Return the latest snapshot date of an unpartitioned table, if available from metadata."""
        return None

    def all_dates(self) -> list[date] | None:
        """Return the snapshot dates that have rows, if available from metadata."""
        return None

    @property
    @abstractmethod
    def _whole(self) -> DataFrame:
        """The full table, projected to the declared columns."""

    def _holding(self, dates: Dates) -> DataFrame:
        return self._whole


class DataFrameTable(InputTable):
    """A table backed by the DataFrame that `load_df` returns."""

    def __init__(
        self,
        spark: SparkSession,
        declaration: TableDeclaration,
        load_df: Callable[[], DataFrame],
    ):
        super().__init__(spark, declaration)
        self._stored = load_df

    @cached_property
    def _whole(self) -> DataFrame:
        with self._declaration.naming_errors():
            return self._declaration.conform(self._stored())


class CatalogTable(DataFrameTable):
    """A table or view in one of the session's catalogs. The catalog handles partition pruning."""

    def __init__(self, spark: SparkSession, declaration: TableDeclaration, name: str):
        super().__init__(spark, declaration, lambda: spark.table(name))
        self._name = name

    @cached_property
    def partitions(self) -> Partitions | None:
        try:
            partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        except AnalysisException:
            return None
        return _group_partitions_by_date(
            self._spark,
            self._declaration,
            [partition for (partition,) in partition_rows],
        )


class FileTable(InputTable):
    """A Parquet or ORC table. Lists only the requested date partitions and validates every file in them."""

    def __init__(
        self,
        spark: SparkSession,
        declaration: TableDeclaration,
        path: str,
        file_format: str,
        **options: str,
    ):
        super().__init__(spark, declaration)
        self._root = StoragePath(spark, path)
        self._options = {"format": file_format, **options}
        if self._root.exists() and not self._root.is_file():
            self._options["basePath"] = path
        self._files = ValidatingFileReader(spark, declaration, **self._options)
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._checked_arrivals: set[str] = set()

    @cached_property
    def partitions(self) -> Partitions | None:
        """Discover partitions level by level until the snapshot date can be derived from their paths."""
        pattern = "[!.]*=*"
        while folders := self._root.glob(pattern):
            if (
                by_date := _group_partitions_by_date(
                    self._spark, self._declaration, folders
                )
            ) is not None:
                return by_date
            pattern += "/[!.]*=*"
        return None

    def latest_date(self) -> date | None:
        if not (column := self._date_in_many_files()):
            return None
        footer_max = (
            self._footers(column, ignoreCorruptFiles=True)
            .agg(F.max(quote_identifier(column)))
            .first()[0]
        )
        # The footer query ignores files without statistics. Predicate pushdown limits this scan to those files.
        newer_df = (
            self._whole.filter(col("snapshot_date") > footer_max)
            if footer_max
            else self._whole
        )
        return newer_df.agg(F.max("snapshot_date")).first()[0] or footer_max

    def all_dates(self) -> list[date] | None:
        if not (column := self._date_in_many_files()):
            return None
        if self.partitions is not None:
            counts = (
                self._footers(column)
                .groupBy(quote_identifier(column))
                .count()
                .collect()
            )
            return sorted(day for day, row_count in counts if day and row_count)
        if self._options["format"] == "parquet":
            return read_row_group_dates(
                self._spark, list_input_files(self._whole), column
            )
        return None

    def stream(self, max_batch_bytes: int) -> DataFrame:
        """Return a streaming DataFrame over the table's files, projected to the declared columns."""
        path = self._root.location
        if self._root.is_file():
            # Spark's file stream source requires a folder or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self._spark.readStream.schema(self._listed().schema)
        return self._declaration.conform(
            reader.load(path, maxBytesPerTrigger=max_batch_bytes, **self._options)
        )

    def check_arrivals(self) -> None:
        """Validate the files added since the last call."""
        with self._declaration.naming_errors():
            if (
                new_files := set(list_input_files(self._listed()))
                - self._checked_arrivals
            ):
                self._files.open(
                    [*map(literal, sorted(new_files))]
                    if self._checked_arrivals
                    else [self._root.location]
                )
        self._checked_arrivals |= new_files

    @cached_property
    def _whole(self) -> DataFrame:
        return self._open((self._root.location,))

    def _holding(self, dates: Dates) -> DataFrame:
        if self.partitions is None:
            return self._whole
        folders = {folder for day in dates for folder in self.partitions.get(day, ())}
        return self._open(
            tuple(
                literal(f"{self._root.location}/{folder}") for folder in sorted(folders)
            )
        )

    def _open(self, paths: tuple[str, ...]) -> DataFrame:
        """List and validate `paths` once, so every step of a run reads the same validated files."""
        if paths not in self._opened:
            with self._declaration.naming_errors():
                raw_df = self._files.open(paths) if paths else None
            declaration = self._declaration
            self._opened[paths] = (
                create_empty_df(self._spark, declaration.columns)
                if raw_df is None
                else declaration.conform(raw_df)
            )
        return self._opened[paths]

    def _listed(self) -> DataFrame:
        # With column mappings, the source schema has to be inferred from the files.
        schema = (
            None if self._declaration.sources else to_ddl(self._declaration.columns)
        )
        return self._spark.read.load(
            self._root.location, schema=schema, **self._options
        )

    def _date_in_many_files(self) -> str | None:
        """Return the source column for the snapshot date if the table has multiple files.

        Scanning a single file is faster than querying its footer.
        """
        return (
            self._declaration.stored_name("snapshot_date")
            if len(list_input_files(self._whole)) > 1
            else None
        )

    def _footers(self, column: str, **options: object) -> DataFrame:
        reader = create_aggregate_pushdown_session(self._spark).read.schema(
            f"{quote_identifier(column)} date"
        )
        return reader.load(self._root.location, **self._options | options)


def _group_partitions_by_date(
    spark: SparkSession, declaration: TableDeclaration, partitions: Sequence[str]
) -> Partitions | None:
    """Group partitions by the snapshot date derived from their paths. Return None if it cannot be derived."""

    def parse_partition_spec(partition: str) -> dict[str, str | None]:
        pairs = (map(unquote, level.split("=", 1)) for level in partition.split("/"))
        return {key: None if value == NULL_PARTITION else value for key, value in pairs}

    specs = [*map(parse_partition_spec, partitions)]
    if not specs:
        return None
    specs_df = spark.createDataFrame(
        pa.Table.from_pylist(specs, pa.schema(dict.fromkeys(specs[0], pa.string())))
    )
    date_expr = declaration.source("snapshot_date")
    try:
        date_rows = specs_df.selectExpr(
            f"try_cast({date_expr} AS date)", f"({date_expr}) IS NULL"
        ).collect()
    except AnalysisException:
        return None
    by_date = defaultdict(list)
    for partition, (day, is_null) in zip(partitions, date_rows, strict=True):
        if not is_null:
            by_date[day].append(partition)
    return None if None in by_date else dict(sorted(by_date.items()))
