"""The bank's input tables, validated against their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.dates import Dates
from twinledger.session import run_concurrently
from twinledger.settings import Layout
from twinledger.sources.declaration import TableDeclaration, SchemaError
from twinledger.sources.schemas import BOOKS, REPORT_COLUMNS, TABLE_SCHEMAS
from twinledger.sources.tables import (
    CatalogTable,
    FileTable,
    DataFrameTable,
    InputTable,
)
from twinledger.sources.text import TEXT_FORMATS, read_text_table

# A folder, a catalog namespace, or a mapping of table names to DataFrames.
Location = str | Mapping[str, DataFrame]

_COLUMNAR_FORMATS = ("parquet", "orc")


class Bank:
    """The input tables at one location, loaded lazily and reused by every step of a run.

    With `segmentation_only`, columns used only by reports and feeds are neither required nor read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        layout: Layout | None = None,
        segmentation_only: bool = False,
    ):
        self.spark = spark
        self._location = location
        self._layout = layout or Layout()
        self._unused = REPORT_COLUMNS if segmentation_only else frozenset()
        self._sources: dict[str, InputTable] = {}
        self._opened: dict[str, DataFrame] = {}
        self._feeds: dict[str, FileTable] = {}
        _require_known_columns(self._layout)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._source(name).read()
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, running file listing and schema validation concurrently."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )
        return [self._opened[name] for name in names]

    def balances(self, book: str) -> InputTable:
        """Return a book's balance table, whose partitions can be listed without reading any data."""
        return self._source(f"{book}_balances")

    def register(self, books: Sequence[str] = BOOKS) -> DataFrame:
        """Return the account rows of the given books, with a `book` column."""
        return self._stack(
            "accounts", books, self.tables(*(f"{book}_accounts" for book in books))
        )

    def ledger(
        self, books: Sequence[str] = BOOKS, dates: Dates | None = None
    ) -> DataFrame:
        """Return the balance rows of the given books, with a `book` column, optionally filtered to `dates`."""
        return self._stack(
            "balances",
            books,
            run_concurrently(
                self.spark, lambda book: self.balances(book).read(dates), books
            ),
        )

    def feed(self, books: Sequence[str], max_batch_bytes: int) -> DataFrame:
        """Return `ledger` as a streaming DataFrame over the files arriving in the balance tables."""
        feeds = {book: self.balances(book) for book in books}
        if not all(isinstance(table, FileTable) for table in feeds.values()):
            raise ValueError("feeds are read from Parquet or ORC files")
        self._feeds |= feeds
        self.check_feeds()
        return self._stack(
            "balances",
            books,
            [table.stream(max_batch_bytes) for table in feeds.values()],
        )

    def check_feeds(self) -> None:
        """Validate the files added to the open feeds since the last check."""
        for table in self._feeds.values():
            table.check_arrivals()

    def _source(self, name: str) -> InputTable:
        return self._sources.get(name) or self._sources.setdefault(
            name, self._locate(name)
        )

    def _locate(self, name: str) -> InputTable:
        spark, layout = self.spark, self._layout
        declaration = TableDeclaration(
            name, self._declared(name), layout.columns.get(name, {})
        )
        if isinstance(self._location, Mapping):
            if (source_df := self._location.get(layout.tables.get(name, name))) is None:
                raise declaration.error(
                    f"not among the tables given: {', '.join(self._location)}"
                )
            return DataFrameTable(spark, declaration, lambda: source_df)
        source_format = layout.formats.get(name, layout.format)
        options = layout.options.get(name, {})
        if source_format == "table":
            namespace = f"{self._location}." if layout.format == "table" else ""
            return CatalogTable(
                spark, declaration, namespace + layout.tables.get(name, name)
            )
        path = f"{self._location}/{layout.tables.get(name, f'{name}.{source_format}')}"
        if source_format in _COLUMNAR_FORMATS:
            return FileTable(spark, declaration, path, source_format, **options)
        if source_format in TEXT_FORMATS:
            read_table = partial(
                read_text_table,
                spark,
                path,
                source_format,
                declaration.stored_types(),
                name,
                **options,
            )
        else:
            read_table = partial(spark.read.load, path, source_format, **options)
        return DataFrameTable(spark, declaration, read_table)

    def _declared(self, name: str) -> dict[str, str]:
        return {
            column: dtype
            for column, dtype in TABLE_SCHEMAS[name].items()
            if column not in self._unused
        }

    def _stack(
        self, suffix: str, books: Sequence[str], dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Union the books using the loan schema, which is a superset of the deposit schema."""
        target_schema = self._declared(f"loan_{suffix}")

        def align_schema(book: str, df: DataFrame) -> DataFrame:
            book_schema = TABLE_SCHEMAS[f"{book}_{suffix}"]
            select_exprs = (
                name if name in book_schema else f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in target_schema.items()
            )
            return df.selectExpr(f"'{book}' AS book", *select_exprs)

        return reduce(DataFrame.union, map(align_schema, books, dfs))


def _require_known_columns(layout: Layout) -> None:
    """Reject mappings for unknown columns, since a typo would silently fall back to a same-named source column."""
    for table, columns in layout.columns.items():
        if unknown_columns := sorted(set(columns) - set(TABLE_SCHEMAS.get(table, ()))):
            raise SchemaError(
                f"table {table}: column {', '.join(unknown_columns)} is mapped, but is not one of its columns"
            )
