"""Shared context for the steps of a pipeline run: source tables, settings and dates."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.dates import Dates
from twinledger.functions.features import BALANCE_COLUMNS
from twinledger.operators import calendar
from twinledger.operators.books import Books, account_balances, filter_by_accounts
from twinledger.operators.features import customer_features, holder_features
from twinledger.operators.segmentation import (
    published_rows,
    segment_customers,
    with_ratios,
)
from twinledger.plans.dates import SnapshotCalendar
from twinledger.session import run_concurrently
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.bank import Bank, Location
from twinledger.sources.schemas import BALANCE_TABLES, BOOKS

logger = logging.getLogger(__name__)

MASTER_TABLES = ("customers", "products")


class Run:
    """A single run over the bank's tables. Dates are resolved once and passed to later query plans as literals.

    Any optional `dates` argument defaults to the as-of date.
    """

    segmentation_only = False

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.bank = Bank(spark, location, settings.layout, self.segmentation_only)
        self.calendar = SnapshotCalendar(self.bank)

    @cached_property
    def as_of(self) -> date | None:
        """The configured as-of date, defaulting to the earlier of the two books' latest snapshot dates."""
        configured_date = self.settings.as_of
        if configured_date is None:
            return self.calendar.reached_by_both()
        if not any(self.calendar.was_taken(book, configured_date) for book in BOOKS):
            logger.warning(
                "neither book has a snapshot on %s, so every balance is 0",
                configured_date,
            )
        return configured_date

    def close_before(self, day: date | None) -> date | None:
        """Return the latest snapshot date common to both books before the month of `day`."""
        return day and self.calendar.last_in_common(day - timedelta(day.day))

    @cached_property
    def rows_by_date(self) -> dict[str, dict[date, int]]:
        """Row counts per snapshot date for each balance table."""
        return calendar.rows_by_date(
            dict(zip(BALANCE_TABLES, self.bank.tables(*BALANCE_TABLES), strict=True))
        )

    def dates(self, book: str) -> list[date]:
        """Return a book's snapshot dates, scanning rows only if partition paths and file footers are insufficient."""
        return self.calendar.of_book(book)

    @cached_property
    def common_dates(self) -> list[date]:
        """The snapshot dates common to both books."""
        return sorted(
            set.intersection(*map(set, run_concurrently(self.spark, self.dates, BOOKS)))
        )

    @property
    def closing_dates(self) -> list[date]:
        """The last common snapshot date of each month, up to the configured as-of date if set."""
        return calendar.month_ends(
            day for day in self.common_dates if day <= (self.settings.as_of or date.max)
        )

    def month_ends(self, book: str) -> list[date]:
        """Return a book's last snapshot date in each month."""
        return calendar.month_ends(self.dates(book))

    def snapshot(self, books: Sequence[str] = BOOKS) -> DataFrame:
        """Return the ledger rows for the as-of date."""
        return self.bank.ledger(books, [self.as_of])

    def balances(self, books: Sequence[str] = BOOKS) -> DataFrame:
        """Aggregate balances per account for the as-of date."""
        return account_balances(self.snapshot(books), [self.as_of])

    def reported(self, books: Sequence[str] = BOOKS) -> DataFrame:
        """Return the register rows for accounts in the as-of snapshot, regardless of balance."""
        return filter_by_accounts(
            self.books(books, masters=()).register, self.snapshot(books)
        )

    def books(
        self,
        books: Sequence[str] = BOOKS,
        masters: Sequence[str] = MASTER_TABLES,
        dates: Dates | None = None,
    ) -> Books:
        """Load the given books for `dates`. The required master tables are opened concurrently with date resolution."""
        return self._books(
            books, masters, lambda: self.bank.ledger(books, self._or_as_of(dates))
        )

    def history(
        self, books: Sequence[str] = BOOKS, masters: Sequence[str] = MASTER_TABLES
    ) -> Books:
        """Load the given books for all snapshot dates."""
        return self._books(books, masters, lambda: self.bank.ledger(books))

    def features(
        self, feature_names: Sequence[str], books: Sequence[str] = BOOKS
    ) -> DataFrame:
        """Compute the given features for all account holders, including those missing from the customer master."""
        inputs = self.books(
            books, ["products"] if "num_product_group" in feature_names else []
        )
        return holder_features(
            inputs, self.as_of, self.settings.thresholds, feature_names
        )

    def base(
        self,
        feature_names: Sequence[str],
        books: Sequence[str] = BOOKS,
        dates: Dates | None = None,
    ) -> DataFrame:
        """Return the customer master enriched with the given features."""
        inputs = self.books(
            books,
            MASTER_TABLES if "num_product_group" in feature_names else ["customers"],
            dates,
        )
        return customer_features(
            self.bank["customers"],
            inputs,
            self._or_as_of(dates),
            self.settings.thresholds,
            feature_names,
        )

    def valued(self, *extra_features: str) -> DataFrame:
        """Return the customer master enriched with balances, balance ratios and any extra features."""
        return with_ratios(self.base([*BALANCE_COLUMNS, *extra_features]))

    def segments(self, *extra_features: str, dates: Dates | None = None) -> DataFrame:
        """Return the segmented customer master with the features used by the rules and any extra features."""
        inputs = self.books(dates=dates)
        return segment_customers(
            self.bank["customers"],
            inputs,
            self._or_as_of(dates),
            self.settings.thresholds,
            extra_features,
        )

    def published(self, dates: Dates | None = None) -> DataFrame:
        """Return the segments projected to the published schema."""
        inputs = self.books(dates=dates)
        return published_rows(
            self.bank["customers"],
            inputs,
            self._or_as_of(dates),
            self.settings.thresholds,
        )

    def _books(
        self,
        books: Sequence[str],
        masters: Sequence[str],
        load_ledger: Callable[[], DataFrame],
    ) -> Books:
        preload_tables = partial(
            self.bank.tables, *masters, *(f"{book}_accounts" for book in books)
        )
        balances, _ = run_concurrently(
            self.spark, lambda loader: loader(), [load_ledger, preload_tables]
        )
        return Books(
            self.bank.register(books),
            balances,
            self.bank["products"] if "products" in masters else None,
        )

    def _or_as_of(self, dates: Dates | None) -> Dates:
        return [self.as_of] if dates is None else dates


class SegmentationRun(Run):
    """A pipeline run that does not require the columns used only by reports and feeds."""

    segmentation_only = True
