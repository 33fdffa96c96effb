"""Discover each book's snapshot dates from the cheapest reliable source.

Partition names are tried first, then file footers, with a single scan of the date column as the fallback.
"""

from datetime import date
from functools import cached_property

from twinledger.operators import calendar
from twinledger.sources.bank import Bank
from twinledger.sources.schemas import BOOKS


class SnapshotCalendar:
    """Cached lookups of a bank's snapshot dates.

    A partition can exist but be empty, so it is checked for rows, though only when a result depends on it.
    """

    def __init__(self, bank: Bank):
        self._bank = bank
        self._dates: dict[str, list[date]] = {}
        self._has_rows: dict[tuple[str, date], bool] = {}

    def of_book(self, book: str) -> list[date]:
        """Return all snapshot dates for a book in ascending order."""
        if (
            book not in self._dates
            and (known_dates := self._bank.balances(book).all_dates()) is not None
        ):
            self._dates[book] = known_dates
        self._scan(book)
        return self._dates[book]

    def was_taken(self, book: str, day: date) -> bool:
        if book in self._dates:
            return day in self._dates[book]
        if (book, day) not in self._has_rows:
            self._has_rows[book, day] = (
                not self._bank.balances(book).read([day]).isEmpty()
            )
        return self._has_rows[book, day]

    def latest(self, book: str) -> date | None:
        """Return a book's latest snapshot date."""
        return next(
            (
                day
                for day in reversed(self._possible_lasts[book])
                if self.was_taken(book, day)
            ),
            None,
        )

    def reached_by_both(self) -> date | None:
        """Return the earlier of the two books' latest snapshot dates, ignoring empty books.

        The more up-to-date book only needs one non-empty snapshot on or after that date, so its newer partitions are not read.
        """
        candidates = dict(self._possible_lasts)
        while candidates := {
            book: dates for book, dates in candidates.items() if dates
        }:
            day = min(dates[-1] for dates in candidates.values())
            for book, dates in candidates.items():
                if not any(
                    self.was_taken(book, candidate)
                    for candidate in dates
                    if candidate >= day
                ):
                    candidates[book] = [
                        candidate for candidate in dates if candidate < day
                    ]
                    break
            else:
                return day
        return None

    def last_in_common(self, max_date: date) -> date | None:
        """Return the latest snapshot date common to both books, on or before `max_date`."""
        dates_per_book = (
            self._bank.balances(book).partitions or self.of_book(book) for book in BOOKS
        )
        common_dates = sorted(
            (
                day
                for day in set.intersection(*map(set, dates_per_book))
                if day <= max_date
            ),
            reverse=True,
        )
        return next(
            (
                day
                for day in common_dates
                if all(self.was_taken(book, day) for book in BOOKS)
            ),
            None,
        )

    @cached_property
    def _unpartitioned(self) -> list[str]:
        """The unpartitioned books. Their tables must be loaded in full, so they are loaded concurrently."""
        books = [book for book in BOOKS if self._bank.balances(book).partitions is None]
        self._bank.tables(*(f"{book}_balances" for book in books))
        return books

    @cached_property
    def _possible_lasts(self) -> dict[str, list[date]]:
        """Candidates for each book's latest snapshot date, in ascending order."""
        candidates = {
            book: list(self._bank.balances(book).partitions or ()) for book in BOOKS
        }
        for book in self._unpartitioned:
            if book not in self._dates and (
                day := self._bank.balances(book).latest_date()
            ):
                candidates[book], self._has_rows[book, day] = [day], True
        self._scan(*(book for book in self._unpartitioned if not candidates[book]))
        return {
            book: self._dates.get(book, dates) for book, dates in candidates.items()
        }

    def _scan(self, *books: str) -> None:
        """Scan the date column of the given books in a single job, skipping those whose dates are already cached."""
        if tables := {
            book: self._bank[f"{book}_balances"]
            for book in books
            if book not in self._dates
        }:
            self._dates |= {
                book: list(counts)
                for book, counts in calendar.rows_by_date(tables).items()
            }
