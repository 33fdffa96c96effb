"""Configurable settings and their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from pathlib import Path

Amount = int | Decimal


@dataclass(frozen=True)
class Thresholds:
    """Thresholds used by the segmentation rules."""

    # Exclusive lower bounds of the value bands.
    large_band: Amount = 100_000_000_000
    high_band: Amount = 10_000_000_000
    medium_band: Amount = 5_000_000_000
    low_band: Amount = 1_000_000_000
    mass_band: Amount = 100_000_000
    # Unlike the bands, this lower bound is inclusive.
    high_value_floor: Amount = 10_000_000_000

    # Deposit and loan mix, as fractions of the combined balance.
    balanced_gap: Decimal = Decimal("0.20")
    surplus_share: Decimal = Decimal("0.60")
    leverage_share: Decimal = Decimal("0.90")

    # Product depth.
    multi_min_groups: int = 3
    multi_min_products: int = 4
    single_max_products: int = 2
    shallow_max_groups: int = 2
    shallow_min_products: int = 3

    # Life cycle. A trend is the ratio of the quarterly average balance to the yearly average.
    new_days: int = 90
    forming_days: int = 365
    recent_closure_days: int = 90
    growing_trend: Decimal = Decimal("1.20")
    stable_trend: Decimal = Decimal("0.85")
    shrinking_trend: Decimal = Decimal("0.50")
    retention_trend: Decimal = Decimal("0.95")
    high_potential_trend: Decimal = Decimal("1.20")
    active_status: str = "Active"

    # Risk. The product codes identify unsecured loans.
    bad_debt_group: int = 3
    lowest_safe_score: int = 491
    unsecured_products: tuple[int, ...] = (5501, 5502, 5528, 6000, 6300)


@dataclass(frozen=True)
class CarePolicy:
    """Settings for relationship managers' call lists and the customer care page."""

    # Final segment priorities targeted by each action.
    retention: tuple[int, ...] = (6,)
    expansion: tuple[int, ...] = (7, 9, 10)
    activation: tuple[int, ...] = (11, 18)
    # These segments are included in campaigns but receive no loan offers.
    deposits_only: tuple[int, ...] = (4, 5)

    maturity_horizon_days: int = 180
    offers_per_customer: int = 3
    decliners_per_book: int = 20

    # A bundle must meet both the minimum holder count and the minimum support (share of all holders).
    bundle_min_holders: int = 5
    bundle_min_support: Decimal = Decimal("0.002")

    # Activation score.
    points_per_account: int = 10
    max_account_points: int = 40
    points_per_year: int = 6
    max_tenure_points: int = 30
    low_risk_points: int = 30


@dataclass(frozen=True)
class FeedPolicy:
    """Ingestion and alerting settings for the balance feeds."""

    # A row is late if it is loaded more than this many days after its snapshot date.
    on_time_days: int = 1

    # Alert when a deposit of at least `drop_floor` falls to `drop_to` times its previous balance.
    drop_floor: Amount = 10_000_000_000
    drop_to: Decimal = Decimal("0.90")

    # Trigger interval, e.g. "5 minutes". If unset, the stream processes the available files and stops.
    interval: str | None = None
    max_batch_bytes: int = 256 << 30
    # Number of hash buckets for tables upserted by key. Cannot be changed once a table exists.
    buckets: int = 16
    # A partition is compacted into one folder once it has accumulated this many commits.
    max_folders: int = 32


@dataclass(frozen=True)
class Layout:
    """Storage formats and name mappings for the input tables.

    `format` is "parquet", "orc", "csv", "json" or another Spark file format, or "table" for a catalog
    namespace. The other fields are keyed by canonical table name. `tables` gives the source table names, and
    `columns` maps canonical column names to SQL expressions over the source columns. `formats` overrides the
    format per table; a catalog table in a file-based layout needs its fully qualified name. `options` are
    passed to the Spark reader.
    """

    format: str = "parquet"
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


ProvisionRates = tuple[tuple[int, Decimal], ...]


@dataclass(frozen=True)
class Settings:
    """Parameters for a run. `as_of` defaults to the latest date that both the deposit and loan books have reached."""

    as_of: date | None = None
    thresholds: Thresholds = Thresholds()
    care: CarePolicy = CarePolicy()
    feeds: FeedPolicy = FeedPolicy()
    layout: Layout = field(default_factory=Layout)
    # Each rate applies from its debt group upwards; groups below the first entry need no provision.
    provision_rates: ProvisionRates = (
        (2, Decimal("0.05")),
        (3, Decimal("0.20")),
        (4, Decimal("0.50")),
        (5, Decimal("1.00")),
    )

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load overrides from a TOML file whose sections and keys match the field names."""
        overrides = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        overrides = _lists_to_tuples(overrides)
        sections = {
            "thresholds": Thresholds,
            "care": CarePolicy,
            "feeds": FeedPolicy,
            "layout": Layout,
        }
        return cls(
            **overrides
            | {
                name: section_cls(**overrides.get(name, {}))
                for name, section_cls in sections.items()
            }
        )


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_SETTINGS = Settings()
