"""Registry of all queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.segments.queries",
    "plans.segments.publishing",
    "plans.warehouse.queries",
    "plans.features.queries",
    "plans.portfolio.queries",
    "plans.profile.queries",
    "plans.risk.queries",
    "plans.care.queries",
    "plans.pages.queries",
    "plans.crm.queries",
    "plans.history.queries",
    "plans.estimates.queries",
    "plans.predictions.queries",
    "streaming.bad_debt_alerts",
    "streaming.book_totals",
    "streaming.customer_segments",
    "streaming.deposit_drop_alerts",
    "streaming.latest_balances",
    "streaming.load_monitor",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the functions with the signature `(spark, location, ...) -> DataFrame` and return them by name."""
    jobs = {}
    for module in _MODULES:
        for name, function in inspect.getmembers(
            import_module(f"twinledger.{module}"), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters)[:2] == ["spark", "location"]
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs
