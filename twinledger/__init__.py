"""Customer segmentation and portfolio reporting for a bank's deposit and loan books, on Spark."""

from twinledger.session import build_session
from twinledger.settings import CarePolicy, FeedPolicy, Layout, Settings, Thresholds
from twinledger.sources.scratch import delivery

__all__ = [
    "CarePolicy",
    "FeedPolicy",
    "Layout",
    "Settings",
    "Thresholds",
    "build_session",
    "delivery",
]
