import os
from pathlib import Path

import pytest

from tests import banks
from tests.support import write_bank
from twinledger import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    # Mount the local disk under a scheme that only Spark's Hadoop file systems resolve: see `support.to_remote_path`.
    session._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.linkFallback", "file:///"
    )
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def tiny_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("tiny"), **banks.tiny())


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("awkward"), **banks.awkward())


@pytest.fixture(scope="session")
def bank_without_balances(tmp_path_factory) -> str:
    tables = banks.awkward() | {"deposit_balances": [], "loan_balances": []}
    return write_bank(tmp_path_factory.mktemp("unreported"), **tables)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty"))
