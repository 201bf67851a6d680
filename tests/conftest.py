from __future__ import annotations

import os
from pathlib import Path

import pytest

from claimloom.session import changed_settings, create_local_session
from claimloom.sources.store import TableStore
from tests.messy_claims import generate_messy_tables
from tests.support import NO_BROADCAST_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_local_session(
        min(os.cpu_count(), 8), {"spark.sql.shuffle.partitions": "4", **dir_settings}
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate data too large to fit in executor memory."""
    with changed_settings(spark, NO_BROADCAST_SETTINGS):
        yield
