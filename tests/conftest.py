import os

import pytest

from barcast import build_session
from tests import odd_tables
from tests.support import SMALL_DATA_JVM_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **SMALL_DATA_JVM_CONF}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with enough rows to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Sample tables with over 50,000 training rows, enough to detect weak signals."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    """The smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Small tables with many edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Tables that are all empty except for the saved models."""
    tables = {table: [] for table in odd_tables.build_tables()} | odd_tables.models()
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
