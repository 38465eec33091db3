import os
import tempfile

import pytest

from basketlens.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketlens-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="basketlens-case-")
