import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from almanac.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="almanac-tests-")
    session = build_session("local[4]", "almanac-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="almanac-test-")
