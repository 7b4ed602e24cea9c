"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest

from equirank.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, sample_dir, session_settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="which sample tables to test with"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        4, {"spark.log.level": "ERROR", "spark.driver.memory": "4g"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    return sample_dir(request.config.getoption("--scale", "sf0.001"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
