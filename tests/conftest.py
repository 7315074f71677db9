"""Shared fixtures for the Spark session and the input datasets."""

import os

import pytest

from settlebook.session import build_session
from tests.support import CLUSTER_LIKE_SETTINGS
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_sample(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_sample(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(tmp_path):
    """Return the path of a store that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)
