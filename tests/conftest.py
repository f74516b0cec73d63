"""Shared fixtures for the Spark session and the input datasets used by job tests."""

import os
from pathlib import Path

import pytest

from peermart.session import build_session
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="Comma-separated input tables: folders in TEST_DATA_DIR, 'awkward' or 'empty'.",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="Run the jobs without automatic broadcasts, and with many splits and partitions.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_tables():
    """Return the directory containing the generated tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    builders = {"awkward": samples.awkward_tables, "empty": dict}
    if request.param in builders:
        return samples.write_tables(
            tmp_path_factory.mktemp("tables"), **builders[request.param]()
        )
    return str(request.getfixturevalue("given_tables") / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Make small tables take the paths of large ones: no broadcasts, many splits and partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )


@pytest.fixture(autouse=True)
def jobs_as_if_large(request):
    if request.config.getoption("--as-if-large") and "data_dir" in request.fixturenames:
        request.getfixturevalue("as_if_large")
