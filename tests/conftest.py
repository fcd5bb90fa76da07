"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from filmroom.session import build_session
from filmroom.sources.tables import Tables
from tests import awkward_tables
from tests.brute_force import BruteForce


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="sets of tables to run the queries on: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(given_dir, tmp_path_factory) -> str:
    return awkward_tables.write(
        given_dir / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def data_dir(request, given_dir, awkward_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return awkward_tables.write(
            given_dir / "sf0.001", tmp_path_factory.mktemp("empty"), empty=True
        )
    return awkward_dir if request.param == "awkward" else str(given_dir / request.param)


@pytest.fixture(scope="session")
def brute(data_dir) -> BruteForce:
    return BruteForce(data_dir)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the query plans used for large inputs and disable automatic broadcast joins."""
    monkeypatch.setattr("filmroom.operators.sizing.SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr("filmroom.operators.sizing.SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr("filmroom.operators.ordering.ONE_LEVEL_BYTES", 0)
    monkeypatch.setattr("filmroom.operators.links.PRUNED_ARCHIVE_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def saturated_filters(monkeypatch):
    """Simulate saturated Bloom filters, which hold so many keys that every row passes."""
    monkeypatch.setattr(
        "filmroom.operators.joins.KeyFilter.maybe_in", lambda self, df, key: df
    )


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
