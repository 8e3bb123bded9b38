import os
from functools import partial

import pytest

from rollbook.session import build_session
from tests.books import write_book
from tests.odd_book import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rollbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_book(samples):
    """Return the path to a sample book of about 800 loans."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_book(samples):
    """Return the path to a sample book of about 8,000 loans, enough to evaluate the models."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory, odd_rows):
    return write_book(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def book(tmp_path):
    """Return a factory that writes the given tables as a loan book and returns its path."""
    return partial(write_book, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def output(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
