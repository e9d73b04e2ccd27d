"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from keytrail.session import build_session
from keytrail.sources.tables import Tables
from tests import samples

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test. Passing None unsets the key."""
    original_conf = {}

    def set_conf(name, value):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        set_conf(name, value)

    yield override_conf
    for name, value in reversed(original_conf.items()):
        set_conf(name, value)


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the e-commerce dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small synthetic edge-case tables with ties, duplicates, nulls and malformed values."""
    hits = samples.make_edge_case_hits()
    files = samples.make_edge_case_files(hits)
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"),
        hits,
        files,
        samples.make_edge_case_notices(files),
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="session")
def parser(odd):
    return odd.parser
