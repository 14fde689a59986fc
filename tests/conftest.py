"""Shared fixtures: one Spark session for all tests, and the folders of input tables."""

import os
from functools import partial

import pytest

from region_risk.jobs.workspace import Workspace
from region_risk.session import build_session
from tests.building import make_table, write_tables
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    write_with_edge_cases(small_tables, folder)
    return folder


@pytest.fixture
def table(spark):
    return partial(make_table, spark)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a predefined query on a new folder with only the given tables."""

    def run_query(query, **tables):
        return query(spark, write_tables(tmp_path_factory.mktemp("tables"), **tables))

    return run_query


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
