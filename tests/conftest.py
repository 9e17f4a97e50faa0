from collections.abc import Iterator
from contextlib import chdir
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import build_edge_case_tables, write_tables
from tillhouse.session import build_session
from tillhouse.sources.literals import literal_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start in an empty directory so workers cannot import the package, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("work")):
        session = build_session("tillhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
