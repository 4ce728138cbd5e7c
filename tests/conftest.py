from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from tapehouse.session import build_session
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.landing import Landing
from tests.messy_export import generate_messy_tables
from tests.support import write_export

# The tests run many short jobs, and Hadoop spawns a process for each local file they write.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism="
    + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN"),
)
SPARK_CONF = {
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
