"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the input tables for each scale factor."""

import os
from pathlib import Path

import pytest

from sluicebox.operators.lookups import BROADCAST_BYTES_CONF
from sluicebox.session import build_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Use four threads and retry failed tasks once.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Return the path to the dataset with extra nulls and duplicates if present, else the standard one of that size."""
    dirty_data_dir = data_root / "odd"
    return str(dirty_data_dir if dirty_data_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark configs for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test with the default broadcast threshold, and with one low enough to make almost every join shuffle."""
    if request.param == "shuffle":
        configure(BROADCAST_BYTES_CONF, 150)
