"""Shared Spark session and dataset fixtures."""

import contextlib
import os
from functools import cache
from pathlib import Path

import pytest

from railweave.config import DEFAULTS
from railweave.network import RailNetwork
from railweave.session import create_session
from tests.datasets import write_empty_tables, write_dirty_tables


def dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start from a temp directory so that, as on a cluster, Python workers cannot import the library.
    with contextlib.chdir(tmp_path_factory.mktemp("executors")):
        session = create_session(options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    return write_dirty_tables(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def shared_networks():
    """Cache one network per data directory so queries reuse its stations and calls, as in a user's session."""
    open_uncached = RailNetwork.open
    open_cached = cache(open_uncached)

    def open_network(spark, data_dir, settings=DEFAULTS):
        return (
            open_cached(spark, data_dir)
            if settings is DEFAULTS
            else open_uncached(spark, data_dir, settings)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RailNetwork, "open", open_network)
        yield
