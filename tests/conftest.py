"""Shared fixtures: the Spark session, sample tables and synthetic exports."""

import os
from pathlib import Path

import pytest

from chainfold.session import build_session
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store
from tests.made_up import EdgeCaseRowGenerator, write_export

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            f" -Dderby.system.home={base_dir}",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample exports", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(samples, tmp_path_factory) -> str:
    template_dir = samples / "sf0.001"
    tables = EdgeCaseRowGenerator(template_dir, seed=1).tables()
    return str(write_export(tmp_path_factory.mktemp("odd"), template_dir, tables))


@pytest.fixture(scope="session")
def empty_export(samples, tmp_path_factory) -> str:
    return str(write_export(tmp_path_factory.mktemp("empty"), samples / "sf0.001", {}))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), bucket_blocks=100)
