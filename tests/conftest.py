"""Shared fixtures: a session-scoped SparkSession and sample tables with added edge-case rows."""

import os
from pathlib import Path

import pytest

from shelfmatch.operators.lookup import BUDGET_SETTING
from shelfmatch.session import build_session
from tests import odd_rows
from tests.support import Sample


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root, tmp_path_factory) -> Sample:
    """Provide about 1,500 labeled pairs, enough to train models on."""
    return odd_rows.copy_with_edge_cases(
        data_root / "sf0.01", tmp_path_factory.mktemp("sample")
    )


@pytest.fixture(scope="session")
def tiny(data_root, tmp_path_factory) -> Sample:
    """Provide about 150 labeled pairs, for tests that run a job several times."""
    return odd_rows.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("tiny")
    )


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of one test."""
    original_settings = {}

    def apply(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths by disabling auto-broadcast and lowering the lookup budget."""

    def apply(budget: int = 4_000) -> None:
        configure(
            {
                BUDGET_SETTING: budget,
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )

    return apply
