from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    build_session,
    prepare_session,
)
from tests.samples import generate_dirty_tables
from tests.support import write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        # Test inputs are too small to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session that forces small inputs through the large-scale code paths, with non-default SQL settings."""
    session = prepare_session(spark.newSession())
    for name, value in {
        HOT_KEY_ROWS.name: "15",
        BROADCAST_ROWS.name: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset with seven years of realistic transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_staging(
        tmp_path_factory.mktemp("odd"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_staging(tmp_path_factory.mktemp("empty"))
