from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from wikilake.operators.chunks import CHUNK_ROWS_SETTING
from wikilake.operators.keyed import BROADCAST_KEYS_SETTING
from wikilake.operators.ordered import SLICE_ROWS_SETTING
from wikilake.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "wikilake-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small data, in a non-UTC time zone."""
    session = spark.newSession()
    settings = {
        SLICE_ROWS_SETTING: "2",
        CHUNK_ROWS_SETTING: "6",
        BROADCAST_KEYS_SETTING: "0",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample wiki at scales sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])
