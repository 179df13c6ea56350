from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from wikilake.llm.tables import read_table


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(spark, sample) -> DataFrame:
    return read_table(spark, sample, "documents")
