"""Sample, edge-case and empty document fixtures that every operator must handle."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_rows(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
