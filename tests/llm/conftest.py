"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.documents import (
    EDGE_CASE_ROWS,
    read_rows,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_rows(data_dir: str) -> list[tuple]:
    return read_rows(data_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    """Return documents with nulls, empty and long texts, duplicate IDs and rows, and conflicting column names."""
    return add_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def nothing(spark: SparkSession) -> DataFrame:
    return table(spark, [])
