"""Fixtures for a small edge-case corpus, an empty corpus and the sample tables."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_ROWS, make_corpus


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return make_corpus(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
