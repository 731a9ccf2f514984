"""Shared fixtures for the corpus tests."""

import pytest

from gaugewell.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.corpora import END_ID


@pytest.fixture(autouse=True)
def many_tasks_and_batches(spark):
    """Keep small inputs split across partitions and Arrow batches to expose boundary bugs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "61",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, default_tokenizer_file(), END_ID)
