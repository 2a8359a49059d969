"""Fixtures that locate the recorded corpus and reduce shuffle partitions for small test tables."""

import os

import pytest

from floodgauge.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the directory of a 1,000-document corpus with pages, labels and embeddings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
