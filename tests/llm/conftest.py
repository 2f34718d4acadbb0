"""Fixtures for the corpus tests."""

import pytest

from tests.building import configured
from tickloom.llm.batches import BATCH_BYTES


@pytest.fixture(autouse=True)
def several_batches(spark):
    """Split even small tables into multiple batches, using few shuffle partitions."""
    with configured(
        spark, {BATCH_BYTES.key: "100000", "spark.sql.shuffle.partitions": "3"}
    ):
        yield
