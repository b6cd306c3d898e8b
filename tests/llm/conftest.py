"""Shared Spark settings for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stormcell.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three shuffle partitions, enough to exercise partition boundaries while keeping task counts low."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
