"""Fixtures that make small tables cross batch boundaries the way large ones do."""

import pytest

from tests.support.settings import with_settings


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups and runs of rows span multiple batches."""
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
