"""Small tables for the corpus tests; all texts in them are made up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A function that makes a table of one or a few partitions from rows and a schema."""

    def make(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return make
