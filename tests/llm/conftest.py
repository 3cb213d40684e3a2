"""Small tables of documents made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, shard string, slot int, entity string"


@pytest.fixture
def documents(spark):
    """Build documents from (id, text) pairs, with extra columns whose names operators use inside."""
    return lambda rows: spark.createDataFrame([(i, t, "x", None, None) for i, t in rows], SCHEMA)
