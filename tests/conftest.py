"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import pytest

from orgscope.session import get_session
from reference import tables_at


@pytest.fixture(scope="session")
def spark():
    return get_session(master="local[8]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def small():
    """The smallest generated table set."""
    return tables_at("sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small table set with nulls, repeated rows and repeated keys."""
    return tables_at("odd")
