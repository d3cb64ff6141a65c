"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables are found under the folder named by the environment variable TEST_DATA_DIR, which holds
sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os

import pytest

from frugal.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session("frugal-tests", cores="*", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
