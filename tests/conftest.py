"""Shared fixtures: one local Spark session for the whole run and the test-data folder."""

from __future__ import annotations

import os

import pytest

from sensorlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "sensorlens-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
