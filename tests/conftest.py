"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def _pickle_tests_by_value() -> None:
    """Ship test-defined helpers (fake clients, resources) to Python workers
    by value, so workers need not import the test package."""
    from pyspark import cloudpickle

    import tests
    cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    _pickle_tests_by_value()
    from eventlens.session import build_session
    session = build_session("local[4]", app_name="eventlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
