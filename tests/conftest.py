"""Shared fixtures: one local Spark session and the data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from valuator.session import WORK_DIR_CONF, local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="valuator-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="valuator-test-ckpt-"))
    session.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="valuator-test-work-"))  # no models of earlier runs
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
