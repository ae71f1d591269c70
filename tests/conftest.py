"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from subscope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="subscope-test-")
    session = build_session(
        "local[4]", "subscope-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="subscope-scratch-")


def small_dirs() -> list[str]:
    """The smallest scale and the copy with nulls and repeated rows, when present."""
    root = data_root()
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
