"""Shared Spark session for the tests (local, UTC, few shuffle partitions)."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from campusflow.session import build_session

    session = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir

    return data_dir("sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's outputs."""
    return str(tmp_path)
