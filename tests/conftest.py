"""Test session: local Spark with a fresh checkpoint folder per run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fixturelens.session import build_session
    folder = tempfile.mkdtemp(prefix="fixturelens-tests-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": f"{folder}/checkpoint"})
    yield session
    session.stop()
