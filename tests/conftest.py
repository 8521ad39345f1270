"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from starloom.session import build_session
    scratch = tmp_path_factory.mktemp("spark")
    return build_session(master="local[*]", shuffle_partitions=8,
                         extra={"spark.checkpoint.dir": str(scratch / "checkpoints"),
                                "spark.sql.warehouse.dir": str(scratch / "sql-warehouse")})


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{DATA}/odd"
