"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.session import build_session


def data_dir(sf: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session(
        "local[8]",
        "ledgerline-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return data_dir(os.environ.get("TEST_SF", "sf0.001"))
