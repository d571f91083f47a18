from __future__ import annotations

import os
import tempfile

import pytest

from skyledger.session import local_session
from skyledger.sources.tables import load_tables
from tests.micro import micro_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="skyledger-tests")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def micro_root(spark) -> str:
    return write_tables(spark, micro_rows(), tempfile.mkdtemp(prefix="skyledger-micro-"))


@pytest.fixture(scope="session")
def micro(spark, micro_root):
    return load_tables(spark, micro_root)
