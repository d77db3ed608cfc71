import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    from jobtide.session import build_session
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("jobtide-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
