import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from langpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="langpulse-tests-")
    s = build_session("tests", master="local[4]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)
