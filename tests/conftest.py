import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from fibrelift import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": scratch})
    yield s
    s.stop()


@pytest.fixture
def default_session(spark):
    """A session in which nobody has set the number of shuffle partitions."""
    own = spark.newSession()
    own.conf.unset("spark.sql.shuffle.partitions")
    return own


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
