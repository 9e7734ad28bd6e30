import os
import tempfile
import time

import pytest

from barlake.session import get_session

# Naive datetimes built by the tests are UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the sample tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlake-tests-")
    session = get_session("barlake-tests", master="local[4]", shuffle_partitions=4,
                          extra={"spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
                                 "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="barlake-run-")
