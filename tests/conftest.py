import os
import tempfile

import pytest

from salesstar.session import build_session


def data_dir(name: str) -> str:
    """A delivered data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="salesstar-test-warehouse-")
    session = build_session("local[*]", shuffle_partitions=8, app_name="salesstar-tests",
                            extra={"spark.sql.warehouse.dir": warehouse})
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesstar-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="salesstar-test-")
