import os

import pytest

from bootroom.session import build_session
from tests.hostile_tables import WRITERS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose workers start outside the repository so that, as on a cluster, they can't import it."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(tmp_path_factory.mktemp("session"))
        session = build_session(
            "bootroom-tests",
            {
                "spark.master": "local[*]",
                "spark.driver.memory": "6g",
                "spark.sql.shuffle.partitions": "8",
                "spark.ui.showConsoleProgress": "false",
            },
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables, which has one subdirectory per scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tables(request, spark, data_root, tmp_path_factory):
    """Return the directory of the raw dataset named by ``request.param``, either synthetic or sample data."""
    if request.param in WRITERS:
        dataset_dir = tmp_path_factory.mktemp(request.param)
        WRITERS[request.param](spark, dataset_dir)
        return str(dataset_dir)
    return f"{data_root}/{request.param}"
