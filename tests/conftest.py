import contextlib
import os
from pathlib import Path

import pytest

from formsift.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*,2]",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temp directory so that, as on a cluster, Python workers cannot import the package from their cwd.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = get_session("formsift tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the smallest test dataset, which has about a thousand responses."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a test dataset with enough responses to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
