import os
import tempfile

import pytest

from stratum.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="stratum-test-ck-")
    session = build_session("local[4]", app_name="stratum-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()
