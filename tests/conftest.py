import os

import pytest

from sensorlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("sensorlake-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.sql.warehouse.dir":
                                            str(tmp_path_factory.mktemp("warehouse"))})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
