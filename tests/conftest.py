import os

import pytest

from basket_engine.session import build_session, ensure_checkpoint_dir

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[8]", app_name="basket-tests", shuffle_partitions=8,
                      extra_conf={"spark.driver.memory": "8g",
                                  "spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    ensure_checkpoint_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
