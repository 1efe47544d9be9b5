import os
import tempfile

import pytest

from ledgerlens.session import get_spark


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerlens-test-")
    s = get_spark(master="local[4]", app_name="ledgerlens-tests", shuffle_partitions=8,
                  extra_conf={"spark.checkpoint.dir": ckpt,
                              "spark.driver.memory": "4g"})
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
