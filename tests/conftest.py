import os
import tempfile

import pytest

from clicklab import session


@pytest.fixture(scope="session")
def spark():
    s = (
        session.builder("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # Only a test session without a configured checkpoint folder gets a scratch one.
        s.sparkContext.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "checkpoints"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
