import os
import tempfile

import pytest

from sitevec.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="sitevec-tests")
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="sitevec-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="sitevec-case-")
