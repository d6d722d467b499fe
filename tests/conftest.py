import os
import tempfile

import pytest

from callmart.session import checkpoint_root, local_session, set_checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="callmart-tests")
    if not checkpoint_root(session):
        set_checkpoint_root(session, tempfile.mkdtemp(prefix="callmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
