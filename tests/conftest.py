import os
import tempfile

import pytest

from quadra.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="quadra-test-")
    session = local_session(cores=4, shuffle_partitions=8, app="quadra-tests",
                            checkpoint_dir=os.path.join(checkpoints, "checkpoints"))
    yield session
    session.stop()
