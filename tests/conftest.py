import tempfile

import pytest

from lakewarden.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "lakewarden-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
