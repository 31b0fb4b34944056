import os
import tempfile

import pytest

from salesdeck.session import build_session


def tables_dir(scale: str) -> str:
    """Folder of the landed tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesdeck-tests-")
    session = build_session("local[4]", "salesdeck-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.salesdeck.output.dir": os.path.join(scratch, "out"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesdeck-case-")
