import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-test-ckpt-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="shopledger-test-")


def sf(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def rows(df, *cols):
    """Sorted tuples of the given columns, for order-insensitive comparison."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
