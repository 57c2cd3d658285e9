import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("meterbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = tempfile.mkdtemp(prefix="meterbook-test-ckpt-")
            session.conf.set("spark.checkpoint.dir", configured)
        session.sparkContext.setCheckpointDir(configured)
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new folder for files one test writes."""
    return tempfile.mkdtemp(prefix="meterbook-test-")
