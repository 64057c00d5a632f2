import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str | None = None) -> str:
    return os.path.join(data_root(), scale or os.environ.get("TAGWAVE_TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagwave-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tagwave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return scale_dir()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tagwave-case-")
