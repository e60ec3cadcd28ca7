import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from moodscope.plans.reference_sql import SALT


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="moodscope-tests-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("moodscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.driver.memory", "8g")
        .config("spark.moodscope.salt", SALT)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="moodscope-case-")
