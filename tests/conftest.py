import os

import pytest
from pyspark.sql import SparkSession

from usagebook.sources.tables import prepare_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("usagebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    prepare_session(s)
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def folder(request):
    return os.path.join(data_root(), request.param)
