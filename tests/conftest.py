import os

import pytest
from pyspark.sql import SparkSession

from quarry.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


NS = "http://kb.example.org/ns/"
TITLE = "<http://kb.example.org/key/wiki.en_title>"


def iri(local: str) -> str:
    return f"<{NS}{local}>"


def line(s: str, p: str, o: str) -> str:
    return f"{s}\t{p}\t{o}\t."


@pytest.fixture
def make_lines(spark):
    """A lines table (pos, value) from a list of values, pos = 10 * index."""

    def make(values):
        return spark.createDataFrame([(10 * i, v) for i, v in enumerate(values)], "pos BIGINT, value STRING")

    return make
