import os

import pytest

from playcast.session import build_local_session
from playcast.sources.inputs import Inputs
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        8, "4g", {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    """Dataset with about 180 labelled plays."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with about 1,800 labelled plays, enough to train a random forest."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """The tiny dataset plus rows covering the edge cases that the schemas allow."""
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)
