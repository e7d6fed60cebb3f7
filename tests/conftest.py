"""Spark session and dataset fixtures shared by all tests."""

import os

import pytest

from feedtide.ml.model import load_model
from feedtide.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from feedtide.plans.training_inputs import save_trained_model
from feedtide.session import build_session
from feedtide.sources.database import DatabaseStore
from feedtide.sources.stores import FolderStore
from tests import odd_rows
from tests.support import session_settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a zone with DST and a half-hour offset to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedtide tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "odd_data"])
def any_data(request):
    """Run a test against both the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: no broadcast joins, split hot keys, many range partitions."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        ROWS_PER_TASK_SETTING: "9",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test through both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def folders(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def database(spark, tmp_path):
    """Create a store backed by an embedded Derby database, which needs no server."""
    return DatabaseStore(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3
    )


@pytest.fixture(params=["folders", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model_dir(spark, sample_data):
    return save_trained_model(spark, sample_data)


@pytest.fixture(scope="session")
def sentiment_model(spark, model_dir):
    return load_model(spark, model_dir)
