import os
from pathlib import Path

import pytest

from hopscope.operators.skew import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from hopscope.session import build_session, default_settings
from tests.support.awkward import write_edge_case_tables
from tests.support.building import write_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use neither UTC nor the data's zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=7)
    return str(folder)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Create a data directory containing only the test network's configuration."""
    folder = tmp_path / "data"
    write_network(folder)
    return str(folder)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def large_scale_plans(spark):
    """Lower the thresholds so that small inputs use the query plans for large, skewed tables."""
    settings = {
        MAX_GROUP_ROWS: "2",
        MAX_BROADCAST_ROWS: "20",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def few_partitions(spark):
    """Reduce shuffle partitions to cut state store and task overhead in small micro-batches."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "2")
    yield
    spark.conf.set(conf_key, original_value)
