import os

import pytest

from kithspark.plans.scratch import scratch_scope
from kithspark.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "kithspark tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
