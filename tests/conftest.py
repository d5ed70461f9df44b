import os
from pathlib import Path

import pytest

from atalaya.session import create_session, session_settings
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "1m",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes lists of row dicts as input tables to a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
