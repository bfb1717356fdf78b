import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_tables, write_tables
from ticketlake.settings import (
    BROADCAST_BYTES,
    EDGES_PER_TASK,
    FOLDERS_PER_MERGE,
    ROWS_PER_GROUP,
    session_settings,
)
from ticketlake.sources.inputs import Inputs


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time, which must not affect wall-clock ticket timestamps.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows keyed by table name."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths on small inputs: split groups into blocks and disable broadcasts."""
    settings = {
        ROWS_PER_GROUP: 7,
        EDGES_PER_TASK: 7,
        BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def merging_often(spark):
    """Make streaming tables compact their directories after only a few micro-batches."""
    with session_settings(spark, {FOLDERS_PER_MERGE: 3}):
        yield
