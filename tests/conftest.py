import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_inputs
from tests.support import session_settings
from tickloom.operators.joins import MIN_LARGE_GROUP_ROWS_KEY
from tickloom.session import build_session
from tickloom.sources.tables import create_scratch_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing the sample tables plus handcrafted edge-case rows."""
    return write_edge_case_inputs(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def as_if_on_a_cluster(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a cluster by using the JDBC database intended for executors that run in separate processes."""
    monkeypatch.setattr("tickloom.sources.jdbc.is_single_process", lambda _: False)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small data: disable broadcast joins and treat big groups as skewed."""
    settings = {
        MIN_LARGE_GROUP_ROWS_KEY: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
    }
    with session_settings(spark, settings):
        yield
