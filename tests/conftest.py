import os
from pathlib import Path

import pytest

from tablekeep.session import start_session
from tests.awkward import EDGE_CASE_ROWS
from tests.inputs import write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset large enough for training and estimation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def make_input(spark, tmp_path_factory):
    """Factory that writes rows, keyed by table name, to a new input folder. All other tables are empty."""
    return lambda **rows_by_table: write_input(
        tmp_path_factory.mktemp("input"), rows_by_table
    )


@pytest.fixture(scope="session")
def awkward(make_input) -> str:
    return make_input(**EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(make_input) -> str:
    return make_input()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
