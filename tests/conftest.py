"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_shop import generate_edge_case_tables
from tests.compare import get_physical_plan
from tests.rows import append_input_rows
from tillhouse.operators.dimensions import ALL_DIMENSIONS
from tillhouse.operators.hot_keys import MIN_HOT_ROWS_SETTING
from tillhouse.session import CHECKPOINT_DIR_KEY, build_session, session_settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import ShopInputs
from tillhouse.streaming.progress import Progress
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # The next three settings reduce per-query overhead, which dominates on such small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample shop dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with ties, boundary values, duplicates and malformed rows, and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        append_input_rows(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold to 10 rows."""
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "10"}):
        yield


@pytest.fixture
def inputs(spark, tmp_path) -> ShopInputs:
    """Return inputs backed by an empty directory; populate it with ``append_input_rows``."""
    return ShopInputs(spark, str(tmp_path / "inputs"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def progress(spark, tmp_path) -> Progress:
    return Progress(Folder(spark, str(tmp_path / "progress")))


@pytest.fixture
def shop(inputs) -> ShopInputs:
    """Return inputs whose dimension tables exist but are empty."""
    for dimension in ALL_DIMENSIONS:
        append_input_rows(inputs.path, dimension.source, [])
    return inputs


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
