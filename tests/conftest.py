"""The shared Spark session and fixtures for testing large-data code paths on small datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fieldaudit.operators import staging
from fieldaudit.session import build_session
from tests.support import TINY_BOUNDS, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition during the test data's fieldwork; results must not be affected.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default size thresholds, and with thresholds so low that every group counts as large."""
    with configured(spark, TINY_BOUNDS if request.param == "large" else {}):
        yield


@pytest.fixture
def checkpoints(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, int]]:
    """Record the schema and row count of every DataFrame checkpointed during a test."""
    recorded, original_store = [], staging._store

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed = original_store(df)
        recorded.append((checkpointed.schema.simpleString(), checkpointed.count()))
        return checkpointed

    monkeypatch.setattr(staging, "_store", record_checkpoint)
    return recorded


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Record every DataFrame written to Parquet during a test, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path
