"""Helpers for locating test data, inspecting query plans and comparing results."""

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldaudit.operators import staging
from fieldaudit.queries.definitions import build_sql_definition

TINY_BOUNDS = {
    staging.ROWS_PER_TASK: 40,
    staging.SMALL_TABLE_ROWS: 0,
    staging.BROADCAST_ROWS: 20,
    staging.POINTS_PER_TILE: 30,
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Set Spark session config values and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the keys and partition count of each shuffle in the physical plan, e.g. ``"id, 8"``."""
    plan = re.sub(
        r"#\d+L?| ASC NULLS \w+", "", df._jdf.queryExecution().executedPlan().toString()
    )
    return re.findall(r"Exchange \w+partitioning\((.*)\), [A-Z_]+", plan)


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the ordered input columns of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput \S+ (.*)", plan)
    ]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_bytes(plan)


def get_dirty_data_folder() -> str:
    """Return the path to the medium dataset with extra nulls and duplicates, falling back to ``sf0.01``."""
    return (
        get_data_folder("odd")
        if Path(get_data_folder("odd")).is_dir()
        else get_data_folder("sf0.01")
    )


def get_data_folder(name: str) -> str:
    """Return the path to a test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, folder: str) -> pd.DataFrame:
    """Run the named query's reference SQL definition and return the result."""
    return run_sql(build_sql_definition(name), folder).to_pandas()


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas; return pandas input unchanged."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pandas() if isinstance(table, pa.Table) else table


def assert_same_rows(
    actual, expected, key: Sequence[str] = (), tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in expected
        if "f" in (expected[name].dtype.kind, actual[name].dtype.kind)
    ]
    sort_cols = (
        list(key) or [name for name in expected if name not in float_cols] + float_cols
    )
    actual, expected = (
        _normalize_for_comparison(pdf, float_cols).sort_values(sort_cols)
        for pdf in (actual, expected)
    )
    for name in expected:
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        if name in float_cols:
            is_same = np.isclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_same = actual_values == expected_values
        assert is_same.all(), (
            f"{name} differs in {(~is_same).sum()} rows\n{actual[~is_same].head().to_string()}\n"
            f"should be\n{expected[~is_same].head().to_string()}"
        )


def _normalize_for_comparison(
    pdf: pd.DataFrame, float_cols: Sequence[str]
) -> pd.DataFrame:
    def format_cell(cell) -> str:
        return repr(
            cell.tolist() if isinstance(cell, np.ndarray | np.generic) else cell
        )

    return pd.DataFrame(
        {
            name: (
                pdf[name].astype(float)
                if name in float_cols
                else pdf[name].map(format_cell)
            )
            for name in pdf
        }
    )
