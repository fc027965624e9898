"""Conversion helpers between Arrow tables and NumPy, for code that runs on executors."""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def build_result_schema(
    df: DataFrame, input_columns: Sequence[str], new_fields_ddl: str
) -> StructType:
    """Build an output schema from selected input columns, followed by new fields given as DDL."""
    return StructType(
        [
            *(df.schema[name] for name in input_columns),
            *StructType.fromDDL(new_fields_ddl),
        ]
    )


def to_float_array(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column to a float64 array."""
    return table[column].to_numpy().astype(np.float64, copy=False)


def to_float_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert columns to a float64 matrix with one row per table row."""
    return np.column_stack([to_float_array(table, column) for column in columns])


def with_group_key(
    group: pa.Table, by: Sequence[str], columns: Mapping[str, Any]
) -> pa.Table:
    """Build a group's result row: the group key, followed by the given single-element columns."""
    return pa.table({**{name: group[name][:1] for name in by}, **columns})
