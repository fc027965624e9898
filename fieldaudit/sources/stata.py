"""Read Stata answer files and convert each column to the strings a tab-separated export would contain."""

from collections.abc import Iterator
from itertools import islice
from operator import attrgetter
from typing import IO, Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fieldaudit.functions.cells import UNANSWERED_NUMBER

_CELLS_PER_CHUNK = 250_000


def read_stata_chunks(stream: IO[bytes]) -> Iterator[dict[str, Any]]:
    """Yield chunks with ``header``, ``first_row``, ``rows`` of cells and an ``is_number`` flag per column."""
    options = {"convert_categoricals": False, "convert_dates": False, "iterator": True}
    # Read the dtypes first, because distinguishing missing value codes loses a column's storage type.
    with pd.read_stata(stream, **options) as reader:
        header = list(reader.variable_labels())
        dtypes = [
            dtype
            for batch in islice(_iter_batches(reader, 1), 1)
            for dtype in batch.dtypes
        ]
    stream.seek(0)

    first_row = 1
    with pd.read_stata(stream, convert_missing=True, **options) as reader:
        for batch in _iter_batches(reader, _CELLS_PER_CHUNK // max(len(header), 1) + 1):
            columns = pa.concat_arrays(
                [
                    _column_to_strings(batch.iloc[:, i], dtype)
                    for i, dtype in enumerate(dtypes)
                ]
            )
            row_major = columns.take(
                np.arange(len(columns)).reshape(len(header), -1).T.ravel()
            )
            rows = pa.ListArray.from_arrays(
                np.arange(0, len(row_major) + 1, len(header), np.int32), row_major
            )
            is_number = [dtype.kind in "if" for dtype in dtypes]
            yield {
                "header": header,
                "first_row": first_row,
                "rows": rows,
                "is_number": is_number,
            }
            first_row += len(batch)
    if first_row == 1:
        yield {"header": header, "first_row": first_row}


def format_decimal(number: float | np.floating) -> str:
    """Return the shortest string that round-trips at the number's precision, without scientific notation."""
    return np.format_float_positional(number, trim="-")


def _iter_batches(reader: Any, batch_size: int) -> Iterator[pd.DataFrame]:
    try:
        while len(batch := reader.read(batch_size)):
            yield batch
    except StopIteration:
        return


def _column_to_strings(column: pd.Series, storage_dtype: np.dtype) -> pa.Array:
    """Convert a column to strings. ``.a`` becomes the unanswered sentinel; other missing values become empty."""
    if storage_dtype.kind not in "if":
        return pa.array(column.to_numpy(), pa.string())
    values = column.to_numpy()
    is_missing = np.zeros(len(column), bool)
    if values.dtype == object:
        is_missing = np.frompyfunc(type, 1, 1)(values) == pd.io.stata.StataMissingValue
    numbers = np.where(is_missing, 0, values).astype(
        np.float32 if storage_dtype == np.float32 else np.float64
    )

    # Arrow also emits the shortest representation, but uses scientific notation for very small or large numbers.
    strings = pa.array(numbers).cast(pa.string())
    has_exponent = pc.match_substring(strings, "e")
    decimal_strings = [
        format_decimal(number)
        for number in numbers[has_exponent.to_numpy(zero_copy_only=False)]
    ]
    strings = pc.replace_with_mask(
        strings, has_exponent, pa.array(decimal_strings, pa.string())
    )
    missing_codes = np.frompyfunc(attrgetter("string"), 1, 1)(values[is_missing])
    replacements = np.where(missing_codes == ".a", UNANSWERED_NUMBER, "")
    return pc.replace_with_mask(
        strings, is_missing, pa.array(replacements, pa.string())
    )
