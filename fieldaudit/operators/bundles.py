"""Reduce shuffle size by packing rows that share most of their column values into one row.

A bundle stores the shared columns once, each varying string column as one delimited string, and the other
varying columns as arrays. Bundles are built per Arrow batch, which bounds their size and avoids a sort.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.texts import SEPARATOR, escaped, unescaped
from fieldaudit.operators.arrow import build_result_schema


def bundle_rows(df: DataFrame, varying_cols: Sequence[str]) -> DataFrame:
    """Bundle rows in a batch that differ only in ``varying_cols``, which must include a string column."""
    shared_cols = [name for name in df.columns if name not in varying_cols]
    string_cols = _string_columns(df, varying_cols)
    dtypes = dict(df.dtypes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed = pa.table(batch.select(shared_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            bundles = indexed.group_by(shared_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = bundles["_row_list"].combine_chunks()
            for name in varying_cols:
                values = pa.ListArray.from_arrays(
                    row_indices.offsets, batch[name].take(row_indices.values)
                )
                if name in string_cols:
                    values = pc.binary_join(
                        values, pa.scalar(SEPARATOR, batch[name].type)
                    )
                bundles = bundles.append_column(name, values)
            yield from bundles.select([*shared_cols, *varying_cols]).to_batches()

    fields = ", ".join(
        f"{name} string" if name in string_cols else f"{name} array<{dtypes[name]}>"
        for name in varying_cols
    )
    escaped_df = df.withColumns({name: escaped(F.col(name)) for name in string_cols})
    return escaped_df.mapInArrow(pack, build_result_schema(df, shared_cols, fields))


def unbundle_rows(bundles: DataFrame, varying_cols: Sequence[str]) -> DataFrame:
    """Restore the rows packed by :func:`bundle_rows`, preserving Spark's partitioning information."""
    string_cols = _string_columns(bundles, varying_cols)
    split_df = bundles.withColumns(
        {name: F.split(name, SEPARATOR) for name in string_cols}
    )
    exploded_df = split_df.select(
        "*", F.posexplode(F.arrays_zip(*string_cols)).alias("_place", "_texts")
    )
    restored_cols = {
        name: (
            unescaped(F.col("_texts")[name])
            if name in string_cols
            else F.get(name, "_place")
        )
        for name in varying_cols
    }
    return exploded_df.withColumns(restored_cols).drop("_place", "_texts")


def _string_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [
        name for name, data_type in df.dtypes if name in names and data_type == "string"
    ]
