"""Intermediate results that survive executor loss, and join strategies chosen by measured size."""

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fieldaudit.folders import Folder

# Session config keys that limit the size of a task or a broadcast, with their defaults.
ROWS_PER_TASK = "spark.fieldaudit.rowsPerTask"
ROWS_PER_PARTITION = "spark.fieldaudit.rowsPerPartition"
SMALL_TABLE_ROWS = "spark.fieldaudit.smallTableRows"
BROADCAST_ROWS = "spark.fieldaudit.broadcastRows"
POINTS_PER_TILE = "spark.fieldaudit.placesPerTile"
_DEFAULT_LIMITS = {
    ROWS_PER_TASK: 1_000_000,
    ROWS_PER_PARTITION: 400_000,
    SMALL_TABLE_ROWS: 200_000,
    BROADCAST_ROWS: 500_000,
    POINTS_PER_TILE: 32_768,
}
# For the broadcast limit, this many bytes of string data count as one extra row, as do ten array elements.
_BYTES_PER_ROW = 250
_BYTES_PER_ELEMENT = 25
# A checkpoint caches its metrics in this attribute, so that it is never written or counted twice.
_METRICS_ATTR = "_fieldaudit_measures"


def get_limit(df: DataFrame, config_key: str) -> int:
    """Return one of the size limits above from the DataFrame's session config."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(Folder(spark, configured_dir).qualified() + "/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldaudit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame once and truncate its lineage."""
    return checkpoint_with_metrics(df)[0]


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, collecting its row count (``rows``) and other metrics in the same pass."""
    if metrics or _METRICS_ATTR not in vars(df):
        observation = Observation()
        extra_bytes = F.expr(f"coalesce(sum({_extra_bytes_sql('', df.schema)}), 0)")
        df = _store(
            df.observe(
                observation,
                *alias_columns(
                    rows=F.count(F.lit(1)), extra_bytes=extra_bytes, **metrics
                ),
            )
        )
        vars(df)[_METRICS_ATTR] = observation.get
    return df, vars(df)[_METRICS_ATTR]


def known_row_count(df: DataFrame) -> float:
    """Return a checkpoint's row count, or infinity for any other DataFrame."""
    return vars(df).get(_METRICS_ATTR, {}).get("rows", math.inf)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Stage a wide DataFrame as Parquet, so that downstream reads benefit from column pruning."""
    spark = df.sparkSession
    path = Folder(spark, get_shared_folder(spark)).new_temporary_path(name)
    df.write.mode("append").parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def prepare_lookup(
    facts: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Prepare the smaller side of a join whose other side may have skewed keys.

    The lookup table is checkpointed and measured first. Small tables are broadcast; others use a sort-merge
    join, where Spark splits skewed partitions. If ``no_larger_than`` is a broadcastable checkpoint, its size
    is used instead and the table isn't checkpointed, which suits tables that are cheap to compute or used once.
    """
    if (
        no_larger_than is None
        or _METRICS_ATTR not in vars(no_larger_than)
        or not is_broadcast(no_larger_than)
    ):
        facts = no_larger_than = checkpoint(facts)
    return hint_by_size(facts, _size_in_rows(no_larger_than))


def is_broadcast(facts: DataFrame) -> bool:
    """Return whether :func:`prepare_lookup` would broadcast this checkpoint."""
    return _size_in_rows(facts) <= get_limit(facts, BROADCAST_ROWS)


def hint_by_size(facts: DataFrame, rows: int) -> DataFrame:
    """Apply the join hint that :func:`prepare_lookup` would choose, given a known row count."""
    return (
        F.broadcast(facts)
        if rows <= get_limit(facts, BROADCAST_ROWS)
        else facts.hint("merge")
    )


def attach(
    df: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Left join the lookup table ``facts`` on the ``by`` columns; see :func:`prepare_lookup`.

    List the highest-cardinality join key first: a sort-merge join sorts fastest that way.
    """
    return df.join(prepare_lookup(facts, no_larger_than), list(by), "left")


def join_large(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the input.

    Spark estimates size from compressed files, and would broadcast millions of rows that compress well.
    """
    return left.join(right.hint("merge"), list(on), how)


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition for a compute-heavy step on little data, which Spark would coalesce into one task.

    Checkpoint the DataFrame first if it was last shuffled by the same columns, or Spark skips the repartition.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or 2 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *by)


def partitions_for(df: DataFrame, rows: int) -> int:
    """Return a partition count that uses all cores and lets each task sort its share of ``rows`` in memory.

    Spark sizes partitions by compressed bytes, but these rows take many times that space in a task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / get_limit(df, ROWS_PER_PARTITION) / cores), 1)


def into_ranges(
    df: DataFrame, key: Sequence[str | Column], growth: int = 1
) -> DataFrame:
    """Count the rows and range-partition them to fit a task once each has expanded to ``growth`` rows.

    For small inputs the partition count is left to Spark, which coalesces partitions and so avoids small files.
    """
    expected_rows = df.count() * growth
    if expected_rows <= get_limit(df, ROWS_PER_PARTITION):
        return df.repartitionByRange(*key)
    return df.repartitionByRange(partitions_for(df, expected_rows), *key)


def cogroup(left: DataFrame, right: DataFrame, by: Sequence[str]) -> PandasCogroupedOps:
    """Cogroup two DataFrames, which may share the same lineage."""
    aliased_right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return spread(left, by).groupBy(*by).cogroup(spread(aliased_right, by).groupBy(*by))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _size_in_rows(checkpointed_df: DataFrame) -> int:
    metrics = vars(checkpointed_df)[_METRICS_ATTR]
    return metrics["rows"] + metrics["extra_bytes"] // _BYTES_PER_ROW


def _store(df: DataFrame) -> DataFrame:
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _extra_bytes_sql(column: str, data_type: DataType) -> str:
    """Build SQL that estimates the bytes in a value's strings, binaries and arrays, including those in structs."""
    if isinstance(data_type, StructType):
        names = (
            f"{column}.`{field.name.replace('`', '``')}`".lstrip(".")
            for field in data_type
        )
        sizes = (
            _extra_bytes_sql(name, field.dataType)
            for name, field in zip(names, data_type)
        )
        return " + ".join(["0L", *filter(None, sizes)])
    if isinstance(data_type, ArrayType):
        return f"coalesce(array_size({column}), 0) * {_BYTES_PER_ELEMENT}L"
    return (
        f"coalesce(octet_length({column}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else ""
    )
