"""Parquet table storage with atomic multi-table commits.

Each run writes to new ``<table>/load=<n>`` directories, then commits by adding a small manifest that
lists the active loads. Readers only open those loads, so an interrupted run is invisible and safe to
retry. The store is append-only: a newer load supersedes older rows by key, or replaces entire loads.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldaudit.folders import Folder
from fieldaudit.operators import staging
from fieldaudit.sources.tables import check_schema

LOAD_ID_COLUMN = "load"


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema, string partition columns (``divided_by``) and lookup key (``searched_by``)."""

    name: str
    schema: str
    divided_by: Sequence[str] = ()
    searched_by: Sequence[str] = ()


class Store:
    """A directory of tables written in atomic loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def loads(self) -> Mapping[int, str]:
        """Return the label of each active load, keyed by load ID in ascending order."""
        if latest_commit := self._count("_finished"):
            return dict(
                json.loads(self._folder.read_text(f"_finished/{latest_commit:08}"))
            )
        # Legacy stores that predate load compaction have an empty marker per load, with the label in its file name.
        markers = (
            name.rpartition("/")[2].split("-", 1)
            for name in self._folder.find("_finished/*-*")
        )
        return {int(load_id): label for load_id, label in markers}

    @contextmanager
    def new_load(self, label: str, replacing: Collection[int] = ()) -> Iterator[int]:
        """Reserve a load ID and commit the load if the block exits without an error."""
        load_id = self._count("_started") + 1
        self._folder.create_marker(f"_started/{load_id:08}")
        yield load_id
        active_loads = [
            entry for entry in self.loads().items() if entry[0] not in replacing
        ] + [(load_id, label)]
        self._folder.write_text(
            f"_finished/{self._count('_finished') + 1:08}", json.dumps(active_loads)
        )

    def write(
        self,
        table: TableSpec,
        load_id: int,
        rows: DataFrame,
        small_folders: bool = False,
    ) -> None:
        """Write a table's rows for one load.

        Rebalancing splits a large table partition across tasks, but coalesces many tiny ones into one task.
        Set ``small_folders`` if all partitions are known to be small, so that they are written in parallel.
        """
        rows = rows.select(*check_schema(rows, table.schema, table.name))
        if partition_cols := list(table.divided_by):
            rows = (
                staging.spread(rows, partition_cols)
                if small_folders
                else rows.hint("rebalance", *partition_cols)
            )
        self._save(table, load_id, rows)

    def write_arranged(self, table: TableSpec, load_id: int, rows: DataFrame) -> None:
        """Like :meth:`write`, but without a shuffle. Each input partition should span few table partitions."""
        self._save(
            table, load_id, rows.select(*check_schema(rows, table.schema, table.name))
        )

    def write_sorted(self, table: TableSpec, load_id: int, rows: DataFrame) -> None:
        """Like :meth:`write`, but sort by the lookup key so that filters on it can skip most files."""
        sort_keys = [*table.divided_by, *table.searched_by]
        rows = rows.select(
            *check_schema(rows, table.schema, table.name)
        ).repartitionByRange(*sort_keys)
        self._save(table, load_id, rows.sortWithinPartitions(*sort_keys))

    def read(
        self, table: TableSpec, load_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table with its ``load`` column from the given loads (all active loads by default)."""
        load_ids = self.loads() if load_ids is None else load_ids
        existing_ids = {
            load_id
            for load_id in load_ids
            if self._folder.exists(f"{table.name}/{LOAD_ID_COLUMN}={load_id}")
        }
        schema = StructType.fromDDL(f"{table.schema}, {LOAD_ID_COLUMN} int")
        if not existing_ids:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            )
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table.name}"
        )
        rows = reader.parquet(
            *(self._path(table, load_id) for load_id in sorted(existing_ids))
        )
        # Partition directory names don't distinguish empty strings from nulls.
        return rows.fillna("", list(table.divided_by)) if table.divided_by else rows

    def _save(self, table: TableSpec, load_id: int, rows: DataFrame) -> None:
        rows.write.parquet(
            self._path(table, load_id),
            partitionBy=list(table.divided_by),
            compression="zstd",
        )

    def _count(self, marker_dir: str) -> int:
        """Count files numbered consecutively from 1, using exponential search to avoid a directory listing."""

        def is_unused(sequence_number: int) -> bool:
            return not self._folder.exists(f"{marker_dir}/{sequence_number:08}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _path(self, table: TableSpec, load_id: int) -> str:
        return f"{self.path}/{table.name}/{LOAD_ID_COLUMN}={load_id}"


def get_latest_records(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest record for each key by load ID. Keys must be unique within a load."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(F.desc(LOAD_ID_COLUMN))
    )
    return rows.withColumn("_age", row_number).where(F.col("_age") == 1).drop("_age")


def get_load_ids(rows: DataFrame) -> list[int]:
    """Collect the distinct load IDs of the given rows."""
    return [
        row[LOAD_ID_COLUMN] for row in rows.select(LOAD_ID_COLUMN).distinct().collect()
    ]
