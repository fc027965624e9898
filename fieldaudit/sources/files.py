"""Read files from a directory or a table of blocks, filtering by path before opening them."""

from __future__ import annotations

import io
import itertools
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import IO, Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldaudit.folders import Folder
from fieldaudit.operators import staging

Record = dict[str, Any]

_CONTENT_COLUMNS = ("file_bytes", "file_uri", "byte_offset", "zip_password")
_LINES_PER_BLOCK = 8192
_MAX_IN_MEMORY_BYTES = 64 << 20
_RECORDS_PER_BATCH = 8


@dataclass(frozen=True)
class BlockFileSource:
    """Source for files of any size, stored as rows of ``file_path``, ``byte_offset`` and ``block_bytes``."""

    rows: DataFrame

    def listing(self) -> DataFrame:
        """List each file's ``file_path`` without reading its contents."""
        return self.rows.where(F.col("byte_offset") == 0).select("file_path")

    def text_blocks(self, selected_files: DataFrame) -> DataFrame:
        """Return the blocks of the selected files. Blocks are not aligned to line boundaries."""
        return self.rows.join(selected_files, "file_path", "left_semi")

    def contents(self, selected_files: DataFrame) -> DataFrame:
        """Return the contents of the selected files as input for :func:`flat_map_files`."""
        blocks = self.rows.withColumnRenamed("block_bytes", "file_bytes").join(
            selected_files, "file_path"
        )
        return staging.spread(blocks, ["file_path"]).sortWithinPartitions(
            "file_path", "byte_offset"
        )


@dataclass(frozen=True)
class FolderFileSource:
    """Source for files under a directory of surveys. Each file path starts with the survey name.

    The root directory's name is the survey name for top-level files, or for all files if ``is_one_survey``.
    """

    spark: SparkSession
    folder: str
    is_one_survey: bool = False

    def listing(self) -> DataFrame:
        """List each file's ``file_path`` and ``modified_at`` (UTC) without reading its contents."""
        since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
            "modificationTime"
        )
        modified_at = F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
        return self._scan("binaryFile").select(
            self._file_path(), modified_at.alias("modified_at")
        )

    def text_blocks(self, selected_files: DataFrame) -> DataFrame:
        """Read the selected files in parallel as line-aligned blocks. Offsets are only valid as sort keys."""
        lines = self._scan(
            "text", [row.file_uri for row in self._locate(selected_files)]
        ).select(
            self._file_path(),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            "value",
        )
        offset = F.struct("split", F.expr(f"line div {_LINES_PER_BLOCK}")).alias(
            "byte_offset"
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
        )
        return lines.groupBy("file_path", offset).agg(
            F.concat(text, F.lit("\n")).cast("binary").alias("block_bytes")
        )

    def contents(self, selected_files: DataFrame) -> DataFrame:
        """Return the contents of the selected files as input for :func:`flat_map_files`.

        Spark can only read a binary file as a single value, so large files get a ``file_uri`` for the task to open.
        """
        max_bytes = min(
            _MAX_IN_MEMORY_BYTES * 4,
            int(self.spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
        )
        file_infos = self._locate(selected_files)
        path = self._file_path()
        small_files = self._scan(
            "binaryFile",
            [row.file_uri for row in file_infos if row.length <= max_bytes],
        )
        files = small_files.select(path, F.col("content").alias("file_bytes"))
        if large_files := [
            (row.file_path, row.file_uri)
            for row in file_infos
            if row.length > max_bytes
        ]:
            large_file_uris = self.spark.createDataFrame(
                large_files, "file_path string, file_uri string"
            )
            files = staging.union(
                [files, large_file_uris.repartition(len(large_files))]
            )
        return files.join(selected_files, "file_path")

    def _locate(self, selected_files: DataFrame) -> list[Any]:
        """Collect the selected files' URIs and sizes, a subset of the listing Spark already holds to plan a scan."""
        all_files = self._scan("binaryFile").select(
            self._file_path(), F.col("_metadata.file_path").alias("file_uri"), "length"
        )
        return all_files.join(selected_files, "file_path", "left_semi").collect()

    def _scan(self, file_format: str, uris: list[str] | None = None) -> DataFrame:
        """Scan all files, or only ``uris``. The path filter prunes other files without opening them."""
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, lineSep="\n"
        )
        if uris is None:
            return reader.load(self.folder)
        quoted_uris = ", ".join(
            "'" + uri.replace("'", "\\'") + "'" for uri in ["", *uris]
        )
        return reader.load(self.folder).where(f"_metadata.file_path IN ({quoted_uris})")

    def _file_path(self) -> Column:
        root = Folder(self.spark, self.folder).qualified()
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        relative_path, prefixed_path = (
            F.substr(path, F.lit(end + 2)) for end in (len(root), root.rindex("/"))
        )
        has_survey = relative_path.contains("/") & F.lit(not self.is_one_survey)
        return (
            F.when(has_survey, relative_path)
            .otherwise(prefixed_path)
            .alias("file_path")
        )


def flat_map_files(
    files: DataFrame, read: Callable[[Record, IO[bytes]], Iterable[Record]], fields: str
) -> DataFrame:
    """Call ``read`` on each file's row and stream, replacing the content and password columns with its records.

    A file is either one row with ``file_bytes`` or a ``file_uri``, or consecutive rows ordered by
    ``byte_offset``. If decoding fails, the file's last record holds the cause in ``error``.
    """
    record_schema = StructType.fromDDL(fields)
    output_schema = StructType(
        [*files.drop(*_CONTENT_COLUMNS, *record_schema.names).schema, *record_schema]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for file_row, blocks in _files(batches):
            try:
                with _open_stream(file_row, blocks) as stream:
                    yield from (file_row | record for record in read(file_row, stream))
            except MemoryError:
                raise
            except Exception as error:
                # The ZIP and Stata decoders raise many undocumented exception types on corrupt input.
                yield file_row | dict.fromkeys(record_schema.names) | {
                    "error": format_error(error)
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
            columns = [
                _to_arrow_array(
                    [record.get(field.name) for record in chunk], field.type
                )
                for field in arrow_schema
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return files.mapInArrow(read_partition, output_schema)


def format_error(error: Exception) -> str:
    """Format an exception as a one-line message for the rejects table."""
    return f"{type(error).__name__}: {error}"


def spool_blocks(blocks: Iterable[bytes]) -> IO[bytes]:
    """Concatenate blocks into one stream. Large streams spill to a temp file that does not outlive the task."""
    stream = tempfile.SpooledTemporaryFile(_MAX_IN_MEMORY_BYTES)
    for block in blocks:
        stream.write(block)
    stream.seek(0)
    return stream


def _files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Record, Iterator[bytes]]]:
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
    file_count = 0

    def assign_file_id(row: Record) -> int:
        nonlocal file_count
        file_count += not row.get("byte_offset")
        return file_count

    for _, file_rows in itertools.groupby(rows, assign_file_id):
        yield next(file_rows), (row["file_bytes"] for row in file_rows)


def _to_arrow_array(values: list[Any], data_type: pa.DataType) -> pa.Array:
    """Build an Arrow array. List values that are already Arrow arrays skip conversion to Python objects."""
    if not any(isinstance(value, pa.Array) for value in values):
        return pa.array(values, data_type)
    arrays = (
        (
            pa.ListArray.from_arrays([0, len(v)], v, data_type)
            if isinstance(v, pa.Array)
            else pa.array([v], data_type)
        )
        for v in values
    )
    return pa.concat_arrays(list(arrays))


def _open_stream(file_row: Record, remaining_blocks: Iterator[bytes]) -> IO[bytes]:
    if uri := file_row.get("file_uri"):
        filesystem, path = FileSystem.from_uri(
            quote(uri.replace("s3a:", "s3:", 1), "/:@%")
        )
        return filesystem.open_input_file(path)
    if "byte_offset" in file_row:
        return spool_blocks(itertools.chain([file_row["file_bytes"]], remaining_blocks))
    return io.BytesIO(file_row["file_bytes"])
