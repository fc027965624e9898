"""Import each survey version as its archives arrive, and replace it when newer archives arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldaudit.jobs.importing import write_export_contents
from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.sources import archives, exports
from fieldaudit.sources.contents import ExportContents
from fieldaudit.sources.prepared import PreparedStore
from fieldaudit.sources.store import LOAD_ID_COLUMN, TableSpec, get_load_ids
from fieldaudit.streaming.batches import start_micro_batch_query

_ARCHIVE_FIELDS = (
    "survey_name string, survey_version string, file_format string, file_path string,"
    " modified_at timestamp_ntz"
)
# Per-load snapshot of every version's latest archives, with the ID of the load that stores each archive's chunks.
LATEST_ARCHIVES = TableSpec("newest_archives", f"{_ARCHIVE_FIELDS}, stored_in int")
CHUNKS = TableSpec("pieces", f"{_ARCHIVE_FIELDS}, {archives.CHUNK_FIELDS}")
# Per-load snapshot of the files in the watched folder.
FILE_LISTING = TableSpec("listing", "file_path string, modified_at timestamp_ntz")
# Fallback for legacy stores, which record only the archives ingested by each load and have no snapshot.
_INGESTED_ARCHIVES = TableSpec("archives", _ARCHIVE_FIELDS)

_FROM_FOLDER, _FROM_STREAM = "folder", "exports"


class ExportIngestor(PreparedStore):
    """A prepared table store that ingests a stream of export files.

    Each archive is extracted once, on arrival. Its chunks are retained because the version's other archive
    may arrive, or be replaced, much later. Passwords are never stored. Regardless of how many batches came
    before it, a batch reads only one archive snapshot and the loads containing its versions' chunks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: DataFrame | None = None,
        password: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._categories = categories
        self._password = password

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of export files; see :func:`start_micro_batch_query`."""
        return start_micro_batch_query(files, self.absorb, self.path, trigger_interval)

    def follow(
        self, folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Poll a folder for new or modified exports; see :func:`start_micro_batch_query`.

        A new export usually overwrites the old one, and Spark's file source never reprocesses a path.
        A rate source therefore triggers the batches, and each compares the folder with the last stored listing.
        """
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start_micro_batch_query(
            rate_stream,
            lambda _: self.absorb_folder(folder),
            f"{self.path}/_folder",
            trigger_interval,
        )

    def absorb(self, files: DataFrame) -> None:
        """Ingest one batch of files, ignoring any that are no newer than the corresponding stored archive."""
        source = archives.ZippedExports(files, self._password)
        with self.new_load(_FROM_STREAM) as load_id:
            self._take_in(source, staging.checkpoint(source.catalog()), load_id)

    def absorb_folder(self, folder: str) -> None:
        """Ingest the folder's files that have a new path or a changed modification time, regardless of age."""
        source = archives.ZippedExports.in_folder(self.spark, folder, self._password)
        catalog = staging.checkpoint(source.catalog())
        previous_listing = self.read(FILE_LISTING, self._last_load(_FROM_FOLDER))
        new_files, metrics = staging.checkpoint_with_metrics(
            staging.join_large(
                catalog, previous_listing, ["file_path", "modified_at"], "left_anti"
            )
        )
        if metrics["rows"]:
            with self.new_load(_FROM_FOLDER) as load_id:
                self.write(FILE_LISTING, load_id, catalog)
                self._take_in(source, new_files, load_id)

    def newest_archives(self) -> DataFrame:
        """Return the latest archive per version and format, with the ID of the load that extracted it."""
        snapshot = self.read(
            LATEST_ARCHIVES, self._last_load(_FROM_FOLDER, _FROM_STREAM)
        ).drop(LOAD_ID_COLUMN)
        return (
            snapshot.withColumnRenamed("stored_in", LOAD_ID_COLUMN)
            if snapshot.inputFiles()
            else self.read(_INGESTED_ARCHIVES)
        )

    def _last_load(self, *labels: str) -> list[int]:
        return [load_id for load_id, label in self.loads().items() if label in labels][
            -1:
        ]

    def _take_in(
        self, source: archives.ZippedExports, catalog: DataFrame, load_id: int
    ) -> None:
        self.write(
            LATEST_ARCHIVES,
            load_id,
            self._newest_with(catalog, load_id).withColumnRenamed(
                LOAD_ID_COLUMN, "stored_in"
            ),
        )
        latest_archives = (
            self.read(LATEST_ARCHIVES, [load_id])
            .drop(LOAD_ID_COLUMN)
            .withColumnRenamed("stored_in", LOAD_ID_COLUMN)
        )
        has_changed = (
            F.max(LOAD_ID_COLUMN).over(Window.partitionBy(*VERSION)) == load_id
        )
        affected_archives = latest_archives.withColumns(
            {"_changed": has_changed, "reject_reason": F.lit(None).cast("string")}
        )
        affected_archives = staging.prepare_lookup(
            affected_archives.where("_changed").drop("_changed")
        )
        new_archives = affected_archives.where(F.col(LOAD_ID_COLUMN) == load_id).drop(
            LOAD_ID_COLUMN, "reject_reason"
        )
        self.write(CHUNKS, load_id, source.pieces(new_archives))
        chunks = self.read(CHUNKS, get_load_ids(affected_archives)).join(
            affected_archives, ["file_path", LOAD_ID_COLUMN], "left_semi"
        )
        contents = ExportContents.of(
            exports.pair_archives(affected_archives), chunks, self._categories, catalog
        )
        write_export_contents(self, load_id, contents)

    def _newest_with(self, catalog: DataFrame, load_id: int) -> DataFrame:
        """Return the latest archive per version and format across stored archives and this load's files."""
        accepted = catalog.where(F.col("reject_reason").isNull()).withColumn(
            LOAD_ID_COLUMN, F.lit(load_id)
        )
        existing = self.newest_archives()
        newest_first = Window.partitionBy(*VERSION, "file_format").orderBy(
            F.desc("modified_at"), F.desc("file_path"), LOAD_ID_COLUMN
        )
        return (
            staging.union([existing, accepted.select(*existing.columns)])
            .withColumn("_age", F.row_number().over(newest_first))
            .where(F.col("_age") == 1)
            .drop("_age")
        )
