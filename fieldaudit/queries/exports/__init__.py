"""Queries that catalog, inspect and import survey exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.jobs import importing
from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.queries.inputs import UNIT_KEYS, resolve_output_folder
from fieldaudit.sources import archives, exports, pieces
from fieldaudit.sources.files import BlockFileSource
from fieldaudit.sources.prepared import PreparedStore
from fieldaudit.sources.tables import RawTables
from fieldaudit.sources.unzipped import VersionFolderSource

IMPORT_COLUMNS = [
    *VERSION,
    "status",
    "node_rows",
    "event_rows",
    "answer_rows",
    "unanswered_rows",
]

_CELL_KEYS = [
    *VERSION,
    "member_path",
    "row_no",
    "column_name",
    "interview__id",
    "roster_level",
]


def export_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List export files with the metadata parsed from their names, or the reject reason for invalid names."""
    return exports.catalog(_files(spark, folder)).select(
        "file_path",
        "survey_name",
        "reject_reason",
        "questionnaire",
        "version_number",
        "survey_version",
        "file_format",
        "interview_status",
    )


def export_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List survey versions with their latest event and answer archives."""
    versions = exports.select_versions(
        exports.catalog(_files(spark, folder)), exports.ALL_EXPORTS
    )
    return versions.select(
        *VERSION,
        "paradata_path",
        "tabular_path",
        "n_files",
        "is_complete",
        "needs_version_choice",
    )


def archive_members(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List archive members with their size and SHA-256 digest, and write read errors to ``output``."""
    valid_exports = exports.catalog(_files(spark, folder)).where(
        F.col("reject_reason").isNull()
    )
    files = staging.spread(
        valid_exports.select("file_path", "zip_password", "file_bytes"), ["file_path"]
    )
    members = staging.checkpoint(archives.list_members(files))
    archives.rejected_files(members).write.parquet(
        resolve_output_folder(spark, output, "rejects")
    )
    return members.select(
        "file_path",
        F.coalesce("member_path", F.lit("")).alias("member_path"),
        F.col("error").isNull().alias("is_readable"),
        "size_bytes",
        "content_sha256",
    )


def archive_paradata(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse each version's event log into typed rows. Return valid rows and write invalid ones to ``output``."""
    events = staging.stage_table(
        pieces.parse_events(_load_readable_chunks(spark, folder, exports.EVENT_FORMAT)),
        "lines",
    )
    pieces.invalid(events).write.parquet(
        resolve_output_folder(spark, output, "rejects")
    )
    return pieces.filter_valid_rows(events)


def archive_tab_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty cells of all tab-separated answer files as raw text."""
    return _load_answer_cells(spark, folder, ".tab").select(
        *_CELL_KEYS, F.col("cell").alias("cell_text")
    )


def archive_stata_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty cells of all Stata answer files, with ``.a`` as the unanswered sentinel."""
    cell = F.col("cell")
    is_number = F.col("is_number")
    return _load_answer_cells(spark, folder, ".dta").select(
        *_CELL_KEYS,
        F.when(~is_number, cell).alias("cell_text"),
        F.when(is_number, cell.try_cast("double")).alias("cell_number"),
    )


def import_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import all versions into the store at ``output`` and return their status and row counts."""
    raw = RawTables(spark, folder)
    store = PreparedStore(spark, resolve_output_folder(spark, output, "prepared"))
    source = archives.ZippedExports(raw.read("export_files"))
    categories = raw.read("answer_categories")
    return importing.import_exports(
        source, categories, store, exports.ALL_EXPORTS
    ).select(*IMPORT_COLUMNS)


def unzipped_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import all unzipped version folders into the store at ``output`` and return a summary with control totals."""
    store = PreparedStore(spark, resolve_output_folder(spark, output, "prepared"))
    import_summary = importing.import_exports(
        _version_folders(spark, folder), None, store, exports.ALL_EXPORTS
    )
    control_total_columns = [
        "rejected_lines",
        "option_total",
        "event_chars",
        "answer_chars",
    ]
    return importing.with_control_totals(import_summary, store).select(
        *IMPORT_COLUMNS, *control_total_columns
    )


def category_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each unzipped version's shared option lists, and record rejected files with reasons in ``output``."""
    source = _version_folders(spark, folder)
    questionnaires = source.catalog().where(
        F.col("member_path").startswith("Questionnaire/")
    )
    chunks = staging.stage_table(source.pieces(questionnaires).drop("text"), "pieces")
    archives.rejected_files(chunks).write.parquet(
        resolve_output_folder(spark, output, "rejects")
    )
    return pieces.options(archives.filter_readable(chunks))


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List misnamed files, unreadable archives and invalid lines, including those of superseded exports."""
    source = archives.ZippedExports(_files(spark, folder))
    valid_exports = source.catalog().where(F.col("reject_reason").isNull())
    chunks = _unpack_and_stage(
        source, valid_exports.select("file_path", "file_format", *VERSION)
    )
    readable_chunks = archives.filter_readable(chunks)
    parsed_tables = pieces.parse_events(readable_chunks), pieces.parse_answers(
        readable_chunks
    )
    return pieces.union_rejects(source.catalog(), chunks, *parsed_tables).drop(*VERSION)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return RawTables(spark, folder).read("export_files")


def _version_folders(spark: SparkSession, folder: str) -> VersionFolderSource:
    return VersionFolderSource(
        BlockFileSource(RawTables(spark, folder).read("unzipped_files"))
    )


def _unpack_and_stage(
    source: archives.ZippedExports, selected_files: DataFrame
) -> DataFrame:
    return staging.stage_table(
        source.pieces(staging.prepare_lookup(selected_files)), "pieces"
    )


def _load_readable_chunks(
    spark: SparkSession, folder: str, file_format: str
) -> DataFrame:
    source = archives.ZippedExports(_files(spark, folder))
    latest_archives = exports.get_version_archives(
        source.versions(source.catalog()), file_format
    )
    return archives.filter_readable(_unpack_and_stage(source, latest_archives))


def _load_answer_cells(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    chunks = _load_readable_chunks(spark, folder, exports.ANSWER_FORMAT)
    return pieces.answer_cells(chunks.where(F.col("member_path").endswith(extension)))
