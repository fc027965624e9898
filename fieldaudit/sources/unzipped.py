"""Read exports that have already been unzipped.

This is the ingestion path for very large surveys. ZIP archives aren't splittable, but a plain tab file of
any size can be read in parallel blocks. Built-in Spark functions reassemble lines that span blocks and
produce the same chunks as the archive reader, so downstream import steps handle both sources identically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.folders import Folder
from fieldaudit.keys import VERSION
from fieldaudit.operators import ordered, staging
from fieldaudit.sources import archives, exports
from fieldaudit.sources.files import BlockFileSource, FolderFileSource

_BLOCK_KEY = ["file_path", "byte_offset"]


@dataclass(frozen=True)
class VersionFolderSource:
    """Source for exports where both of a version's archives are extracted into ``<survey>/<version>/``."""

    files: BlockFileSource | FolderFileSource

    def catalog(self) -> DataFrame:
        """List the files in the version folders, with their version and ``member_path``."""
        members = _members(self.files.listing()).withColumnRenamed(
            "folder", "survey_version"
        )
        return members.withColumn("reject_reason", F.lit(None).cast("string"))

    def versions(self, catalog: DataFrame) -> DataFrame:
        """Return one row per non-empty version folder."""
        return catalog.select(*VERSION, F.lit(True).alias("is_complete")).distinct()

    def version_pieces(self, versions: DataFrame, max_versions: int) -> DataFrame:
        """Read the chunks for ``versions``. ``max_versions`` is an upper bound used for the join hint."""
        return self.pieces(
            self.catalog().join(
                staging.hint_by_size(versions, max_versions), VERSION, "left_semi"
            )
        )

    def pieces(self, members: DataFrame) -> DataFrame:
        """Read chunks from the cataloged files, skipping files the import doesn't need."""
        return _read_chunks(self.files, members)


@dataclass(frozen=True)
class UnzippedExportSource:
    """Source for exports extracted under their survey's folder, each in a subfolder named after its archive."""

    files: FolderFileSource

    def catalog(self) -> DataFrame:
        """Catalog each export under its original archive path, using its latest file modification time."""
        listing = (
            self._members()
            .groupBy("export")
            .agg(F.max("modified_at").alias("modified_at"))
        )
        return exports.catalog(listing.withColumnRenamed("export", "file_path"))

    def versions(self, catalog: DataFrame) -> DataFrame:
        """Return each version with its latest event and answer exports."""
        return exports.pair_archives(catalog)

    def version_pieces(self, versions: DataFrame, max_versions: int) -> DataFrame:
        """Read the chunks for complete ``versions``. ``max_versions`` is an upper bound used for the join hint."""
        version_exports = exports.get_version_archives(
            versions, exports.EVENT_FORMAT, exports.ANSWER_FORMAT
        )
        version_exports = staging.hint_by_size(
            version_exports.withColumnRenamed("file_path", "export"), 2 * max_versions
        )
        members = self._members().drop("survey_name").join(version_exports, "export")
        return _read_chunks(self.files, members)

    def _members(self) -> DataFrame:
        members = _members(self.files.listing())
        return members.withColumn(
            "export", F.format_string("%s/%s.zip", "survey_name", "folder")
        )


def create_unzipped_source(
    spark: SparkSession, folder: str
) -> VersionFolderSource | UnzippedExportSource:
    """Create a source for the unzipped exports in one survey's folder, or in one subfolder per survey."""
    find = Folder(spark, folder).find
    files = FolderFileSource(spark, folder, is_one_survey=bool(find("*/Questionnaire")))
    glob_prefix = "" if files.is_one_survey else "*/"
    return (
        UnzippedExportSource(files)
        if find(f"{glob_prefix}*_{exports.EVENT_FORMAT}_*/paradata.tab")
        else VersionFolderSource(files)
    )


def blocks_to_line_chunks(blocks: DataFrame) -> DataFrame:
    """Reassemble each file's byte blocks into line-aligned chunks with ``header``, ``first_row`` and ``text``.

    Each block is split after its first newline. The prefix completes the previous chunk and the suffix
    starts a new one, so a file's first chunk is its header. Only the per-block newline counts are sorted
    to assign row numbers, and the block bytes are shuffled once.
    """
    text = F.col("block_bytes").cast("string")
    block_size = F.length("block_bytes")
    newline_count = block_size - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    counts, metrics = staging.checkpoint_with_metrics(
        blocks.select(*_BLOCK_KEY, newline_count.alias("ends"))
    )
    partition_by = _BLOCK_KEY[:1]
    order_by = _BLOCK_KEY[1:]
    slices = ordered.slices_needed(counts, partition_by, metrics["rows"])
    running_totals = ordered.with_running_total(
        ordered.slice_by_range(counts, partition_by, order_by, slices),
        partition_by,
        order_by,
        F.col("ends"),
        "so_far",
        "total",
    ).withColumn(
        "opens", F.when(F.col("ends") > 0, F.col("so_far") - F.col("ends") + 1)
    )
    boundaries = ordered.with_previous(
        ordered.slice_by_range(running_totals, partition_by, order_by, slices),
        partition_by,
        "byte_offset",
        {"completes": F.col("opens")},
    )

    split_pos = F.octet_length(F.substring_index(text, "\n", 1)) + 1
    parts = F.array(
        F.struct(
            F.zeroifnull("completes").alias("first_row"),
            F.substring("block_bytes", 1, split_pos).alias("part"),
        ),
        F.struct(
            F.col("opens").alias("first_row"),
            F.substring("block_bytes", split_pos + 1, block_size).alias("part"),
        ),
    )
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("byte_offset", F.col("part").cast("string").alias("part"))
        )
    )
    chunk_text = F.replace(
        F.make_valid_utf8(F.array_join(sorted_parts["part"], "")),
        F.lit("\r\n"),
        F.lit("\n"),
    )
    chunks = staging.stage_table(
        blocks.join(staging.hint_by_size(boundaries, metrics["rows"]), _BLOCK_KEY)
        .select(*_BLOCK_KEY, F.inline(parts))
        .where((F.length("part") > 0) | (F.col("first_row") == 0))
        .groupBy("file_path", "first_row")
        .agg(F.regexp_replace(chunk_text, r"\n\z", "").alias("text")),
        "lines",
    )
    is_header = F.col("first_row") == 0
    header = F.split(F.regexp_replace("text", r"\A\uFEFF", ""), "\t").alias("header")
    lines = chunks.withColumn("text", F.when(~is_header, F.col("text")))
    return staging.attach(
        lines, chunks.where(is_header).select("file_path", header), partition_by
    )


def _members(listing: DataFrame) -> DataFrame:
    parts = F.split("file_path", "/", 3)
    path_columns = {
        name: F.get(parts, i)
        for i, name in enumerate(["survey_name", "folder", "member_path"])
    }
    return listing.withColumns(path_columns).dropna(subset="member_path")


def _read_chunks(
    files: BlockFileSource | FolderFileSource, members: DataFrame
) -> DataFrame:
    """Read the required files as chunks. Prefer an extracted questionnaire to a zipped one; never mix the two."""
    path = F.col("member_path")
    content = F.col("content")
    matches = (
        F.when(path.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in archives.MEMBER_PATTERNS.items()
    )
    is_extracted = F.bool_or(content.eqNullSafe(archives.DOCUMENT)).over(
        Window.partitionBy(*VERSION)
    )
    is_nested_archive = path == archives.NESTED_ARCHIVE
    is_used = F.when(is_nested_archive, ~is_extracted).otherwise(
        is_extracted | ~path.startswith(archives.NESTED_PREFIX)
    )
    is_tab = path.endswith(".tab")
    required_files, metrics = staging.checkpoint_with_metrics(
        members.withColumn("content", F.coalesce(*matches))
        .where(content.isNotNull() | is_nested_archive)
        .withColumn("is_used", is_used)
        .where("is_used")
        .select("file_path", *VERSION, "member_path", "content"),
        tab_files=F.count_if(is_tab),
    )
    required_files = staging.prepare_lookup(required_files)
    chunk_dfs = [archives.unpack_members(files.contents(required_files.where(~is_tab)))]
    if metrics["tab_files"]:
        chunk_dfs.append(
            blocks_to_line_chunks(files.text_blocks(required_files.where(is_tab))).join(
                required_files, "file_path"
            )
        )
    return staging.union(chunk_dfs)
