"""Extract ZIP exports in parallel. An unreadable archive yields an ``error`` row instead of failing the job.

ZIP files aren't splittable, so each is extracted by a single task. That task only decompresses: it
streams each member into *chunks* of a few megabytes, which Spark then parses in parallel.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import IO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.operators import staging
from fieldaudit.sources import exports
from fieldaudit.sources.exports import ANSWER_FORMAT, EVENT_FORMAT
from fieldaudit.sources.files import (
    FolderFileSource,
    Record,
    format_error,
    flat_map_files,
    spool_blocks,
)
from fieldaudit.sources.stata import read_stata_chunks
from fieldaudit.sources.workbooks import read_options

# Chunk content types. The first three are required for an import.
EVENTS, ANSWERS, DOCUMENT = NEEDED_CONTENTS = ("events", "answers", "document")
OPTIONS = "options"

# The questionnaire archive nested in an export, and the path prefix of its extracted members.
NESTED_ARCHIVE = "Questionnaire/content.zip"
NESTED_PREFIX = "Questionnaire/content/"
# Member path pattern for each content type. System tables are excluded because they contain no answers.
MEMBER_PATTERNS = {
    EVENTS: r"paradata\.tab",
    ANSWERS: r"(?!interview__|assignment__|paradata\.tab)[^/]*\.(?:tab|dta)",
    DOCUMENT: NESTED_PREFIX + r"document\.json",
    OPTIONS: NESTED_PREFIX + r"Categories/([^/]+)\.xlsx",
}

_CHUNK_SIZE_CHARS = 4 << 20

_MEMBER_FIELDS = (
    "member_path string, size_bytes bigint, content_sha256 string, error string"
)
CHUNK_FIELDS = (
    "member_path string, content string, header array<string>, first_row bigint, text string,"
    " rows array<array<string>>, is_number array<boolean>, error string"
)

Members = Iterator[tuple[str, IO[bytes]]]


@dataclass(frozen=True)
class ZippedExports:
    """ZIP archives in a folder or a DataFrame like ``export_files``, with an optional fallback password."""

    files: DataFrame | FolderFileSource
    password: str | None = field(default=None, repr=False)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, password: str | None = None
    ) -> ZippedExports:
        """Create a source from a single survey's folder, or a folder with one subfolder per survey."""
        return cls(FolderFileSource(spark, folder), password)

    def catalog(self) -> DataFrame:
        """Return each file's ``file_path``, ``modified_at`` and parsed name, without reading its contents."""
        listing = (
            self.files if isinstance(self.files, DataFrame) else self.files.listing()
        )
        return exports.catalog(listing.select("file_path", "modified_at"))

    def versions(self, file_catalog: DataFrame) -> DataFrame:
        """Return each version with its latest event and answer archives."""
        return exports.pair_archives(file_catalog)

    def version_pieces(self, versions: DataFrame, max_versions: int) -> DataFrame:
        """Extract the chunks of the given complete versions. ``max_versions`` is an upper bound on their count."""
        requested_files = exports.get_version_archives(
            versions, EVENT_FORMAT, ANSWER_FORMAT
        )
        return self.pieces(staging.hint_by_size(requested_files, 2 * max_versions))

    def pieces(self, requested_files: DataFrame) -> DataFrame:
        """Extract chunks from the archives listed by ``file_path`` and ``file_format``, opening no others."""
        if isinstance(self.files, FolderFileSource):
            return unpack(self.files.contents(requested_files), self.password)
        matched_files = self.files.join(
            requested_files,
            [
                name
                for name in ("file_path", "modified_at")
                if name in requested_files.columns
            ],
        )
        # A single table block holds many archives, so repartition them across all tasks.
        return unpack(staging.spread(matched_files, ["file_path"]), self.password)


def list_members(archives: DataFrame, password: str | None = None) -> DataFrame:
    """Return one row per member with its size and SHA-256, or one ``error`` row per unreadable archive."""

    def read_member_metadata(archive: Record, stream: IO[bytes]) -> list[Record]:
        members = _members(stream, _resolve_password(archive, password))
        return [
            {"member_path": name, **_size_and_digest(member_stream)}
            for name, member_stream in members
        ]

    return flat_map_files(archives, read_member_metadata, _MEMBER_FIELDS)


def unpack(archives: DataFrame, password: str | None = None) -> DataFrame:
    """Extract the members needed for an import into chunks, based on each archive's ``file_format``.

    Tab file chunks hold complete lines in ``text``; Stata chunks hold ``rows`` of cells and an
    ``is_number`` flag per column. Both include the ``header`` and the ``first_row`` number. A workbook
    yields ``rows`` of code and title, or its own ``error``. Archive corruption may only be detected after
    some chunks have been emitted, so pass the materialized result through :func:`filter_readable`.

    The password is captured in the task closure, so it never appears in a query plan or stored table.
    """

    def read_chunks(archive: Record, stream: IO[bytes]) -> Iterator[Record]:
        content_types = (
            [EVENTS]
            if archive["file_format"] == EVENT_FORMAT
            else [ANSWERS, DOCUMENT, OPTIONS]
        )
        return _iter_member_chunks(
            _members(stream, _resolve_password(archive, password)), content_types
        )

    return flat_map_files(archives, read_chunks, CHUNK_FIELDS)


def unpack_members(members: DataFrame) -> DataFrame:
    """Like :func:`unpack`, but each input file is a single export member identified by ``member_path``."""

    def read_chunks(member: Record, stream: IO[bytes]) -> Iterator[Record]:
        return _iter_member_chunks(
            _expand_nested_archive(member["member_path"], stream, None),
            list(MEMBER_PATTERNS),
        )

    return flat_map_files(members, read_chunks, CHUNK_FIELDS)


def filter_readable(chunks: DataFrame) -> DataFrame:
    """Keep only the chunks of files that were fully extracted."""
    unreadable_files = chunks.where(F.col("content").isNull()).select("file_path")
    return chunks.join(
        staging.prepare_lookup(unreadable_files), "file_path", "left_anti"
    )


def rejected_files(records: DataFrame) -> DataFrame:
    """Return the unreadable archives and workbooks, with the error message in ``detail``."""
    reason = F.when(F.col("member_path").isNull(), "unreadable").otherwise(
        "unusable workbook"
    )
    failures = records.where(F.col("error").isNotNull())
    return failures.select(
        "file_path",
        "member_path",
        reason.alias("reason"),
        F.col("error").alias("detail"),
    )


def _resolve_password(archive: Record, fallback_password: str | None) -> bytes | None:
    password = archive.get("zip_password") or fallback_password
    return password.encode() if password else None


def _members(stream: IO[bytes], password: bytes | None, prefix: str = "") -> Members:
    with zipfile.ZipFile(stream) as archive:
        for entry in archive.infolist():
            if not entry.is_dir():
                with archive.open(entry, pwd=password) as member:
                    yield from _expand_nested_archive(
                        prefix + entry.filename, member, password
                    )


def _expand_nested_archive(
    name: str, stream: IO[bytes], password: bytes | None
) -> Members:
    """Yield the member unchanged or, if it is the nested archive, the members it contains."""
    if name == NESTED_ARCHIVE:
        with spool_blocks(_read_blocks(stream)) as nested_archive:
            yield from _members(nested_archive, password, NESTED_PREFIX)
    else:
        yield name, stream


def _iter_member_chunks(members: Members, content_types: list[str]) -> Iterator[Record]:
    """Yield chunks of the members matching ``content_types``. Other members are only checked for corruption."""
    readers = {
        "json": _read_whole_text,
        "tab": _read_tab_chunks,
        "dta": _read_stata_chunks,
        "xlsx": _read_option_list,
    }
    for name, stream in members:
        if content_type := next(
            (c for c in content_types if re.fullmatch(MEMBER_PATTERNS[c], name)), None
        ):
            for chunk in readers[name.rpartition(".")[2]](stream):
                yield {"member_path": name, "content": content_type, **chunk}
        else:
            _size_and_digest(stream)


def _read_blocks(stream: IO[bytes]) -> Iterator[bytes]:
    return iter(lambda: stream.read(1 << 20), b"")


def _size_and_digest(stream: IO[bytes]) -> Record:
    """Return a member's size and SHA-256. Reading to EOF also triggers its ZIP checksum verification."""
    digest, size = hashlib.sha256(), 0
    for block in _read_blocks(stream):
        digest.update(block)
        size += len(block)
    return {"size_bytes": size, "content_sha256": digest.hexdigest()}


def _read_whole_text(stream: IO[bytes]) -> Iterator[Record]:
    yield {"text": stream.read().decode("utf-8-sig", "replace")}


def _read_tab_chunks(stream: IO[bytes]) -> Iterator[Record]:
    reader = io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n")
    header = reader.readline().removesuffix("\n").removesuffix("\r").split("\t")
    first_row = 1
    while text := reader.read(_CHUNK_SIZE_CHARS) + reader.readline():
        text = text.replace("\r\n", "\n").removesuffix("\n")
        yield {"header": header, "first_row": first_row, "text": text}
        first_row += text.count("\n") + 1
    if first_row == 1:
        yield {"header": header, "first_row": first_row}


def _read_stata_chunks(stream: IO[bytes]) -> Iterator[Record]:
    with spool_blocks(_read_blocks(stream)) as spooled_file:
        yield from read_stata_chunks(spooled_file)


def _read_option_list(stream: IO[bytes]) -> Iterator[Record]:
    """Yield a workbook's options. If it is invalid, its questions lose their options but the export still loads."""
    content = stream.read()
    try:
        yield {"rows": read_options(content)}
    except MemoryError:
        raise
    except Exception as error:
        yield {"error": format_error(error)}
