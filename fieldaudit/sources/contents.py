"""Parse survey exports into per-version load statuses, prepared tables and rejected records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.sources import archives, pieces
from fieldaudit.sources.paradata import prepare_events
from fieldaudit.sources.prepared import LOADED, PreparedTables
from fieldaudit.sources.questionnaire import (
    flatten_documents,
    build_question_lookup,
    add_answer_options,
)

logger = logging.getLogger(__name__)

# Maximum number of chunks (a few megabytes each) for a version to fit in a single task.
_CHUNKS_PER_TASK = 16


class ExportSource(Protocol):
    """Interface implemented by ``ZippedExports``, ``VersionFolderSource`` and ``UnzippedExportSource``."""

    def catalog(self) -> DataFrame:
        """Return each file's ``file_path`` with its survey and version, or its ``reject_reason``."""

    def versions(self, file_catalog: DataFrame) -> DataFrame:
        """Return one row per version in the file catalog, with an ``is_complete`` flag."""

    def version_pieces(self, versions: DataFrame, max_versions: int) -> DataFrame:
        """Extract the chunks of the given complete versions. ``max_versions`` is an upper bound on their count."""


@dataclass(frozen=True)
class ExportContents:
    """Extracted exports, split into loadable and rejected versions and parsed once.

    Attributes:
        statuses: Each version's ``status``: ``incomplete`` (an archive is missing), ``unreadable``,
            ``unsupported`` (the events, answers or questionnaire are missing) or ``loaded``.
        tables: The prepared tables of the loaded versions, with duplicate lines removed.
        rejects: The rejected versions, files and lines.
        n_loaded: The number of loaded versions.
        are_small: Whether every version fits in a single task.
    """

    statuses: DataFrame
    tables: PreparedTables
    rejects: DataFrame
    n_loaded: int
    are_small: bool

    @classmethod
    def read(
        cls,
        source: ExportSource,
        versions: DataFrame,
        categories: DataFrame | None,
        file_catalog: DataFrame,
    ) -> ExportContents:
        """Extract and parse the given versions. Files in ``file_catalog`` with invalid names are rejected."""
        versions, metrics = staging.checkpoint_with_metrics(versions)
        chunks = source.version_pieces(versions.where("is_complete"), metrics["rows"])
        return cls.of(
            versions, staging.stage_table(chunks, "pieces"), categories, file_catalog
        )

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        chunks: DataFrame,
        categories: DataFrame | None,
        file_catalog: DataFrame,
    ) -> ExportContents:
        """Like :meth:`read`, but from staged chunks. A version's own option lists override ``categories``."""
        statuses, metrics = staging.checkpoint_with_metrics(
            _compute_version_statuses(versions, chunks),
            most_pieces=F.max("pieces"),
            workbooks=F.sum("workbooks"),
            loaded=F.count_if(F.col("status") == LOADED),
        )
        loaded_versions = staging.hint_by_size(
            statuses.where(F.col("status") == LOADED), metrics["loaded"]
        )
        loadable_chunks = chunks.join(loaded_versions, VERSION, "left_semi")
        version_options = (
            pieces.options(loadable_chunks) if metrics["workbooks"] else None
        )
        flattened_nodes = flatten_documents(
            pieces.extract_questionnaires(loadable_chunks)
        )
        nodes, event_lines, answer_lines = staging.run_in_parallel(
            versions.sparkSession,
            lambda: staging.checkpoint(
                add_answer_options(flattened_nodes, version_options, categories)
            ),
            lambda: staging.stage_table(
                pieces.parse_events(loadable_chunks), "event-lines"
            ),
            lambda: staging.stage_table(
                pieces.parse_answers(loadable_chunks), "answer-lines"
            ),
        )
        questions = build_question_lookup(nodes)
        events = prepare_events(
            pieces.filter_valid_rows(event_lines).distinct(), questions
        )
        # Exports don't record when the server received each event.
        events = events.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))

        rejected_versions = statuses.where(F.col("status") != LOADED).select(
            *VERSION,
            F.concat_ws("/", *VERSION).alias("file_path"),
            F.concat("status", F.lit(" version")).alias("reason"),
        )
        return cls(
            statuses,
            PreparedTables(nodes, events, pieces.answers(answer_lines, questions)),
            staging.union(
                [
                    pieces.union_rejects(
                        file_catalog, chunks, event_lines, answer_lines
                    ),
                    rejected_versions,
                ]
            ),
            metrics["loaded"],
            (metrics["most_pieces"] or 0) <= _CHUNKS_PER_TASK,
        )

    def report_rejects(self, write: Callable[[DataFrame], None]) -> None:
        """Write the rejected records with the ``write`` callback and log their counts."""
        observation = Observation()
        count_exprs = staging.alias_columns(
            all=F.count("reason"), lines=F.count("line_no")
        )
        write(self.rejects.hint("rebalance").observe(observation, *count_exprs))
        if n_rejects := observation.get["all"]:
            n_lines = observation.get["lines"]
            logger.warning(
                "set aside: %d versions or files, and %d lines",
                n_rejects - n_lines,
                n_lines,
            )


def _compute_version_statuses(versions: DataFrame, chunks: DataFrame) -> DataFrame:
    content_type = F.col("content")
    status = (
        F.when(~F.bool_and("is_complete"), "incomplete")
        .when(
            F.bool_or(F.col("error").isNotNull() & content_type.isNull()), "unreadable"
        )
        .when(
            F.least(
                *(F.count_if(content_type == name) for name in archives.NEEDED_CONTENTS)
            )
            > 0,
            LOADED,
        )
        .otherwise("unsupported")
    )
    count_exprs = {
        "pieces": F.count(content_type),
        "workbooks": F.count_if(content_type == archives.OPTIONS),
    }
    status_inputs = [
        versions.select(*VERSION, "is_complete"),
        chunks.select(*VERSION, "content", "error"),
    ]
    return (
        staging.union(status_inputs)
        .groupBy(*VERSION)
        .agg(*staging.alias_columns(status=status, **count_exprs))
    )
