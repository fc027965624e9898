"""Catalog export archives, validate their file names and select which ones to import.

A survey's folder contains files named ``<questionnaire>_<version>_<format>_<status>.zip``.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import SURVEY, VERSION
from fieldaudit.operators import groups

ALL_VERSIONS = "all"
EVENT_FORMAT = "Paradata"
ANSWER_FORMAT = "Tabular"

# Formats and interview statuses allowed in a file name.
_FORMATS = ("Tabular", "STATA", "SPSS", "Paradata")
_STATUSES = (
    "All",
    "Approved",
    "InterviewerAssigned",
    "ApprovedBySupervisor",
    "ApprovedByHQ",
    "ApprovedByHeadquarters",
)
_MAX_SURVEYS_IN_MESSAGE = 10


class VersionChoiceError(ValueError):
    """Raised when a survey has multiple versions and none were specified."""


@dataclass(frozen=True)
class Selection:
    """A filter that selects exports by survey and version.

    Attributes:
        surveys: Survey names, or None for all.
        versions: ``"all"``, version names like ``hh_2``, or None when each survey has only one.
    """

    surveys: Collection[str] | None = None
    versions: Collection[str] | str | None = None

    def condition(self) -> Column:
        """Return a predicate that matches the selected surveys and versions."""
        is_selected = F.lit(True)
        if self.surveys is not None:
            is_selected &= F.col("survey_name").isin(*self.surveys)
        if self.versions not in (None, ALL_VERSIONS):
            version_names = (
                [self.versions] if isinstance(self.versions, str) else self.versions
            )
            is_selected &= F.col("survey_version").isin(*version_names)
        return is_selected

    def of(self, versions: DataFrame) -> DataFrame:
        """Apply this selection to a DataFrame with one row per version.

        Versions of a survey are scored together, which is only valid if they are compatible. A survey
        with multiple versions therefore raises :class:`VersionChoiceError` unless versions were specified.
        """
        selected_versions = versions.where(self.condition())
        if self.versions is None:
            ambiguous_surveys = (
                selected_versions.groupBy(*SURVEY).count().where(F.col("count") > 1)
            )
            if survey_names := [
                row.survey_name
                for row in ambiguous_surveys.orderBy(*SURVEY).take(
                    _MAX_SURVEYS_IN_MESSAGE
                )
            ]:
                n_omitted = ambiguous_surveys.count() - len(survey_names)
                formatted_names = ", ".join(survey_names) + (
                    f" and {n_omitted} more" if n_omitted else ""
                )
                raise VersionChoiceError(
                    f"choose all or some versions of: {formatted_names}"
                )
        return selected_versions


ALL_EXPORTS = Selection(versions=ALL_VERSIONS)


def catalog(files: DataFrame) -> DataFrame:
    """Add the fields parsed from each file name, or the ``reject_reason`` for its first failed validation."""
    file_name = F.substring_index("file_path", "/", -1)
    pattern = r"(?s)\A(.*)_([^_]*)_([^_]*)_([^_]*)\.zip\z"
    questionnaire, version, file_format, status = (
        F.regexp_extract(file_name, pattern, i) for i in range(1, 5)
    )
    reject_reason = (
        F.when(~file_name.endswith(".zip"), "extension")
        .when(~file_name.rlike(pattern), "pieces")
        .when(~version.rlike(r"\A[0-9]{1,9}\z"), "version")
        .when(~file_format.isin(*_FORMATS), "format")
        .when(~status.isin(*_STATUSES), "status")
    )
    version_number = version.try_cast("int")
    parsed_columns = {
        "questionnaire": questionnaire,
        "version_number": version_number,
        "survey_version": F.concat_ws("_", questionnaire, version_number),
        "file_format": F.when(file_format == EVENT_FORMAT, EVENT_FORMAT).otherwise(
            ANSWER_FORMAT
        ),
        "interview_status": status,
    }
    is_valid = F.col("reject_reason").isNull()
    return files.withColumns(
        {
            "survey_name": F.substring_index("file_path", "/", 1),
            "reject_reason": reject_reason,
        }
    ).withColumns(
        {column: F.when(is_valid, expr) for column, expr in parsed_columns.items()}
    )


def rejected_names(file_catalog: DataFrame) -> DataFrame:
    """Return the files with invalid names and the ``reason`` each was rejected."""
    return file_catalog.select(
        "file_path", F.col("reject_reason").alias("reason")
    ).dropna()


def pair_archives(file_catalog: DataFrame) -> DataFrame:
    """Return one row per survey version, with its latest event archive and latest answer archive."""

    def get_latest_archive(file_format: str) -> Column:
        return F.max(
            F.when(
                F.col("file_format") == file_format,
                F.struct("modified_at", "file_path"),
            )
        )

    event_archive = get_latest_archive(EVENT_FORMAT)
    answer_archive = get_latest_archive(ANSWER_FORMAT)
    return (
        file_catalog.where(F.col("reject_reason").isNull())
        .groupBy(*VERSION)
        .agg(
            event_archive["file_path"].alias("paradata_path"),
            answer_archive["file_path"].alias("tabular_path"),
            F.count(F.lit(1)).alias("n_files"),
            (event_archive.isNotNull() & answer_archive.isNotNull()).alias(
                "is_complete"
            ),
        )
    )


def select_versions(file_catalog: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected :func:`pair_archives` rows. ``needs_version_choice`` flags multi-version surveys."""
    versions = groups.with_group_size(
        *groups.checkpoint_and_size_groups(pair_archives(file_catalog), SURVEY),
        "n_versions",
    )
    return selection.of(
        versions.withColumn("needs_version_choice", F.col("n_versions") > 1)
    )


def get_version_archives(versions: DataFrame, *formats: str) -> DataFrame:
    """Return the ``file_format`` and ``file_path`` of each version's archives in the given formats."""
    column_by_format = {EVENT_FORMAT: "paradata_path", ANSWER_FORMAT: "tabular_path"}
    path_columns = [
        F.col(column_by_format[file_format]).alias(file_format)
        for file_format in formats
    ]
    return versions.unpivot(VERSION, path_columns, "file_format", "file_path").dropna(
        subset="file_path"
    )
