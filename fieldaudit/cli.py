"""Find suspicious interviews in survey fieldwork."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.jobs import importing, refreshing, scoring
from fieldaudit.jobs.backlog import Backlog
from fieldaudit.keys import VERSION
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.reviews import build_review_queue
from fieldaudit.session import build_session
from fieldaudit.settings import Settings, SettingsError
from fieldaudit.sources import exports
from fieldaudit.sources.archives import ZippedExports
from fieldaudit.sources.prepared import LOADED, REJECTS, PreparedStore
from fieldaudit.sources.store import Store
from fieldaudit.sources.tables import WIDE_TABLES, RawTables, SchemaError, read_table
from fieldaudit.sources.unzipped import create_unzipped_source
from fieldaudit.streaming import live_tables
from fieldaudit.streaming.event_log import EventLog, read_event_stream
from fieldaudit.streaming.export_inbox import ExportIngestor

PASSWORD_ENV_VAR = "FIELDAUDIT_ZIP_PASSWORD"

logger = logging.getLogger(__name__)

_OPTIONS = {
    "--exports": {
        "required": True,
        "help": "one survey's ZIP exports, or a subfolder of them per survey",
    },
    "--unzipped": {
        "action": "store_true",
        "help": "the exports are unzipped, into a folder per version",
    },
    "--categories": {
        "help": "Parquet table of the shared option lists that come without a workbook"
    },
    "--surveys": {"nargs": "+", "help": "only these surveys"},
    "--versions": {
        "nargs": "+",
        "help": "'all', or names like hh_2; needed if a survey has several",
    },
    "--tables": {"required": True, "help": "folder with the raw Parquet tables"},
    "--wide-tables": {
        "nargs": "+",
        "default": WIDE_TABLES,
        "help": "names of the answer tables",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "use the events received before this UTC time",
    },
    "--events": {
        "required": True,
        "help": "folder in which Parquet files of raw events arrive",
    },
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--scores": {"required": True, "help": "the store that refresh-scores keeps"},
    "--reload": {
        "action": "store_true",
        "help": "also replace the versions that are stored already",
    },
    "--output": {"required": True, "help": "folder for the CSV reports"},
    "--feature-scores": {
        "action": "store_true",
        "help": "also report the single scores",
    },
    "--settings": {
        "type": Path,
        "help": "TOML file with feature switches and contamination levels",
    },
    "--every": {"help": "keep running, with a batch this often, like '5 minutes'"},
}
_EXPORT_OPTIONS = ("--exports", "--categories")
_SELECTION_OPTIONS = ("--surveys", "--versions")
_TABLE_OPTIONS = ("--tables", "--wide-tables", "--as-of")
_REPORT_OPTIONS = ("--output", "--feature-scores", "--settings")

_MAX_VERSIONS_SHOWN = 100

Arguments = argparse.Namespace


class NothingLoadedError(RuntimeError):
    """None of the selected versions could be loaded or reused."""


def score_exports(spark: SparkSession, args: Arguments) -> None:
    """Write a risk report per survey from zipped exports."""
    source = _build_export_source(spark, args)
    categories_df = _categories(spark, args)
    result = scoring.score_exports(
        spark,
        source,
        categories_df,
        args.output,
        _build_selection(args),
        _settings(args),
        args.feature_scores,
    )
    if not result.n_loaded:
        raise NothingLoadedError(
            f"no version could be loaded; see {args.output}/_skipped"
        )


def import_exports(spark: SparkSession, args: Arguments) -> None:
    """Ingest exports into the stored questionnaire, event and answer tables."""
    source = _build_export_source(spark, args)
    store = PreparedStore(spark, args.store)
    versions_df = importing.import_exports(
        source, _categories(spark, args), store, _build_selection(args), args.reload
    )
    versions_df.orderBy(*VERSION).show(_MAX_VERSIONS_SHOWN, truncate=False)
    status_counts = dict(sorted(versions_df.groupBy("status").count().collect()))
    print(
        f"{sum(status_counts.values())} versions in all:",
        ", ".join(f"{n} {status}" for status, n in status_counts.items()),
    )
    if LOADED not in status_counts:
        raise NothingLoadedError(
            f"no version could be loaded; see {store.path}/{REJECTS.name}"
        )


def score_store(spark: SparkSession, args: Arguments) -> None:
    """Write a risk report per survey from the stored tables."""
    prepared_tables = PreparedStore(spark, args.store).tables(_build_selection(args))
    fieldwork = Fieldwork.from_prepared(prepared_tables, _settings(args))
    scoring.score_fieldwork(fieldwork, args.output, args.feature_scores)


def score_tables(spark: SparkSession, args: Arguments) -> None:
    """Write a risk report per survey from raw Parquet tables."""
    scoring.score_tables(
        _build_raw_tables(spark, args),
        args.output,
        _settings(args),
        args.feature_scores,
    )


def refresh_tables(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the stored tables from the raw tables, by survey version."""
    refreshing.refresh_prepared_tables(
        _build_raw_tables(spark, args), PreparedStore(spark, args.store), args.reload
    )


def refresh_scores(spark: SparkSession, args: Arguments) -> None:
    """Recompute all scores and merge them into the stored score table."""
    refreshing.refresh_scores(
        _build_raw_tables(spark, args), Store(spark, args.store), _settings(args)
    )


def update_backlog(spark: SparkSession, args: Arguments) -> None:
    """Queue interviews for verification from the stored scores, and merge in the reviews."""
    raw_tables = _build_raw_tables(spark, args)
    backlog = Backlog(spark, args.store)
    backlog.merge_queue(
        build_review_queue(
            refreshing.read_latest_scores(Store(spark, args.scores)),
            raw_tables.paradata,
        )
    )
    backlog.merge_reviews(raw_tables.read("review_outcomes"))
    backlog.entries().groupBy("status").count().show()


def follow_exports(spark: SparkSession, args: Arguments) -> None:
    """Ingest exports as they arrive."""
    ingestor = ExportIngestor(
        spark, args.store, _categories(spark, args), os.environ.get(PASSWORD_ENV_VAR)
    )
    ingestor.follow(args.exports, args.every).awaitTermination()


def follow_events(spark: SparkSession, args: Arguments) -> None:
    """Ingest events as they arrive and update the live tables."""
    questions_df = RawTables(spark, args.tables).questions(shared_options=False)
    event_log = EventLog(spark, args.store, questions_df, live_tables.ALL_LIVE_TABLES)
    event_log.start(
        read_event_stream(spark, args.events), args.every
    ).awaitTermination()


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    score_exports: (
        *_EXPORT_OPTIONS,
        "--unzipped",
        *_SELECTION_OPTIONS,
        *_REPORT_OPTIONS,
    ),
    import_exports: (
        *_EXPORT_OPTIONS,
        "--unzipped",
        *_SELECTION_OPTIONS,
        "--store",
        "--reload",
    ),
    score_store: ("--store", *_SELECTION_OPTIONS, *_REPORT_OPTIONS),
    score_tables: (*_TABLE_OPTIONS, *_REPORT_OPTIONS),
    refresh_tables: (*_TABLE_OPTIONS, "--store", "--reload"),
    refresh_scores: (*_TABLE_OPTIONS, "--store", "--settings"),
    update_backlog: (*_TABLE_OPTIONS, "--scores", "--store"),
    follow_exports: (*_EXPORT_OPTIONS, "--store", "--every"),
    follow_events: ("--events", "--tables", "--store", "--every"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the process exit code."""
    parser = argparse.ArgumentParser(
        "fieldaudit",
        description=__doc__,
        epilog=f"Encrypted exports are opened with ${PASSWORD_ENV_VAR}.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldaudit").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (
        NothingLoadedError,
        SchemaError,
        SettingsError,
        exports.VersionChoiceError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_export_source(
    spark: SparkSession, args: Arguments
) -> importing.ExportSource:
    if args.unzipped:
        return create_unzipped_source(spark, args.exports)
    return ZippedExports.in_folder(
        spark, args.exports, os.environ.get(PASSWORD_ENV_VAR)
    )


def _build_raw_tables(spark: SparkSession, args: Arguments) -> RawTables:
    return RawTables(spark, args.tables, args.wide_tables, args.as_of)


def _categories(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        read_table(spark, args.categories, "answer_categories")
        if args.categories
        else None
    )


def _build_selection(args: Arguments) -> exports.Selection:
    select_all_versions = args.versions == [exports.ALL_VERSIONS]
    return exports.Selection(
        args.surveys, exports.ALL_VERSIONS if select_all_versions else args.versions
    )


def _settings(args: Arguments) -> Settings:
    return (
        Settings.from_toml(args.settings.read_text("utf-8"))
        if args.settings
        else Settings()
    )
