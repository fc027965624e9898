"""Inputs and shared feature tables for a scoring run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import ITEM
from fieldaudit.operators import ordered, staging
from fieldaudit.plans import events as ev
from fieldaudit.plans.items import (
    count_answer_removals,
    item_features,
    build_items_and_events,
    items_and_units,
    unused_event_columns,
    with_behaviour_features,
)
from fieldaudit.plans.units import TIMING_FEATURES, build_unit_features
from fieldaudit.settings import Settings
from fieldaudit.sources.microdata import pack_cells, unpack_cells, prepare_answers
from fieldaudit.sources.paradata import (
    prepare_events,
    parse_event_fields,
    with_question_properties,
)
from fieldaudit.sources.prepared import PreparedTables
from fieldaudit.sources.questionnaire import build_question_lookup
from fieldaudit.sources.tables import RawTables

_EVENT_COLUMNS = [
    *ITEM,
    "survey_version",
    "event",
    "responsible",
    "question_scope",
    "is_last",
]
_TIMESTAMP_COLUMNS = ["timestamp_utc", "timestamp_local"]
_TIMING_COLUMNS = ["event_order", *_TIMESTAMP_COLUMNS, "gap"]


def repartition_wide_tables(raw: RawTables) -> list[DataFrame]:
    """Co-partition the wide answer tables with the event log."""
    repartitioned = ev.repartition_by_interview(
        [pack_cells(df) for df in raw.wide], raw.paradata
    )
    return [unpack_cells(packed, df) for packed, df in zip(repartitioned, raw.wide)]


@dataclass
class Fieldwork:
    """The questions, interviewing events and answers of any number of surveys."""

    questions: DataFrame
    events: DataFrame
    answers: DataFrame
    settings: Settings

    @classmethod
    def from_raw(
        cls,
        raw: RawTables,
        settings: Settings = Settings(),
        node_types: Sequence[str] = (),
    ) -> Fieldwork:
        """Build from the raw event log and wide answer tables, optionally filtering answers by question type."""
        questions, interviewing_events, answers = _prepare_copartitioned_tables(
            raw, raw.paradata, node_types
        )
        return cls(
            questions, prepare_events(interviewing_events, questions), answers, settings
        )

    @classmethod
    def from_prepared(
        cls, prepared: PreparedTables, settings: Settings = Settings()
    ) -> Fieldwork:
        """Build from previously prepared and stored tables."""
        events = ev.interviewing_events(prepared.events)
        return cls(
            build_question_lookup(prepared.nodes), events, prepared.answers, settings
        )

    def item_features(self) -> DataFrame:
        """Return one row of features per item as a single query plan. Use when no other table is needed."""
        return item_features(
            self.answers, self._annotated_events(), self.questions, self.settings
        )

    def items_and_units(self) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`item_features` and the units without features, both from one materialised table."""
        return items_and_units(
            self.answers, self._annotated_events(), self.questions, self.settings
        )

    @cached_property
    def trail(self) -> DataFrame:
        """The events with their order-dependent columns and without their text payloads.

        Accessing this alone does not read the answers. If you also need :attr:`items`, access it first
        to compute both in one pass. Inner answers keep their ``gap``, but their timestamps are nulled,
        as they are costly to store and affect no unit feature; see :func:`ev.with_inner_answer_flag`.
        """
        if "_items_and_trail" in vars(self):
            return self._items_and_trail[1]
        return staging.stage_table(
            self._annotated_events().select(*self._trail_columns()), "trail"
        )

    @property
    def items(self) -> DataFrame:
        """One row per item, with its features."""
        return self._items_and_trail[0]

    @cached_property
    def removals(self) -> DataFrame:
        """The number of deleted answers per unit and question."""
        return count_answer_removals(self.trail)

    @cached_property
    def units(self) -> DataFrame:
        """One row per unit, with its interview's features."""
        items = self.items
        return staging.checkpoint(build_unit_features(self.trail, items, self.settings))

    @cached_property
    def _items_and_trail(self) -> tuple[DataFrame, DataFrame]:
        """The base tables for all scores, so the event log and answers are read, shuffled and sorted only once."""
        trail_columns = self._trail_columns()
        return build_items_and_events(
            self.answers,
            self._annotated_events(),
            self.questions,
            self.settings,
            trail_columns,
        )

    def _trail_columns(self) -> list[str]:
        needs_order = self.settings.uses(
            *TIMING_FEATURES, "days_from_start", "translation_positions"
        )
        timing_columns = (
            [*_TIMING_COLUMNS, *ordered.slice_columns(self.events)]
            if needs_order
            else []
        )
        return [*_EVENT_COLUMNS, *timing_columns]

    def _annotated_events(self) -> DataFrame:
        consent = self.settings.consent
        events = ev.filter_by_consent(self.events, consent) if consent else self.events
        events = with_behaviour_features(
            ev.with_gaps(ev.with_inner_answer_flag(events)), self.settings
        )
        return events.withColumns(
            {
                name: F.when(~F.col("is_inner"), F.col(name))
                for name in _TIMESTAMP_COLUMNS
            }
        )


def items_and_units_from_raw(
    raw: RawTables, settings: Settings, node_types: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute :meth:`Fieldwork.items_and_units` from raw tables. Use when no other table is needed.

    Timestamps and answers make up most of an event's size, and Spark can't prune columns inside a bundle.
    Columns that no feature uses are therefore dropped before the shuffle and added back as nulls.
    """
    parsed_events = parse_event_fields(raw.paradata)
    unused_columns = unused_event_columns(settings)
    questions, interviewing_events, answers = _prepare_copartitioned_tables(
        raw, parsed_events.drop(*unused_columns), node_types
    )
    events = interviewing_events.withColumns(
        {
            name: F.lit(None).cast(parsed_events.schema[name].dataType)
            for name in unused_columns
        }
    )
    return Fieldwork(
        questions, with_question_properties(events, questions), answers, settings
    ).items_and_units()


def _prepare_copartitioned_tables(
    raw: RawTables, events: DataFrame, node_types: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Return the questions, the interviewing events, and the answers co-partitioned with those events."""
    questions, interviewing_events, wide_tables = staging.run_in_parallel(
        raw.spark,
        raw.questions,
        lambda: ev.interviewing_events(events, raw=raw.paradata, bundled=True),
        lambda: repartition_wide_tables(raw),
    )
    return (
        questions,
        interviewing_events,
        prepare_answers(wide_tables, questions, node_types),
    )
