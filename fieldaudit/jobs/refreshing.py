"""Recurring jobs that refresh the stored prepared tables and scores during fieldwork."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import UNIT, VERSION
from fieldaudit.operators import staging
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.risk import Scores
from fieldaudit.settings import Settings
from fieldaudit.sources.microdata import prepare_answers
from fieldaudit.sources.paradata import deduplicate_events, prepare_events
from fieldaudit.sources.prepared import LOADED, PreparedStore, PreparedTables
from fieldaudit.sources.questionnaire import build_question_lookup
from fieldaudit.sources.store import LOAD_ID_COLUMN, Store, TableSpec
from fieldaudit.sources.tables import RawTables

SCORES_TABLE = TableSpec(
    "risk_scores",
    "survey_name string, interview__id string, responsible string, is_new boolean,"
    " previous_score double, unit_risk_score double",
)


def refresh_prepared_tables(
    raw_tables: RawTables, store: PreparedStore, reload: bool = False
) -> int | None:
    """Refresh the versions that are new or have received events since their last load.

    With ``reload``, run a full refresh. Returns the new load id, or None if nothing changed.
    """
    source_dfs = [raw_tables.read("questionnaires"), *raw_tables.wide]
    version_key_dfs = [
        raw_tables.paradata.select(*VERSION, "received_at"),
        *(df.select(*VERSION) for df in source_dfs),
    ]
    versions_df = (
        staging.union(version_key_dfs)
        .groupBy(*VERSION)
        .agg(F.max("received_at").alias("_latest"))
    )
    is_current = F.col("status").isNotNull() & (
        F.col("_latest").isNull() | (F.col("_latest") <= F.col("last_received_at"))
    )
    changed_df, metrics = staging.checkpoint_with_metrics(
        versions_df.join(store.versions(), VERSION, "left")
        .where(F.lit(reload) | ~is_current.eqNullSafe(True))
        .select(*VERSION, F.lit(LOADED).alias("status"))
    )
    if not metrics["rows"]:
        return None

    def filter_changed_versions(df: DataFrame) -> DataFrame:
        return df.join(
            staging.hint_by_size(changed_df, metrics["rows"]), VERSION, "left_semi"
        )

    def range_partition(df: DataFrame) -> DataFrame:
        return staging.into_ranges(
            df, [*VERSION, "interview__id"], growth=len(df.columns)
        )

    nodes_df = staging.checkpoint(filter_changed_versions(raw_tables.nodes()))
    questions_df = build_question_lookup(nodes_df)
    events_df = prepare_events(
        deduplicate_events(filter_changed_versions(raw_tables.paradata)), questions_df
    )
    answers_df = prepare_answers(
        [
            range_partition(filter_changed_versions(wide_df))
            for wide_df in raw_tables.wide
        ],
        questions_df,
    )
    with store.new_load("refresh") as load_id:
        store.replace_versions(
            load_id,
            changed_df,
            PreparedTables(nodes_df, events_df, answers_df),
            are_arranged=True,
        )
    return load_id


def refresh_scores(
    raw_tables: RawTables, store: Store, settings: Settings = Settings()
) -> DataFrame:
    """Rescore all data up to ``raw_tables.as_of``, merge the result into the stored scores and return them.

    Every run affects all scores, so the merge rewrites the whole table: new units are inserted, existing
    units record their ``previous_score``, and units excluded by a late-arriving cut-off are deleted.
    Rescoring is skipped if the latest run used the same as-of time and settings.
    """
    as_of = raw_tables.as_of
    if as_of is None:
        (max_received_at,) = raw_tables.paradata.agg(F.max("received_at")).first()
        if max_received_at is None:
            return read_latest_scores(store)
        as_of = max_received_at + timedelta(microseconds=1)
    load_label = f"as-of-{as_of:%Y%m%dT%H%M%S%f}-{settings.digest()}"
    if load_label not in list(store.loads().values())[-1:]:
        risk_df = Scores.of(Fieldwork.from_raw(raw_tables, settings)).risk(settings)
        previous_df = read_latest_scores(store).select(
            *UNIT, F.col("unit_risk_score").alias("previous_score")
        )
        merged_df = staging.join_large(risk_df, previous_df, UNIT, "left")
        with store.new_load(load_label) as load_id:
            store.write(
                SCORES_TABLE,
                load_id,
                merged_df.withColumn("is_new", F.col("previous_score").isNull()),
            )
    return read_latest_scores(store)


def read_latest_scores(store: Store) -> DataFrame:
    """Read the scores from the latest completed run."""
    return store.read(SCORES_TABLE, list(store.loads())[-1:]).drop(LOAD_ID_COLUMN)
