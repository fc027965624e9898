"""Supervisor review backlog: interviews awaiting verification and their review outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import INTERVIEW
from fieldaudit.operators.staging import join_large
from fieldaudit.plans.reviews import verdicts
from fieldaudit.sources.store import (
    LOAD_ID_COLUMN,
    Store,
    TableSpec,
    get_latest_records,
)
from fieldaudit.sources.tables import SCHEMAS

BACKLOG_TABLE = TableSpec(
    "backlog",
    "survey_name string, interview__id string, n_reviews bigint, is_fake boolean,"
    " last_reviewed_at timestamp_ntz, is_selected boolean, status string",
)
REVIEWS_TABLE = TableSpec("reviews", SCHEMAS["review_outcomes"])


class Backlog(Store):
    """Table store with one entry per interview and the full history of merged reviews.

    Each merge upserts only the affected entries, recomputing each from all of the interview's
    reviews. Merges are therefore idempotent and order-independent.
    """

    def entries(self) -> DataFrame:
        """Return the latest entry per interview; ``status`` is ``open``, ``closed`` or ``not_needed``."""
        return get_latest_records(self.read(BACKLOG_TABLE), INTERVIEW).drop(
            LOAD_ID_COLUMN
        )

    def unmatched_reviews(self) -> DataFrame:
        """Return the stored reviews whose interview isn't in the backlog yet."""
        return _anti_join(
            self.read(REVIEWS_TABLE).drop(LOAD_ID_COLUMN),
            self.entries(),
            "interview__id",
        )

    def merge_queue(self, queue_df: DataFrame) -> None:
        """Upsert interviews from the review queue. Once selected, an interview stays selected."""
        incoming_df = queue_df.groupBy(*INTERVIEW).agg(
            F.bool_or(F.col("selection") != "none").alias("is_selected")
        )
        existing_df = self.entries().select(
            *INTERVIEW, F.col("is_selected").alias("_was_selected")
        )
        changed_df = join_large(incoming_df, existing_df, INTERVIEW, "left").where(
            F.col("_was_selected").isNull()
            | (F.col("is_selected") & ~F.col("_was_selected"))
        )
        with self.new_load("queue") as load_id:
            self._write_entries(load_id, changed_df)

    def merge_reviews(self, reviews_df: DataFrame) -> None:
        """Append new reviews and update the backlog entries for their interviews."""
        with self.new_load("reviews") as load_id:
            self.write(
                REVIEWS_TABLE,
                load_id,
                _anti_join(
                    reviews_df.distinct(), self.read(REVIEWS_TABLE), "review_id"
                ),
            )
            reviewed_ids_df = (
                self.read(REVIEWS_TABLE, [load_id]).select("interview__id").distinct()
            )
            self._write_entries(
                load_id, join_large(self.entries(), reviewed_ids_df, ["interview__id"])
            )

    def _write_entries(self, load_id: int, interviews_df: DataFrame) -> None:
        outcomes_df = verdicts(self.read(REVIEWS_TABLE, [*self.loads(), load_id]))
        status = (
            F.when(F.col("is_fake").isNotNull(), "closed")
            .when(F.col("is_selected") | (F.col("n_reviews") > 0), "open")
            .otherwise("not_needed")
        )
        entries_df = join_large(
            interviews_df.select(*INTERVIEW, "is_selected"),
            outcomes_df,
            ["interview__id"],
            "left",
        )
        self.write(
            BACKLOG_TABLE,
            load_id,
            entries_df.fillna(0, "n_reviews").withColumn("status", status),
        )


def _anti_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    return join_large(left_df, right_df.select(join_key), [join_key], "left_anti")
