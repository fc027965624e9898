"""Import exports into the prepared table store."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.sources import exports
from fieldaudit.sources.contents import ExportContents, ExportSource
from fieldaudit.sources.prepared import LOADED, REJECTS, PreparedStore
from fieldaudit.sources.store import LOAD_ID_COLUMN


def import_exports(
    source: ExportSource,
    categories_df: DataFrame | None,
    store: PreparedStore,
    selection: exports.Selection = exports.Selection(),
    reload: bool = False,
    versions_per_load: int = 5000,
) -> DataFrame:
    """Load the selected versions, and return the status and row counts of each.

    ``categories_df`` provides the shared option lists for questionnaires without workbooks. Versions
    that are already loaded are reused unless ``reload`` is set. The rest are loaded in batches of about
    ``versions_per_load``, so an interrupted import loses at most one batch. Invalid names,
    unreadable files and invalid lines are recorded in :meth:`PreparedStore.rejects`.
    """
    catalog_df = source.catalog()
    pending_df = selected_df = staging.checkpoint(
        selection.of(source.versions(catalog_df))
    )
    if store.loads() and not reload:
        pending_df = selected_df.join(
            store.versions().where(F.col("status") == LOADED), VERSION, "left_anti"
        )
    pending_df, metrics = staging.checkpoint_with_metrics(pending_df)

    num_batches = max(math.ceil(metrics["rows"] / versions_per_load), 1)
    for batch_index in range(num_batches):
        versions_df = (
            pending_df.where(
                F.pmod(F.xxhash64(*VERSION), F.lit(num_batches)) == batch_index
            )
            if num_batches > 1
            else pending_df
        )
        contents = ExportContents.read(
            source,
            versions_df,
            categories_df,
            catalog_df.limit(0) if batch_index else catalog_df,
        )
        with store.new_load("import") as load_id:
            write_export_contents(store, load_id, contents)
    return store.versions().join(selected_df.select(*VERSION), VERSION, "left_semi")


def write_export_contents(
    store: PreparedStore, load_id: int, contents: ExportContents
) -> None:
    """Overwrite the stored versions with their export contents and write the rejected records."""
    staging.run_in_parallel(
        store.spark,
        lambda: store.replace_versions(
            load_id, contents.statuses, contents.tables, contents.are_small
        ),
        lambda: contents.report_rejects(
            lambda rejects_df: store.write(REJECTS, load_id, rejects_df)
        ),
    )


def with_control_totals(versions_df: DataFrame, store: PreparedStore) -> DataFrame:
    """Add each loaded version's totals for source reconciliation: rejected lines, options and text lengths."""
    _, events_df, answers_df = store.tables()
    rejected_lines_df = (
        store.rejects()
        .dropna(subset="line_no")
        .join(versions_df, [*VERSION, LOAD_ID_COLUMN], "left_semi")
    )
    metrics_df = staging.union(
        [
            rejected_lines_df.select(*VERSION, F.lit(1).alias("rejected_lines")),
            answers_df.selectExpr(
                *VERSION,
                "n_answers AS option_total",
                "length(value_text) AS answer_chars"
            ),
            events_df.select(*VERSION, F.length("answer").alias("event_chars")),
        ]
    )
    metric_cols = metrics_df.drop(*VERSION).columns
    totals_df = metrics_df.groupBy(*VERSION).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    zero_filled_cols = {
        name: F.when(F.col("status") == LOADED, F.zeroifnull(name))
        for name in metric_cols
    }
    return staging.join_large(versions_df, totals_df, VERSION, "left").withColumns(
        zero_filled_cols
    )
