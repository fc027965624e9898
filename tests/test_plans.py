"""Check the physical plan properties that determine whether the jobs scale to large data."""

import io
import re
import threading
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.operators import groups, staging
from fieldaudit.operators.histogram import with_quantiles
from fieldaudit.queries import events, inputs, locations, scores
from fieldaudit.sources import exports
from fieldaudit.sources.archives import ZippedExports
from fieldaudit.sources.contents import ExportContents
from fieldaudit.sources.tables import RawTables
from tests import made_up
from tests.support import TINY_BOUNDS, configured, get_data_folder

# Steps run concurrently and share stdout, so only one may capture its plan at a time.
_PRINT_LOCK = threading.Lock()


def plan_of(df: DataFrame) -> str:
    with _PRINT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame checkpointed or staged during a test."""
    plans = []

    def capture_plans(stage_fn):
        def wrapper(df, *args):
            plans.append(plan_of(df))
            return stage_fn(df, *args)

        return wrapper

    for name in ("_store", "stage_table"):
        monkeypatch.setattr(staging, name, capture_plans(getattr(staging, name)))
    return plans


@pytest.mark.parametrize(
    "query",
    [scores.score_first_digit, scores.score_answer_duration, locations.gps_proximity],
)
def test_single_score_queries_scan_event_parameters_once(spark, staged_plans, query):
    plans = "\n".join(
        [plan_of(query(spark, get_data_folder("sf0.001"))), *staged_plans]
    )
    assert (
        plans.count("paradata.parquet]") == 2
        and len(re.findall("ReadSchema:.*parameters", plans)) == 1
    )


def test_import_parses_each_content_type_once(spark, staged_plans):
    source = ZippedExports(
        RawTables(spark, get_data_folder("sf0.001")).read("export_files")
    )
    contents = ExportContents.read(
        source, source.versions(source.catalog()), None, source.catalog()
    )
    plans = "\n".join(
        [*map(plan_of, [*contents.tables, contents.rejects]), *staged_plans]
    )
    assert sorted(re.findall(r"Condition : .*content#\d+ = (\w+)", plans)) == [
        "answers",
        "document",
        "events",
    ]


def test_all_event_features_share_one_shuffle(spark, staged_plans):
    assert inputs.fieldwork(spark, get_data_folder("sf0.001")).trail.count()
    assert parse_plan_operators(staged_plans[-1]).count("Exchange") == 1


def test_scans_prune_unused_columns(spark):
    plan = plan_of(events.translation_positions(spark, get_data_folder("sf0.001")))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "interview__id",
        "survey_name",
        "event_order",
        "event",
        "role",
    }


def test_only_lookups_within_row_and_size_limits_are_broadcast(spark):
    df, lookup_df = spark.range(1000), spark.range(20)
    large_columns = [
        F.array_repeat("id", 100),
        F.struct(F.array_repeat("id", 100)),
        F.repeat(F.lit("x"), 1000),
    ]
    with configured(spark, {staging.BROADCAST_ROWS: 20}):
        original_conf = spark.conf.getAll
        join_operators = [
            parse_plan_operators(plan_of(staging.attach(df, right_df, ["id"])))
            for right_df in (
                lookup_df,
                spark.range(21),
                *(lookup_df.withColumn("bulk", column) for column in large_columns),
            )
        ]
        assert spark.conf.getAll == original_conf
    assert ["BroadcastHashJoin" in operators for operators in join_operators] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_large_group_quantiles_use_range_partitioning(spark, staged_plans):
    with configured(spark, TINY_BOUNDS):
        df, grouping = groups.checkpoint_and_size_groups(
            spark.range(1000).withColumn("g", F.col("id") % 2), ["g"]
        )
        plans = "\n".join(
            [plan_of(with_quantiles(df, "id", grouping, median=0.5)), *staged_plans]
        )
    assert "rangepartitioning" in plans and "percentile" not in plans


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = SparkSession.builder.config(
        "spark.checkpoint.dir", str(tmp_path)
    ).getOrCreate()
    dfs = [
        staging.checkpoint(session.range(3)),
        staging.stage_table(session.range(3), "numbers"),
    ]
    assert {path.name.split("-")[0] for path in tmp_path.glob("*/*")} == {
        "rdd",
        "numbers",
    }
    assert [df.count() for df in dfs] == [3, 3]


def test_unselected_archives_are_not_opened(spark, tmp_path: Path):
    archive = made_up.make_event_archive("i1")
    made_up.write_files(
        tmp_path,
        {f"{survey}/hh_1_Paradata_All.zip": archive for survey in ("wanted", "other")},
    )
    source = ZippedExports.in_folder(spark, str(tmp_path))
    versions = exports.Selection(surveys=["wanted"]).of(
        source.versions(source.catalog())
    )
    chunks_df = source.pieces(
        staging.prepare_lookup(
            exports.get_version_archives(versions, exports.EVENT_FORMAT)
        )
    )
    (tmp_path / "other" / "hh_1_Paradata_All.zip").unlink()
    assert [row.survey_name for row in chunks_df.collect()] == ["wanted"]
