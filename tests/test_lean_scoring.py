"""Single-score queries shuffle only the columns they need, and only once. Uses synthetic interviews."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldaudit.operators import staging
from fieldaudit.operators.tiles import Tiling
from fieldaudit.plans import fieldwork
from fieldaudit.plans.items import feature_columns
from fieldaudit.queries import inputs
from fieldaudit.settings import ALL_FEATURES, Consent, Settings
from tests import made_up
from tests.support import (
    assert_same_rows,
    configured,
    to_pandas,
    measure_shuffle_bytes,
    get_shuffled_columns,
    get_shuffle_partitionings,
    to_spark,
)


def test_gps_scoring_does_not_shuffle_event_timestamps_or_answers(
    spark, tmp_path, written, monkeypatch
):
    rows = made_up.events()
    long_answer = "x" * 100_000
    rows.append(
        rows[0]
        | {
            "event_order": 0,
            "event": "AnswerSet",
            "parameters": f"note||{long_answer}||",
        }
    )
    raw = made_up.write_raw_tables(spark, tmp_path, rows)
    monkeypatch.setattr(inputs, "RawTables", lambda *_: raw)
    inputs.items_and_units(spark, raw.folder, "gps")
    (staged_df,) = written.values()
    assert measure_shuffle_bytes(staged_df) < len(long_answer) / 10
    assert not {"received_at", "timestamp_utc", "timestamp_local"} & set().union(
        *get_shuffled_columns(staged_df)
    )


def test_column_pruning_keeps_event_columns_required_by_each_feature(spark, tmp_path):
    raw = made_up.write_raw_tables(
        spark,
        tmp_path,
        made_up.events("i1") * 2 + made_up.events("i2", responsible=None),
    )
    all_items, all_units = fieldwork.Fieldwork.from_raw(
        raw, Settings(ALL_FEATURES)
    ).items_and_units()
    isolated_features = [
        "answer_hour_set",
        "answer_duration",
        "comment_duration",
        "answer_changed",
        "comment_length",
    ]
    for settings in [
        *(Settings([feature]) for feature in isolated_features),
        Settings(ALL_FEATURES.difference(isolated_features)),
    ]:
        items, units = fieldwork.items_and_units_from_raw(raw, settings)
        assert_same_rows(
            items, all_items.select(*feature_columns(settings)), tolerance=0
        )
        assert_same_rows(units, all_units)


def test_consent_filter_applies_when_no_feature_reads_answers(spark, tmp_path):
    raw = made_up.write_raw_tables(
        spark,
        tmp_path,
        made_up.events("i1") + made_up.events("i2", parameters="consent||2||"),
    )
    _, units = fieldwork.items_and_units_from_raw(
        raw, Settings(["gps"], consent=Consent("consent", "1"))
    )
    assert units.collect() == [("i1", "pilot", "ana")]


def test_executor_scale_up_does_not_add_a_shuffle(spark, tmp_path, monkeypatch):
    raw = made_up.write_raw_tables(spark, tmp_path, made_up.events())
    partition_counts = count(2)
    monkeypatch.setattr(staging, "partitions_for", lambda *_: next(partition_counts))
    assert (
        len(
            set(
                get_shuffle_partitionings(
                    fieldwork.Fieldwork.from_raw(raw, Settings(["gps"])).item_features()
                )
            )
        )
        == 1
    )


def test_tiling_writes_points_once_regardless_of_tree_depth(spark, written):
    points = pd.DataFrame(
        np.random.default_rng(5).random((1000, 2)), columns=["x", "y"]
    ).assign(g="one", weight=1)
    with configured(spark, {staging.POINTS_PER_TILE: 25}):
        tiling = Tiling.of(to_spark(spark, points), ["g"], ["x", "y"], root=F.lit(0))
    assert len(tiling.levels) > 2 and len(written) == 1
    tiled = to_pandas(tiling.places)
    assert tiled.tile.value_counts().max() <= 25
    assert_same_rows(tiled[points.columns], points, ["x"])
