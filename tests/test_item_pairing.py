"""Tests for matching answers to events co-partitioned by interview. The interviews are synthetic."""

import pandas as pd

from fieldaudit.operators import staging
from fieldaudit.plans.fieldwork import Fieldwork
from tests import made_up
from tests.support import configured, get_shuffle_partitionings


def test_items_and_trail_share_one_shuffle_per_input(spark, tmp_path, written):
    raw = made_up.write_raw_tables(
        spark, tmp_path, made_up.events("i1") + made_up.events("i2")
    )
    with configured(spark, {staging.ROWS_PER_PARTITION: 3}):
        fieldwork = Fieldwork.from_raw(raw)
        assert (fieldwork.items.count(), fieldwork.trail.count()) == (10, 26)
        num_partitions = staging.partitions_for(raw.paradata, 30)
    (written_df,) = written.values()
    # Four shuffles: the events, the standalone columns of each wide table, and one table's column families.
    assert (
        get_shuffle_partitionings(written_df)
        == [f"interview__id, survey_name, {num_partitions}"] * 4
    )


def test_conflicting_answers_produce_two_items_without_duplicating_events(
    spark, tmp_path
):
    raw = made_up.write_raw_tables(spark, tmp_path, made_up.events("i1"))
    people = pd.read_parquet(tmp_path / "people.parquet")
    pd.concat([people, people.assign(age="35")]).to_parquet(
        tmp_path / "people.parquet", index=False
    )
    fieldwork = Fieldwork.from_raw(raw)
    ages = fieldwork.items.where("variable_name = 'age'").select(
        "value_num", "responsible", "answer_duration"
    )
    assert sorted(ages.collect()) == [(34.0, "ana", 35.0), (35.0, "ana", 35.0)]
    assert fieldwork.trail.count() == 13
