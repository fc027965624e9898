"""Tests that events are deduplicated in partitions of bounded size. The interviews are synthetic."""

from pyspark.sql import functions as F

from fieldaudit.operators import staging
from fieldaudit.queries.preparation import paradata_prepared
from tests import made_up
from tests.support import configured


def test_deduplication_keeps_partition_sizes_bounded(spark, tmp_path):
    events = [event for i in range(40) for event in made_up.events(f"i{i}")]
    made_up.write_raw_tables(spark, tmp_path, events + events[:15])
    with configured(spark, {staging.ROWS_PER_PARTITION: 30}):
        prepared_df = paradata_prepared(spark, str(tmp_path))
        partition_sizes = [
            size
            for _, size in prepared_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == len(events) and max(partition_sizes) <= 45
