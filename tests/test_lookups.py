"""Lookup joins on large tables shuffle as little data as possible."""

from pyspark.sql import functions as F

from fieldaudit.operators import sieves, staging
from tests.support import assert_same_rows, configured, get_shuffle_partitionings


def test_small_aggregate_of_large_table_is_broadcast(spark):
    df = staging.checkpoint(spark.range(100).withColumn("g", F.col("id") % 2))
    with configured(spark, {staging.BROADCAST_ROWS: 20}):
        joined_df = staging.attach(
            df, df.groupBy("g").agg(F.max("id").alias("top")), ["g"], df
        )
    assert get_shuffle_partitionings(joined_df) == []
    assert sorted((row.id, row.top) for row in joined_df.collect()) == [
        (n, 98 + n % 2) for n in range(100)
    ]


def test_unmatched_rows_bypass_sparse_join(spark, monkeypatch):
    source_df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 0) AS key", "id AS fact")
    join_input_counts = []
    original_attach = staging.attach
    monkeypatch.setattr(
        staging,
        "attach",
        lambda df, *args: join_input_counts.append(df.count())
        or original_attach(df, *args),
    )
    with configured(spark, {staging.BROADCAST_ROWS: 20}):
        assert_same_rows(
            sieves.attach_sparse(source_df, lookup_df, ["key"]),
            source_df.join(lookup_df, "key", "left"),
        )
    assert 78 <= sum(join_input_counts) < 200
