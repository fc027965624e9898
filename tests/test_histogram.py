"""Tests for the storage order of histogram bins."""

from fieldaudit.operators.histogram import Histogram


def test_bins_are_sorted_by_group_and_value_within_partitions(spark):
    df = spark.range(600).selectExpr("id % 3 AS g", "id * 37 % 100 AS amount")
    bins = (
        Histogram.of(df, "amount", ["g"])
        .bins.selectExpr("spark_partition_id()", "*")
        .collect()
    )
    assert bins == sorted(bins)
    assert sorted(row[1:] for row in bins) == [
        (g, value, 2) for g in range(3) for value in range(100)
    ]
