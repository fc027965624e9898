"""Helpers for drawing bounded training samples and excluding documents by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import staging


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows`` rows in ``df`` by hashing a unique key.

    The sample is deterministic and independent of partitioning. Rows are prefiltered on the hash, so the
    final sort sees only about twice the sample size regardless of the input size.
    """
    if total_rows <= max_rows:
        return df
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(total_rows))
    return (
        df.where(hash_bucket < 2 * max_rows + 20)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )


def exclude_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving the input schema."""
    rejected_ids = staging.prepare_lookup(
        rejected.select(F.col("doc_id").alias("rejected_id"))
    )
    return documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )
