"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the last
preserve the ``documents`` schema. Each stage's output is materialized as Parquet on shared storage, so
losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.llm.credentials import (
    CredentialFormats,
    labelled_examples,
    redact_secrets,
)
from fieldaudit.llm.decontamination import drop_contaminated
from fieldaudit.llm.mixing import Mixture, document_sizes
from fieldaudit.llm.near_duplicates import drop_near_duplicates
from fieldaudit.llm.queries import read_table
from fieldaudit.llm.toxicity import ToxicityModel, drop_toxic
from fieldaudit.operators import staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets using credential formats learned from these documents. Other text is unchanged."""
    return redact_secrets(docs, CredentialFormats.fit(labelled_examples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Returns one row per document and epoch, with its block."""
    return Mixture.plan(document_sizes(docs)).draw(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staging.stage_table(stage(spark, docs, sf_dir), name)
    return docs
