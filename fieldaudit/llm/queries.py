"""Corpus queries with production settings. Each takes a Spark session and a directory of Parquet tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from fieldaudit.llm.decontamination import mark_contamination
from fieldaudit.llm.language_model import score_texts
from fieldaudit.llm.mixing import Mixture, document_sizes
from fieldaudit.llm.near_duplicates import near_duplicate_groups
from fieldaudit.llm.token_counts import count_tokens, read_merges
from fieldaudit.llm.toxicity import ToxicityModel, score_toxicity
from fieldaudit.llm.vector_search import search_neighbours

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# DuckDB SQL for all language model score columns except those produced by the model itself.
UNIGRAM_SCORES_SQL = Path(__file__).with_name("unigram_scores.sql").read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model, holding out one of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_fold_index(7) == 2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_index(5) == 0
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    prediction = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(documents, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction, "passages"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus almost uniformly across sources, using its total token count as the budget.

    Returns one row per document and epoch.
    """
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    mixture = Mixture.plan(sizes)
    return mixture.draw(sizes).withColumn("exponent", F.lit(mixture.exponent))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each document's longest match."""
    return mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and BPE tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_merges(VOCABULARY_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
