"""Small test corpora. All words, insults and credentials in them are synthetic."""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "A\x00b İ ß É 😀 é",
    "x" * 40_000,
    "la " * 400_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "verdict",
    "spans",
    "n_tokens",
    "epoch",
    "source_key",
    "count",
    "key",
    "time",
    "a.b",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def generate_words(
    seed: int, length: int, vocab_size: int = 5_000, language: str = "w"
) -> list[str]:
    """Generate random words prefixed with ``language``, following a Zipf-like distribution."""
    rand = random.Random(seed).random
    return [f"{language}{int(vocab_size ** rand())}" for _ in range(length)]


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence[int | None] = ()
) -> DataFrame:
    """Create a DataFrame of documents from a single source, numbered from 0 unless ``ids`` is given."""
    rows = [
        (i, text, "en", "web", text and len(text) or 0)
        for i, text in zip(ids or range(len(texts)), texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
