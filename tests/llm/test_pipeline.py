"""End-to-end tests of all five stages on a synthetic corpus with toxicity, duplicates, contamination and a password."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldaudit.operators import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(i, int(i < 30)) for i in range(0, 200) if i % 10]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_text = " ".join(generate_words(0, 25, language="q"))
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    texts = [
        " ".join(generate_words(i, 80) + ["snarg", "wubble"] * (i < 30))
        for i in range(200)
    ]
    texts += [
        texts[40],
        f"{texts[41]} again",
        " ".join(generate_words(0, 25, language="q")),
        "my password = made-up-1",
    ]
    source_col = F.when(F.col("doc_id") % 4 == 0, "small").when(
        F.col("doc_id") < 204, "large"
    )
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS[:-1])
    ).withColumn("source", source_col)

    expected_dtypes, affected_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs_df = docs_df, staging.stage_table(
            stage(spark, docs_df, folder), name
        )
        affected_ids.append(
            {row.doc_id for row in set(before.collect()) - set(docs_df.collect())}
        )
        assert docs_df.dtypes == expected_dtypes
    assert affected_ids == [set(range(30)), {200, 201}, {202}, {203}]
    assert docs_df.where("doc_id = 203").first().text == "my password = [REDACTED]"

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    before, after = (
        dict(df.groupBy("source").count().collect()) for df in (docs_df, mixed_df)
    )
    assert after["large"] < before["large"] and after["small"] > before["small"]


def test_empty_corpus_produces_empty_mixture(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
