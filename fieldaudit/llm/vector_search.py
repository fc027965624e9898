"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Corpus rows and queries are range-partitioned along several Hilbert curves. On each curve, a query is scored
against the pages of rows within a window around its position. Its top matches from all curves are then
merged and ranked.

The required window size depends on the data, so it is calibrated: exact search runs on a bounded sample of
the queries, and the smallest window that reaches the target recall is used. Clustered vectors need only a
small fraction of the rows scanned; unstructured vectors need a large fraction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.llm import ragged
from fieldaudit.llm.curves import ShiftedCurves, top_k_inner_products
from fieldaudit.llm.samples import bounded_sample
from fieldaudit.llm.sorting import with_running_total
from fieldaudit.operators import staging

_MATCH_COLUMNS = ["query_id", "vec_id", "score"]
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_PAGE_KEY = ["curve", "page"]


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours``, the number of rows searched on each side of a query, and the probe query recall."""

    neighbours: DataFrame
    window: int
    probe_recall: float


def search_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 6,
    sample_rows: int = 4_096,
    probe_queries: int = 256,
    page_rows: int = 4_096,
    seed: int = 0,
) -> SearchResult:
    """Find each query's ``k`` nearest neighbours, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. The neighbours have ``query_id``, ``rank`` (1-based, ties
    broken by smaller id), ``vec_id`` and the exact ``score``. The curves are fitted on ``sample_rows`` rows
    and the window is calibrated on ``probe_queries`` queries. No task holds more than about ``page_rows``
    rows and as many queries.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or infinite
    component. Shorter vectors are zero-padded. Duplicate rows count once. An id with several vectors uses its
    best-scoring one as a match and its lexicographically greatest as a query. Either input may be empty.
    """
    corpus, corpus_stats = staging.checkpoint_with_metrics(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k), **_vector_stats()
    )
    valid_queries, query_stats = staging.checkpoint_with_metrics(
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector")),
        **_vector_stats(),
    )
    if not corpus_stats["rows"] or not query_stats["rows"]:
        return SearchResult(
            _rank_top_k(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k),
            0,
            1.0,
        )

    n_dims = max(corpus_stats["width"], query_stats["width"])
    sample = (
        bounded_sample(corpus, F.col("id"), sample_rows, corpus_stats["rows"])
        .toArrow()
        .sort_by("id")
    )
    positions = _compute_curve_positions(
        corpus,
        valid_queries,
        ShiftedCurves.fit(
            _to_matrix(sample, n_dims), corpus_stats["longest"], curves, seed
        ),
    )
    probes = bounded_sample(
        valid_queries, F.col("id"), probe_queries, query_stats["rows"]
    ).toArrow()

    def find_top_k(
        query_batch: pa.Table, candidates: pa.Table | pa.RecordBatch
    ) -> pa.Table:
        sides = [
            (side["id"].to_numpy(), _to_matrix(side, n_dims))
            for side in (query_batch, candidates)
        ]
        return pa.table(top_k_inner_products(*sides[0], *sides[1], k), _MATCH_COLUMNS)

    def search_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k(probes, batch).to_batches()

    distances = _min_curve_distances(
        _rank_top_k(corpus.mapInArrow(search_probes, _MATCH_SCHEMA), k), positions
    )
    window = max(int(np.quantile(distances, recall, method="higher")), 4 * k)
    query_pages, corpus_pages = _assign_pages(
        positions,
        window,
        min(math.ceil(window / 2), page_rows),
        corpus_stats["rows"],
        page_rows,
    )
    groups = staging.cogroup(
        staging.join_large(query_pages, valid_queries, ["id"]),
        staging.join_large(corpus_pages, corpus, ["id"]),
        [*_PAGE_KEY, "shard"],
    )
    matches = groups.applyInArrow(
        lambda query_batch, page: find_top_k(query_batch, page), _MATCH_SCHEMA
    )
    return SearchResult(
        _rank_top_k(matches, k), window, float(np.mean(distances <= window))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return vectors.where(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Ties go to smaller ids, so the rest never match."""
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        corpus.withColumn("turn", id_rank)
        .where(F.col("turn") <= k + 1)
        .drop("turn")
        .distinct()
    )


def _vector_stats() -> dict[str, Column]:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return {"width": F.max(F.size("vector")), "longest": F.max(F.sqrt(squared_norm))}


def _to_matrix(table: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    values, bounds = ragged.from_lists(table["vector"])
    matrix = np.zeros((len(table), n_dims))
    matrix[np.arange(n_dims) < np.diff(bounds)[:, None]] = values
    return matrix


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicated across curves."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _compute_curve_positions(
    corpus: DataFrame, queries: DataFrame, curves: ShiftedCurves
) -> DataFrame:
    """Compute ``place``, the number of preceding corpus rows, for each row and query on each ``curve``."""

    def explode_curve_keys(df: DataFrame, is_row: bool) -> DataFrame:
        @F.arrow_udf("array<long>")
        def compute_keys(vectors: pa.Array) -> pa.Array:
            keys = curves.keys(
                _to_matrix(pa.table({"vector": vectors}), len(curves.centre) - 1),
                not is_row,
            )
            return ragged.to_lists(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )

        return df.select(
            "id",
            F.lit(is_row).alias("is_row"),
            F.posexplode(compute_keys("vector")).alias("curve", "key"),
        )

    combined = staging.checkpoint(
        explode_curve_keys(corpus, True).union(explode_curve_keys(queries, False))
    )
    row_indicator = F.col("is_row").cast("int")
    cumulative = with_running_total(
        combined, ["curve"], ["key", "is_row", "id"], row_indicator
    )
    return staging.checkpoint(
        cumulative.select(
            "id", "is_row", "curve", (F.col("running") - row_indicator).alias("place")
        )
    )


def _min_curve_distances(ground_truth: DataFrame, positions: DataFrame) -> np.ndarray:
    """Return each true neighbour's minimum distance in rows from its query across all curves."""
    query_positions = (
        positions.where(~F.col("is_row"))
        .toDF("query_id", "_", "curve", "query_place")
        .drop("_")
    )
    corpus_positions = positions.where("is_row").withColumnRenamed("id", "vec_id")
    pairs = staging.prepare_lookup(
        query_positions.join(staging.prepare_lookup(ground_truth), "query_id")
    )
    min_distance = F.min(F.abs(F.col("place") - F.col("query_place"))).alias("gap")
    distances = (
        corpus_positions.join(pairs, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(min_distance)
        .toArrow()["gap"]
    )
    return distances.to_numpy() if len(distances) else np.zeros(1)


def _assign_pages(
    positions: DataFrame,
    window: int,
    page_size: int,
    n_rows: int,
    queries_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the pages each query scans and each row's page. Hot pages are replicated across shards."""
    first = F.greatest(F.col("place") - window, F.lit(0))
    last = F.least(F.col("place") + window, F.lit(n_rows - 1))
    window_pages = F.explode(
        F.sequence(F.floor(first / page_size), F.floor(last / page_size))
    )
    query_pages = positions.where(~F.col("is_row")).select(
        "id", "curve", window_pages.alias("page")
    )
    shard_counts = staging.prepare_lookup(
        query_pages.groupBy(*_PAGE_KEY).agg(
            F.ceil(F.count("id") / queries_per_shard).alias("shards")
        )
    )
    corpus_pages = positions.where("is_row").select(
        "id", "curve", F.floor(F.col("place") / page_size).alias("page")
    )
    return (
        query_pages.join(shard_counts, _PAGE_KEY).withColumn(
            "shard", F.pmod(F.xxhash64("id"), "shards")
        ),
        corpus_pages.join(shard_counts, _PAGE_KEY).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        ),
    )
