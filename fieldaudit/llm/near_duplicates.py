"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Texts with identical shingle sets are deduplicated, and each signature band is used as a bucket key.
2. Each document is compared with one of its bucket leaders. This links most of a near-duplicate cluster,
   regardless of its size, with one comparison per member.
3. In buckets that still contain multiple components, all cross-component pairs are compared. Buckets are
   split into bounded-size blocks, and a pair of blocks compared in one task is a *tile*. Blocks of a
   bucket's largest component are never compared with each other. Oversized buckets are first pruned of
   members that provably cannot reach the similarity threshold with any other component.

Signatures are compared in batches, stopping early once the posterior rules the pair out. Full shingle sets
are fetched and intersected only for the remaining candidates. Pairs are materialised only within tasks,
and buckets and candidate lists are never truncated.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import graphs
from fieldaudit.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from fieldaudit.llm.samples import exclude_ids
from fieldaudit.llm.words import map_texts
from fieldaudit.operators import staging

_BUCKET_KEY = ["bucket", "band"]
_MEMBER_COLUMNS = [*_BUCKET_KEY, "doc_id", "n_shingles", "component"]
# Minimum document weight in shingles, which bounds a block's pair count as well as its size in bytes.
_MIN_DOCUMENT_WEIGHT = 1_000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
    crowd_members: int = 2_000,
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row. ``component_id``
    is the smallest id in the connected component, and that document is marked as kept. The similarity
    threshold is inclusive. Texts are never truncated; null texts and texts without words match nothing.
    Duplicate rows are preserved, and different texts with the same id merge their groups. A row with a null
    id matches nothing, has a null component and is kept. Empty input returns an empty result.

    ``block_shingles`` is the block size in shingles, and ``crowd_members`` is the member count above which
    a bucket is considered oversized. Both affect performance only, not the result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.select(
        "doc_id", map_texts(similarity.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    )
    sketches = staging.stage_table(sketches.select("doc_id", "sketch.*"), "sketches")
    unique_sketches = staging.stage_table(
        sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("copies")),
        "originals",
    )
    members = _find_candidate_buckets(unique_sketches)
    comparer = _Comparer.of(texts, unique_sketches, members, similarity, block_shingles)
    labels = _label_components(members, comparer, crowd_members)

    duplicated = unique_sketches.where(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    has_id = F.col("doc_id").isNotNull()
    exact_groups = staging.attach(sketches, duplicated, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        F.when(has_id, F.coalesce("original", "doc_id")).alias("component_id"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return graphs.relabel(exact_groups, "component_id", labels).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns.

    Texts without words and rows with null ids are retained.
    """
    groups = near_duplicate_groups(documents, similarity).where(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("doc_id").alias("copies")
    )
    duplicate_ids, metrics = staging.checkpoint_with_metrics(
        id_stats.where(~F.col("kept") | (F.col("copies") > 1)),
        repeated=F.count_if("kept"),
    )
    unique_docs = exclude_ids(documents, duplicate_ids)
    if not metrics["repeated"]:
        return unique_docs
    repeated_ids = staging.hint_by_size(
        duplicate_ids.where("kept"), metrics["repeated"]
    )
    repeated_docs = documents.join(
        repeated_ids, documents["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Comparer:
    """Compares documents that share a bucket, using their signatures and full shingle sets."""

    signatures: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    block_shingles: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        sketches: DataFrame,
        members: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
    ) -> "_Comparer":
        candidate_ids = staging.prepare_lookup(members.select("doc_id").distinct())
        signatures = sketches.join(candidate_ids, "doc_id", "left_semi").select(
            "doc_id", "n_shingles", "signature"
        )
        shingle_sets = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
        shingles = map_texts(similarity.sets, "array<long>", "text").alias("shingles")
        shingle_sets = staging.stage_table(
            shingle_sets.select("doc_id", shingles), "sets"
        )
        return cls(
            staging.stage_table(signatures, "signatures"),
            shingle_sets,
            similarity,
            block_size,
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return verified edges between components, given each document's tile assignments in ``seats``."""
        members, metrics = staging.checkpoint_with_metrics(
            staging.join_large(members, self.signatures, ["doc_id"]),
            weight=F.sum(_document_weight() * F.size("seats")),
        )
        num_shards = math.ceil((metrics["weight"] or 1) / (2 * self.block_shingles))
        assignments = (
            members.select("*", F.inline("seats"))
            .drop("seats")
            .withColumn("shard", F.pmod("tile", F.lit(num_shards)))
        )
        similarity = self.similarity
        candidates = assignments.groupBy("shard").applyInArrow(
            lambda table: similarity.screen(table),
            "shard long, doc_id long, component long, partners array<long>",
        )
        candidate_sets = staging.join_large(candidates, self.sets, ["doc_id"])
        return candidate_sets.groupBy("shard").applyInArrow(
            lambda table: similarity.verify(table), "left long, right long"
        )


def _document_weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_DOCUMENT_WEIGHT))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one member, each initialised as its own component."""
    bands = sketches.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("band", "bucket")
    )
    shared_buckets = (
        bands.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    members = bands.join(staging.prepare_lookup(shared_buckets), "bucket", "left_semi")
    return staging.stage_table(
        members.withColumn("component", F.col("doc_id")), "members"
    )


def _label_components(
    members: DataFrame, comparer: _Comparer, crowd_members: int
) -> DataFrame:
    """Return component labels for all linked documents.

    Oversized buckets are retried with new leaders as long as each round links enough members.
    """
    random_sort_keys = (
        F.xxhash64("doc_id", F.lit(attempt)) for attempt in itertools.count()
    )
    is_oversized = F.col("size") > crowd_members
    labels, active_members = None, members
    for sort_key in itertools.chain(
        [F.col("doc_id"), F.col("n_shingles")], random_sort_keys
    ):
        new_labels = graphs.connected_components(
            comparer.links(_build_leader_tiles(active_members, sort_key))
        )
        labels = (
            new_labels if labels is None else graphs.compose_labels(labels, new_labels)
        )
        members, metrics = staging.checkpoint_with_metrics(
            _find_unresolved_buckets(graphs.relabel(members, "component", new_labels)),
            crowded=F.count_if(is_oversized),
        )
        if not metrics["crowded"] or new_labels.count() < crowd_members / 10:
            break
        active_members = members.where(is_oversized)

    if metrics["crowded"]:
        matchable = _prune_unmatchable_members(members.where(is_oversized), comparer)
        members = members.where(~is_oversized).unionByName(
            _find_unresolved_buckets(staging.checkpoint(matchable))
        )
    block_labels = graphs.connected_components(
        comparer.links(_build_block_tiles(members, comparer.block_shingles))
    )
    return graphs.compose_labels(labels, block_labels)


def _build_leader_tiles(members: DataFrame, sort_key: Column) -> DataFrame:
    """Build one tile per document, pairing it with its most frequent bucket leader from another component."""
    rank = F.struct(sort_key.alias("seniority"), "doc_id", "component")
    leaders = members.groupBy(*_BUCKET_KEY).agg(F.min(rank).alias("leader"))
    with_leaders = (
        members.join(staging.prepare_lookup(leaders), _BUCKET_KEY)
        .where(F.col("component") != F.col("leader.component"))
        .groupBy("doc_id", "component")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    pair = F.array(
        F.struct("doc_id", "component"), F.col("leader").dropFields("seniority")
    )
    assignments = F.array(_tile_assignment(F.xxhash64("doc_id"), side=F.lit(0)))
    return with_leaders.select(
        assignments.alias("seats"), F.lit(0).alias("band"), F.inline(pair)
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, joined with per-bucket statistics."""
    members = members.select(*_MEMBER_COLUMNS)
    component_stats = members.groupBy(*_BUCKET_KEY, "component").agg(
        F.count("doc_id").alias("size"),
        F.sum(_document_weight()).alias("weight"),
        F.min("n_shingles").alias("smallest_set"),
    )
    bucket_stats = component_stats.groupBy(*_BUCKET_KEY).agg(
        F.sum("size").alias("size"),
        F.min("smallest_set").alias("smallest_set"),
        F.max(F.struct("weight", "component")).alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
    )
    return members.join(
        staging.prepare_lookup(bucket_stats.where(F.col("other_weight") > 0)),
        _BUCKET_KEY,
    )


def _prune_unmatchable_members(members: DataFrame, comparer: _Comparer) -> DataFrame:
    """Drop members whose Jaccard similarity upper bound is below the threshold.

    The bound assumes a match containing all of the member's shingles that occur in other components, plus
    as few extra shingles as the bucket's smallest set allows. This handles boilerplate shared by many
    unrelated texts.
    """
    documents = staging.join_large(
        members.select("doc_id", "component").distinct(), comparer.sets, ["doc_id"]
    )
    doc_shingles = documents.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    shared_shingles = doc_shingles.join(
        staging.prepare_lookup(shingle_flags.where("is_common")), "shingle", "left_semi"
    )
    max_intersection = F.least("count", "n_shingles")
    min_union = (
        F.col("n_shingles")
        + F.greatest("smallest_set", max_intersection)
        - max_intersection
    )
    with_counts = staging.join_large(
        members, shared_shingles.groupBy("doc_id").count(), ["doc_id"]
    )
    return with_counts.where(
        100 * max_intersection >= comparer.similarity.percent * min_union
    )


def _build_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each mixed block with itself and with every other block in its bucket.

    Mixed blocks hold the members outside the bucket's largest component. They are numbered first, followed
    by the blocks of the largest component.
    """
    num_mixed, num_largest = (
        F.ceil(F.col(name) / block_shingles)
        for name in ("other_weight", "largest.weight")
    )
    in_largest = F.col("component") == F.col("largest.component")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_largest, num_mixed + F.pmod(doc_hash, num_largest)).otherwise(
        F.pmod(doc_hash, num_mixed)
    )

    def assign_tile(other: Column) -> Column:
        side = F.when(block == other, 0).when(block < other, 1).otherwise(2)
        return _tile_assignment(
            F.xxhash64(*_BUCKET_KEY, F.least(block, other), F.greatest(block, other)),
            side,
        )

    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_mixed).otherwise(num_mixed + num_largest) - 1
    )
    return members.select(
        F.transform(paired_blocks, assign_tile).alias("seats"),
        "band",
        "doc_id",
        "component",
    )


def _tile_assignment(tile: Column, side: Column) -> Column:
    return F.struct(tile.alias("tile"), side.alias("side"))
