"""Mix sources with temperature sampling under a token budget.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions
and 0 gives uniform weights. The exponent is found by bisection. Each source's quota is filled with full epochs
plus one partial epoch: documents are hash-partitioned into blocks, each epoch is a seeded permutation of the
blocks, and the last epoch stops at the first document that would exceed the quota.

Planning needs only ids and token counts, and produces one row per source. Sampling compares hashes of each
document's id against that row, so texts are never sorted and sources can be any size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.sorting import with_running_total
from fieldaudit.llm.words import word_count
from fieldaudit.operators import staging

_ADDED_COLUMNS = ["source_weight", "epoch", "block", "block_order"]


def document_sizes(documents: DataFrame) -> DataFrame:
    """Stage each row's ``doc_id``, ``source`` and ``n_tokens`` (word count) so words are counted only once."""
    sizes = documents.select("doc_id", "source", word_count("text").alias("n_tokens"))
    return staging.stage_table(sizes, "sizes")


def find_exponent(
    tokens: np.ndarray,
    source_counts: np.ndarray,
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the largest exponent that meets ``target_entropy``, increased if needed to respect ``max_epochs``.

    ``source_counts[i]`` is the number of sources with ``tokens[i]`` tokens each. ``target_entropy`` is a
    fraction of the entropy of uniform weights.
    """
    if budget > max_epochs * (source_counts @ tokens):
        raise ValueError(
            f"{budget} tokens take more than {max_epochs} epochs of the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / tokens).max() <= max_epochs

    return (
        max(
            _bisect_first_true(is_below_target_entropy),
            _bisect_first_true(is_within_max_epochs),
        )
        if len(tokens)
        else 1.0
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: the ``exponent`` and each source's ``source_weight``, ``quota`` and last-epoch cutoff."""

    exponent: float
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        token_budget: int | None = None,
        target_entropy: float = 0.999,
        max_epochs: float = 4.0,
        block_tokens: int = 100_000,
        seed: int = 0,
    ) -> "Mixture":
        """Build a plan from ``doc_id``, ``source`` and ``n_tokens``. The budget defaults to the token total.

        Null is treated as its own source, and sources with no tokens get no weight. Null counts are treated
        as 0. Rows with the same id, including null, are all counted and sampled together. Sources of equal
        size get equal quotas.
        """
        sizes = sizes.select(
            "doc_id",
            _null_safe_source_key(),
            F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        )
        totals = (
            sizes.groupBy("source_key")
            .agg(F.sum("n_tokens").alias("total"))
            .where(F.col("total") > 0)
        )
        totals = staging.checkpoint(totals)
        # Safe to collect: n tokens give fewer than sqrt(2n) distinct totals, regardless of the source count.
        tokens, source_counts = (
            column.to_numpy()
            for column in totals.groupBy("total").count().toArrow().columns
        )
        tokens, source_counts = np.sort(tokens), source_counts[np.argsort(tokens)]
        budget = int(source_counts @ tokens) if token_budget is None else token_budget
        exponent = find_exponent(
            tokens,
            source_counts,
            budget * bool(len(tokens)),
            target_entropy,
            max_epochs,
        )

        weight = F.pow("total", exponent) / float(source_counts @ tokens**exponent or 1)
        quotas = staging.prepare_lookup(
            totals.withColumns(
                {"source_weight": weight, "quota": F.floor(weight * budget + 1e-6)}
            ).withColumns(
                {
                    "blocks": F.ceil(F.col("total") / block_tokens),
                    "last_epoch": F.expr("quota div total"),
                }
            )
        )
        order_cols = _shuffle_order_columns(F.col("last_epoch"), seed)
        last_epoch_rows = sizes.join(quotas, "source_key").select(
            "source_key",
            "n_tokens",
            (F.col("quota") % F.col("total")).alias("room"),
            *staging.alias_columns(**order_cols),
        )
        last_blocks = staging.prepare_lookup(
            _find_first_overflow(last_epoch_rows, "block_order")
        )
        last_block_rows = last_epoch_rows.drop("room").join(
            last_blocks, ["source_key", "block_order"]
        )
        cutoffs = last_blocks.join(
            _find_first_overflow(last_block_rows, "order_in_block"), "source_key"
        ).select("source_key", F.struct("block_order", "order_in_block").alias("stop"))
        return cls(
            exponent, staging.prepare_lookup(cutoffs.join(quotas, "source_key")), seed
        )

    def draw(self, df: DataFrame) -> DataFrame:
        """Sample rows by their planned ``doc_id`` and ``source``, emitting each once per epoch it appears in.

        Adds ``source_weight``, ``epoch`` (zero-based), ``block`` and ``block_order``, replacing existing
        columns with those names. Sorting by ``block_order`` interleaves blocks across sources and epochs.
        Each source undershoots its quota by less than one document, however long that document is. Empty
        texts are sampled with their blocks. Empty input returns an empty result.
        """
        packed = df.select(
            "doc_id",
            _null_safe_source_key(),
            F.struct(df.drop(*_ADDED_COLUMNS)["*"]).alias("row"),
        )
        epochs = F.explode(F.sequence(F.lit(0), "last_epoch"))
        candidates = packed.join(self.sources, "source_key").withColumn("epoch", epochs)
        is_before_cutoff = F.struct("block_order", "order_in_block") < F.col("stop")
        return (
            candidates.withColumns(_shuffle_order_columns(F.col("epoch"), self.seed))
            .where((F.col("epoch") < F.col("last_epoch")) | is_before_cutoff)
            .select("row.*", *_ADDED_COLUMNS)
        )


def _bisect_first_true(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] where a monotonic predicate is true, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _null_safe_source_key() -> Column:
    """Build a non-null join key from ``source`` so that null sources match each other."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _shuffle_order_columns(epoch: Column, seed: int) -> dict[str, Column]:
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks")
    return {
        "block": block,
        "block_order": F.xxhash64(F.lit(seed), "source_key", block, epoch),
        "order_in_block": F.xxhash64(F.lit(seed), epoch, "doc_id"),
    }


def _find_first_overflow(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first ``order_col`` group to overflow the budget (``room``) and the budget left for it."""
    groups = df.groupBy("source_key", "room", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    groups = with_running_total(groups, ["source_key"], [order_col], F.col("n_tokens"))
    remaining = F.col("room") - (F.col("running") - F.col("n_tokens"))
    return groups.where((remaining >= 0) & (remaining < F.col("n_tokens"))).select(
        "source_key", order_col, remaining.alias("room")
    )
