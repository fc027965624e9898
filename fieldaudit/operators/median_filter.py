"""Threshold outlier scores at their maximum running median, which needs no contamination level.

The window width is roughly the group size times the standard deviation of its min-max scaled scores,
so a naive sliding median would take quadratic time. However, the maximum running median reaches a
level if and only if some window has a majority of scores at or above that level, which cumulative
counts can check in linear time. The threshold is found by searching over these candidate levels.

Sorted scores are packed into *runs*: arrays of consecutive scores without their row keys.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.operators import ordered, staging
from fieldaudit.operators.arrow import build_result_schema, with_group_key

_LEVELS_PER_PASS = 64
_POSITIONS_PER_BLOCK = 32_768
_BLOCK_SUMMARY_SCHEMA = (
    "array<struct<net: bigint, peak: bigint, reached: double, missed: double>>"
)


def max_running_median(
    df: DataFrame, score: str, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum running median as ``threshold``, padding both ends with its minimum score."""
    if not order_by:
        raise ValueError("a running median needs columns that put the rows in order")
    scores = df.select(*by, *order_by, F.col(score).alias("_score")).dropna(
        subset="_score"
    )
    positioned = ordered.with_position(
        staging.stage_table(scores, "scores"), [*by, *order_by], [*by, "_score"]
    )
    return max_running_median_by_position(positioned, "_score", by)


def max_running_median_by_position(
    df: DataFrame, score: str, by: Sequence[str]
) -> DataFrame:
    """Compute :func:`max_running_median` for rows already ordered by :func:`ordered.with_position`."""
    rows_per_task = staging.get_limit(df, staging.ROWS_PER_TASK)
    block_size = min(rows_per_task, _POSITIONS_PER_BLOCK)
    entry = F.struct(
        ordered.POSITION_COLUMN, F.col(score).cast("double").alias("score")
    )
    runs = staging.checkpoint(
        df.dropna(subset=score)
        .groupBy(
            F.expr(f"{ordered.POSITION_COLUMN} DIV {block_size}").alias("_run"), *by
        )
        .agg(F.sort_array(F.collect_list(entry))["score"].alias("_scores"))
    )
    scores = runs.select(*by, F.explode("_scores").alias("_score"))
    group_stats, metrics = staging.checkpoint_with_metrics(
        _compute_group_stats(scores, by), largest=F.max("_size")
    )
    runs = runs.join(staging.hint_by_size(group_stats, metrics["rows"]), list(by))
    is_small = F.col("_size") <= rows_per_task
    thresholds = _search_small_groups(runs.where(is_small), by)
    if (metrics["largest"] or 0) <= rows_per_task:
        return thresholds
    blocks = _build_window_event_blocks(runs.where(~is_small), by, block_size)
    return thresholds.unionByName(
        _search_large_groups(blocks, group_stats.where(~is_small), by)
    )


def _compute_group_stats(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    size = F.count("_score")
    low = F.min("_score")
    high = F.max("_score")
    scaled_stddev = F.when(high > low, F.stddev_pop("_score") / (high - low)).otherwise(
        0.0
    )
    odd_width = F.rint(size * scaled_stddev).cast("bigint").bitwiseOR(1)
    return scores.groupBy(*by).agg(
        *staging.alias_columns(_size=size, _low=low, _high=high, _width=odd_width)
    )


def _search_small_groups(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold by binary search for each group that fits in one task."""

    def find_threshold(group: pa.Table) -> pa.Table:
        values = group.sort_by("_run")["_scores"].combine_chunks().flatten().to_numpy()
        threshold = _bisect(values, group["_width"][0].as_py())
        return with_group_key(group, by, {"threshold": [threshold]})

    schema = build_result_schema(runs, by, "threshold double")
    return (
        runs.select(*by, "_run", "_scores", "_width")
        .groupBy(*by)
        .applyInArrow(find_threshold, schema)
    )


def _bisect(values: np.ndarray, width: int) -> float:
    levels = np.unique(values)
    span = min(width, len(values))
    low, high = 0, len(levels) - 1
    while low < high:
        middle = (low + high + 1) // 2
        cumulative_counts = np.cumulative_sum(
            values >= levels[middle], include_initial=True
        )
        if 2 * (cumulative_counts[span:] - cumulative_counts[:-span]).max() > width:
            low = middle
        else:
            high = middle - 1
    return float(levels[low])


def _build_window_event_blocks(
    runs: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Split runs into sliding-window entry (+1) and exit (-1) segments, grouped into blocks of bounded size."""
    length = F.col("_length")
    run_start = F.sum(length).over(Window.partitionBy(*by).orderBy("_run")) - length
    run_offsets = runs.select(
        *by, "_run", F.array_size("_scores").alias("_length")
    ).withColumn("_start", run_start)
    event_start = F.col("_at")
    block_start = F.col("_block") * block_size
    start = F.greatest(event_start, block_start)
    end = F.least(event_start + length, block_start + block_size)
    segment = F.slice(
        "_scores", (start - event_start + 1).cast("int"), (end - start).cast("int")
    )
    return staging.checkpoint(
        staging.attach(runs, run_offsets, ["_run", *by])
        .select(
            *by,
            "_scores",
            length,
            F.expr("stack(2, _start, 1, _start + _width, -1) AS (_at, _step)"),
        )
        .withColumn(
            "_block",
            F.expr(
                f"explode(sequence(_at DIV {block_size}, (_at + _length - 1) DIV {block_size}))"
            ),
        )
        .select(
            *by,
            "_block",
            F.struct(start.alias("_at"), "_step", segment.alias("_scores")).alias(
                "_piece"
            ),
        )
        .transform(staging.spread, ["_block", *by])
        .groupBy("_block", *by)
        .agg(F.collect_list("_piece").alias("_pieces"))
    )


def _search_large_groups(
    blocks: DataFrame, bounds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Narrow each large group's search bounds until they converge on the threshold.

    Invariant: some window has a majority at or above ``_low``, and none has a majority above ``_high``.
    """
    is_unresolved = F.col("_low") < F.col("_high")
    while not bounds.where(is_unresolved).isEmpty():
        active_blocks = blocks.join(
            staging.prepare_lookup(bounds.where(is_unresolved)), list(by)
        )
        narrowed = bounds.join(
            _evaluate_levels(active_blocks, by), list(by), "left"
        ).select(
            *by,
            "_width",
            F.coalesce("reached", "_low").alias("_low"),
            F.coalesce("missed", "_high").alias("_high"),
        )
        bounds = staging.stage_table(narrowed, "median-search")
    return bounds.select(*by, F.col("_low").alias("threshold"))


def _evaluate_levels(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Test candidate levels and return each group's new lower (``reached``) and upper (``missed``) bounds."""
    summarise_udf = F.arrow_udf(_summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
    summaries = blocks.select(
        *by, "_block", "_width", F.posexplode(summarise_udf("_pieces", "_low", "_high"))
    ).select(*by, "_block", "_width", F.col("pos").alias("_level"), "col.*")
    cumulative_window = Window.partitionBy(*by, "_level").orderBy("_block")
    peak_count = F.sum("net").over(cumulative_window) - F.col("net") + F.col("peak")
    levels = (
        summaries.withColumn("_majority", 2 * peak_count > F.col("_width"))
        .groupBy(*by, "_level")
        .agg(
            *staging.alias_columns(
                _majority=F.bool_or("_majority"),
                reached=F.min("reached"),
                missed=F.max("missed"),
            )
        )
    )
    return levels.groupBy(*by).agg(
        F.max(F.when(F.col("_majority"), F.col("reached"))).alias("reached"),
        F.min(F.when(~F.col("_majority"), F.col("missed"))).alias("missed"),
    )


def _sorted_window_events(pieces: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's steps and scores sorted by position, with exits before entries on ties."""
    lengths = pieces.field("_scores").value_lengths().to_numpy()
    offsets = pieces.field("_at").to_numpy() - (lengths.cumsum() - lengths)
    steps = pieces.field("_step").to_numpy().repeat(lengths)
    order = np.lexsort((steps, offsets.repeat(lengths) + np.arange(len(steps))))
    return steps[order], pieces.field("_scores").flatten().to_numpy()[order]


def _summarise_blocks(pieces: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """For each block and level, return the net and peak change in window count and the scores bracketing the level."""

    def summarise_level(
        steps: np.ndarray, scores: np.ndarray, level: float
    ) -> dict[str, float]:
        meets_level = scores >= level
        running_count = np.cumulative_sum(steps[meets_level], include_initial=True)
        return {
            "net": int(running_count[-1]),
            "peak": int(running_count.max()),
            "reached": float(scores[meets_level].min(initial=np.inf)),
            "missed": float(scores[~meets_level].max(initial=-np.inf)),
        }

    summaries = []
    for block_pieces, low, high in zip(pieces, lows.to_pylist(), highs.to_pylist()):
        steps, scores = _sorted_window_events(block_pieces.values)
        levels = np.linspace(low, high, _LEVELS_PER_PASS + 1)[1:]
        summaries.append([summarise_level(steps, scores, level) for level in levels])
    return pa.array(summaries)
