"""Spatial joins that need neither a cross join within a region nor a fixed cell size.

Field locations cluster at every scale, from provinces down to a single address, so no fixed grid suits
them. Instead, distinct points are partitioned at their quantiles into tiles of bounded size. The tiles'
bounding boxes form a shallow tree. A probe point descends that tree with one equi-join per level,
pruning boxes that are out of range, and is then compared with each remaining tile inside a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldaudit.functions.geo import euclidean_norm
from fieldaudit.operators import staging

# An oversized tile is split into 2, 4, 8 or 16 parts at approximate quantiles, with headroom for their error.
_FAN_OUT = 16
_SPLIT_QUANTILE_ACCURACY = 1000
_HEADROOM_FACTOR = 1.1
# Maximum number of probe points compared with their candidates at once within a task.
_BLOCK_SIZE = 96

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Tiling:
    """A spatial index of at most ``size`` points with their ``tile``, and each level's boxes keyed by ``parent``."""

    places: DataFrame
    levels: list[DataFrame]
    by: Sequence[str]
    axes: Sequence[str]
    size: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        by: Sequence[str],
        axes: Sequence[str],
        root: Column,
        at_most: float = math.inf,
    ) -> Tiling:
        """Partition distinct points with a ``weight`` into tiles. Points with different ``root`` are tiled separately.

        If all points fit in one tile, each group is a single tile and there are no levels. Passing an
        upper bound ``at_most`` within the tile capacity avoids counting the points.
        """
        capacity = staging.get_limit(points, staging.POINTS_PER_TILE)
        points, metrics = (
            (points, {"rows": at_most})
            if at_most <= capacity
            else staging.checkpoint_with_metrics(points)
        )
        if metrics["rows"] <= capacity:
            return cls(
                points.withColumn("tile", F.lit("")), [], by, axes, metrics["rows"]
            )

        points = points.withColumns({"parent": F.lit(""), "tile": root.cast("string")})
        extents = [F.min(a).alias(f"low_{a}") for a in axes] + [
            F.max(a).alias(f"high_{a}") for a in axes
        ]
        levels, is_materialised = [], True
        while True:
            boxes = points.groupBy(*by, "parent", "tile").agg(
                F.count(F.lit(1)).alias("size"),
                F.sum("weight").alias("box_weight"),
                *extents,
            )
            boxes, box_metrics = staging.checkpoint_with_metrics(
                boxes, largest=F.max("size")
            )
            levels.append(staging.hint_by_size(boxes.drop("size"), box_metrics["rows"]))
            if box_metrics["largest"] <= capacity:
                points = (
                    points if is_materialised else staging.stage_table(points, "tiles")
                )
                return cls(points.drop("parent"), levels, by, axes, metrics["rows"])
            splits = staging.checkpoint(
                _compute_split_points(
                    points, boxes.where(F.col("size") > capacity), by, axes, capacity
                )
            )
            points = _split_tiles(points, splits, by, axes)
            # Broadcast splits are cheap to reapply, so a deeper tree needs no extra writes of the points.
            if is_materialised := not staging.is_broadcast(splits):
                points = staging.stage_table(points, "tiles")

    def meet_at_home(self, kernel: Kernel, schema: StructType) -> DataFrame:
        """Compare each tile with itself by calling ``kernel(points, points)``."""
        tile_key = [*self.by, "tile"]
        return (
            staging.spread(self.places, tile_key)
            .groupBy(*tile_key)
            .applyInArrow(lambda t: kernel(t, t), schema)
        )

    def step_down(self, probes: DataFrame, level: DataFrame) -> DataFrame:
        """Join probes to the child boxes of their ``tile``; the tree's root is the tile ``''``."""
        return probes.withColumnRenamed("tile", "parent").join(
            level, [*self.by, "parent"], "left"
        )

    def meet(self, probes: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Call ``kernel(probes, points)`` for each probed tile.

        A tile with more probes than a task should hold is replicated, and its probes are salted across the replicas.
        """
        tile_key = [*self.by, "tile"]
        salted_key = [*self.by, "tile", "_copy"]
        capacity = staging.get_limit(probes, staging.POINTS_PER_TILE)
        replica_counts = probes.groupBy(*tile_key).agg(
            F.ceil(F.count(F.lit(1)) / capacity).alias("_copies")
        )
        replica_counts = staging.prepare_lookup(replica_counts)
        salted_probes = probes.join(replica_counts, tile_key).withColumn(
            "_copy", F.pmod(F.xxhash64(*self.axes), F.col("_copies"))
        )
        replicated_points = self.places.join(replica_counts, tile_key).withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
        )
        return staging.cogroup(
            salted_probes, replicated_points, salted_key
        ).applyInArrow(kernel, schema)


def contains_home_tile() -> Column:
    """Return whether a probe's current box is its ``home`` tile or an ancestor of it. Tile IDs are paths."""
    return F.expr("startswith(concat(home, '/'), concat(tile, '/'))")


def min_distance_to_box(axes: Sequence[str]) -> Column:
    """Return the minimum distance from a probe to its current bounding box, or 0 if it lies inside."""
    return euclidean_norm(
        *(F.expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0D)") for a in axes)
    )


def max_distance_to_box(axes: Sequence[str]) -> Column:
    """Return the distance from a probe to the farthest corner of its current bounding box."""
    return euclidean_norm(
        *(F.expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in axes)
    )


def iter_spatial_blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of small blocks of nearby points, which share most of their candidates."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= _BLOCK_SIZE:
            yield rows
        else:
            widest_axis = np.ptp(points[rows], axis=0).argmax()
            stack.extend(np.array_split(rows[points[rows, widest_axis].argsort()], 2))


def euclidean_norms(offsets: Iterable[np.ndarray]) -> np.ndarray:
    """Compute Euclidean norms from one array of offsets per axis."""
    return np.sqrt(sum(offset * offset for offset in offsets))


def pairwise_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the distance matrix between a block's points (rows) and its candidates (columns)."""
    return euclidean_norms(a[:, None] - b for a, b in zip(points.T, candidates.T))


def distances_to_box(points: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return each point's distance to a block's bounding box."""
    return euclidean_norms(
        a - a.clip(b.min(), b.max()) for a, b in zip(points.T, block.T)
    )


def _compute_split_points(
    points: DataFrame,
    oversized_tiles: DataFrame,
    by: Sequence[str],
    axes: Sequence[str],
    capacity: int,
) -> DataFrame:
    """Compute the split points of each oversized tile along its widest axis."""
    tile_key = [*by, "tile"]
    extents = (
        f"struct(high_{a} - low_{a} AS width, {i} AS _axis, high_{a} AS _top)"
        for i, a in enumerate(axes)
    )
    num_children = F.least(
        F.pow(2, F.ceil(F.log2(_HEADROOM_FACTOR * F.col("size") / capacity))),
        F.lit(_FAN_OUT),
    )
    split_plans = oversized_tiles.withColumn(
        "_widest", F.expr(f"array_max(array({', '.join(extents)}))")
    ).select(
        *tile_key,
        "_widest._axis",
        "_widest._top",
        (_FAN_OUT / num_children).alias("_stride"),
    )
    coordinate = F.get(F.array(*axes), "_axis")
    fractions = [i / _FAN_OUT for i in range(1, _FAN_OUT)]
    quantiles = (
        points.join(staging.prepare_lookup(split_plans), tile_key)
        .groupBy(*split_plans.columns)
        .agg(
            F.percentile_approx(coordinate, fractions, _SPLIT_QUANTILE_ACCURACY).alias(
                "_cuts"
            )
        )
    )
    return quantiles.withColumn(
        "_cuts", F.expr("filter(_cuts, (cut, i) -> (i + 1) % _stride = 0)")
    )


def _split_tiles(
    points: DataFrame, splits: DataFrame, by: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Assign every point to a child tile one level down. A tile without ``splits`` has a single child."""
    tile_key = [*by, "tile"]
    coordinate = F.get(F.array(*axes), "_axis")
    # Points at the maximum count as above every split, so a tile splits even when all its quantiles equal the maximum.
    splits_below = F.filter(
        "_cuts", lambda split: (coordinate > split) | (coordinate == F.col("_top"))
    )
    child_tile = F.concat_ws(
        "/", "tile", F.coalesce(F.array_size(splits_below), F.lit(0))
    )
    return (
        staging.attach(points, splits, tile_key)
        .withColumns({"parent": F.col("tile"), "tile": child_tile})
        .select(*points.columns)
    )
