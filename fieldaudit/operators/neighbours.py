"""Exact k-nearest-neighbour search in 2D, and the LOF and COF outlier scores built on it.

The input must have one row per distinct location: ``by``, ``x``, ``y`` and ``weight`` (its point count).
Points at the same location are neighbours at distance 0 and share that location's result. Results are
null for a group with a single point.

Neighbour lists are k times the size of the input, so they are never shuffled or materialised. Instead,
nearby locations from other tiles are replicated into each tile as a halo, and every step repeats the search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import staging, tiles
from fieldaudit.operators.arrow import (
    to_float_array,
    to_float_matrix,
    build_result_schema,
)
from fieldaudit.operators.histogram import Histogram

DEFAULT_NEIGHBOURS = 20
_AXES = ["x", "y"]
_EPSILON = 1e-10
_NEIGHBOURS_SCHEMA = "neighbours array<struct<distance: double, x: double, y: double>>"

# Arguments: a tile's locations, those plus its halo, neighbour row indices into the latter, and their distances.
_NeighbourMetric = Callable[
    [pa.Table, pa.Table, np.ndarray, np.ndarray], pa.Array | np.ndarray
]


@dataclass(frozen=True)
class Neighbourhoods:
    """Locations partitioned by ``tile``, with each tile's halo of candidate neighbours in ``borrowed``."""

    tiled: DataFrame
    borrowed: DataFrame | None
    by: Sequence[str]
    k: int

    @classmethod
    def of(
        cls,
        locations: DataFrame,
        by: Sequence[str],
        k: int = DEFAULT_NEIGHBOURS,
        at_most: float = np.inf,
    ) -> Neighbourhoods:
        """Search each location's own tile, then any other tiles within its local k-th neighbour distance."""
        tiling = tiles.Tiling.of(
            locations.select(*by, *_AXES, "weight"), by, _AXES, F.lit(0), at_most
        )
        if len(tiling.levels) <= 1:
            return cls(tiling.places, None, by, k)
        input_cols = tiling.places.columns
        key_cols = [*by, *_AXES]

        def add_radius(own: pa.Table, _: pa.Table) -> pa.Table:
            distance = _find_nearest_rows(own, own, k + 1)[1]
            radius = (
                distance[:, k] if distance.shape[1] > k else np.full(len(own), np.inf)
            )
            return own.select(input_cols).append_column("radius", pa.array(radius))

        def find_halo(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            rows, distance = _find_nearest_rows(queries, candidates, k + 1)
            query_idx, rank = np.nonzero(
                distance <= to_float_array(queries, "radius")[:, None]
            )
            matches = (
                candidates.select(key_cols)
                .take(rows[query_idx, rank])
                .append_column("tile", queries["home"].take(query_idx))
            )
            return matches.group_by(matches.column_names, use_threads=False).aggregate(
                []
            )

        with_radius = tiling.meet_at_home(
            add_radius, build_result_schema(tiling.places, input_cols, "radius double")
        )
        overlaps = staging.checkpoint(_find_overlapping_tiles(with_radius, tiling))
        halo = tiling.meet(
            overlaps,
            find_halo,
            build_result_schema(tiling.places, key_cols, "tile string"),
        ).distinct()
        return cls(tiling.places, staging.prepare_lookup(halo), by, k)

    @property
    def places(self) -> DataFrame:
        """The locations with their ``neighbours``: the k nearest other points, ordered by distance, x and y."""
        return self._with(self.tiled, _NEIGHBOURS_SCHEMA, _build_neighbour_lists).drop(
            "tile"
        )

    def where(self, condition: Column) -> Neighbourhoods:
        """Filter groups by a condition on the group key."""
        return replace(self, tiled=self.tiled.where(condition))

    def local_outlier_factor(self) -> DataFrame:
        """Compute each location's ``k_distance`` and ``score`` (LOF; Breunig et al., SIGMOD 2000).

        The score is the neighbours' mean local reachability density divided by the location's own.
        """

        def k_distance(
            own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
        ) -> np.ndarray:
            return distance.max(axis=1, initial=0)

        def density(
            own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
        ) -> np.ndarray:
            return 1 / (
                _row_means(
                    np.maximum(distance, to_float_array(around, "k_distance")[rows])
                )
                + _EPSILON
            )

        def score(
            own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
        ) -> np.ndarray:
            return _row_means(
                to_float_array(around, "_density")[rows]
            ) / to_float_array(own, "_density")

        return self._in_steps(
            k_distance=k_distance, _density=density, score=score
        ).drop("_density")

    def connectivity_factor(self) -> DataFrame:
        """Compute each location's ``chain_distance`` and ``score`` (COF; Tang et al., PAKDD 2002).

        The score is the location's average chaining distance divided by the mean of its neighbours'.
        """

        def score(
            own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
        ) -> np.ndarray:
            neighbour_mean = _row_means(to_float_array(around, "chain_distance")[rows])
            return (to_float_array(own, "chain_distance") + _EPSILON) / (
                neighbour_mean + _EPSILON
            )

        return self._in_steps(chain_distance=_chain_distances, score=score)

    def _in_steps(self, **metrics: _NeighbourMetric) -> DataFrame:
        """Add one numeric column per metric, in order. Each metric can read earlier metrics for all neighbours."""
        locations = self.tiled
        for step, (name, metric) in enumerate(metrics.items()):
            is_read_twice = step > 0 and self.borrowed is not None
            locations = self._with(
                staging.checkpoint(locations) if is_read_twice else locations,
                f"{name} double",
                metric,
            )
        return locations.drop("tile")

    def _with(
        self, locations: DataFrame, field_ddl: str, metric: _NeighbourMetric
    ) -> DataFrame:
        """Add a metric computed from each location's neighbours. Numeric metrics are null if it has none."""
        input_cols = locations.columns
        tile_keys = [*self.by, "tile"]
        k = self.k

        def apply_metric(around: pa.Table) -> pa.Table:
            own = around.filter(around["_is_own"])
            # Skip the nearest match, which is the query point itself.
            rows, distance = (
                nearest[:, 1:] for nearest in _find_nearest_rows(own, around, k + 1)
            )
            values = metric(own, around, rows, distance)
            if isinstance(values, np.ndarray):
                values = pa.array(values, mask=np.full(len(own), not rows.size))
            return own.select(input_cols).append_column(field_ddl.split()[0], values)

        tile_rows = locations.withColumn("_is_own", F.lit(True))
        if self.borrowed is not None:
            halo = locations.drop("tile").join(self.borrowed, [*_AXES, *self.by])
            tile_rows = tile_rows.unionByName(halo.withColumn("_is_own", F.lit(False)))
        return (
            staging.spread(tile_rows, tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                apply_metric, build_result_schema(locations, input_cols, field_ddl)
            )
        )


def connectivity_scores(histogram: Histogram, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Return the bins with their COF as ``score``, treating values as 1D coordinates."""
    locations = histogram.bins.withColumns(
        {"x": F.col("value").cast("double"), "y": F.lit(0.0)}
    )
    scored = Neighbourhoods.of(
        locations, histogram.by, k, histogram.most_bins
    ).connectivity_factor()
    return scored.select(*histogram.by, F.col("x").alias("value"), "weight", "score")


def _find_overlapping_tiles(locations: DataFrame, tiling: tiles.Tiling) -> DataFrame:
    """Find the other tiles within each location's search ``radius``."""
    queries = locations.withColumns({"home": F.col("tile"), "tile": F.lit("")})
    columns = queries.columns
    for level in tiling.levels:
        is_within_radius = tiles.min_distance_to_box(_AXES) <= F.col("radius")
        queries = (
            tiling.step_down(queries, level).where(is_within_radius).select(*columns)
        )
    return queries.where(F.col("tile") != F.col("home"))


def _find_nearest_rows(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate row indices and distances of up to ``k`` nearest points per query. Ties break by x, then y."""
    query_coords = to_float_matrix(queries, _AXES)
    candidate_coords = to_float_matrix(candidates, _AXES)
    order = np.lexsort(candidate_coords.T[::-1])
    source_rows = order.repeat(candidates["weight"].to_numpy()[order].clip(max=k))
    points = np.asfortranarray(candidate_coords[source_rows])
    k = min(k, len(source_rows))
    index = np.empty((len(query_coords), k), dtype=np.int64)
    distance = np.empty((len(query_coords), k))
    for rows in tiles.iter_spatial_blocks(query_coords):
        block = query_coords[rows]
        box_dists = tiles.distances_to_box(points, block)
        cutoff = min(len(rows) + k, len(points)) - 1
        initial_dists = tiles.pairwise_distances(
            block, points[box_dists <= np.partition(box_dists, cutoff)[cutoff]]
        )
        radius = np.partition(initial_dists, k - 1, axis=1)[:, k - 1]
        nearby_idx = np.flatnonzero(box_dists <= radius.max())
        pair_dists = tiles.pairwise_distances(block, points[nearby_idx])
        row, column = np.nonzero(pair_dists <= radius[:, None])
        ranked = np.lexsort((pair_dists[row, column], row))
        top_k = ranked[
            np.searchsorted(row, np.arange(len(rows)))[:, None] + np.arange(k)
        ]
        index[rows], distance[rows] = (
            nearby_idx[column[top_k]],
            pair_dists[row[top_k], column[top_k]],
        )
    return source_rows[index], distance


def _build_neighbour_lists(
    own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
) -> pa.Array:
    fields = [distance.ravel(), *to_float_matrix(around, _AXES)[rows.ravel()].T]
    offsets = np.arange(len(own) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["distance", *_AXES])
    )


def _row_means(values: np.ndarray) -> np.ndarray:
    """Return each row's mean, summing from the nearest neighbour to the farthest."""
    return sum(values.T, np.zeros(len(values))) / max(values.shape[1], 1)


def _chain_distances(
    own: pa.Table, around: pa.Table, rows: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Return each location's average chaining distance: the weighted length of the chain through its neighbours."""
    origins, candidates = (
        to_float_array(table, "x") + 1j * to_float_array(table, "y")
        for table in (own, around)
    )
    # Complex numbers sort by x and then by y, which matches the tie-breaking order.
    return _compute_chain_lengths(origins, np.sort(candidates[rows], axis=1))


def _compute_chain_lengths(origins: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    rows = np.arange(len(origins))
    k = neighbours.shape[1]
    min_dists = np.full(neighbours.shape, np.inf)
    is_visited = np.zeros(neighbours.shape, dtype=bool)
    current, total = origins, np.zeros(len(origins))
    for step in range(k):
        offset = neighbours - current[:, None]
        min_dists = np.where(
            is_visited,
            np.inf,
            np.minimum(min_dists, tiles.euclidean_norms([offset.real, offset.imag])),
        )
        nearest = min_dists.argmin(axis=1)
        total += min_dists[rows, nearest] * (2 * (k - step) / (k * (k + 1)))
        current, is_visited[rows, nearest] = neighbours[rows, nearest], True
    return total
