"""Exact range joins between points with ``x``, ``y`` and ``z``, without materialising the pairs.

These operators look for dense clusters, so the number of pairs within range can be quadratic.
Both resolve whole clusters at once and compare individual points only at the boundaries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions.geo import euclidean_norm
from fieldaudit.operators import staging, tiles
from fieldaudit.operators.arrow import (
    to_float_matrix,
    build_result_schema,
    with_group_key,
)
from fieldaudit.operators.reach import rows_near_box, weights_in_reach

_AXES = ["x", "y", "z"]
_AXES_AND_REACH = [*_AXES, "reach"]
_PACKED_COLUMNS = [*_AXES_AND_REACH, "weight"]
# Reaches that differ by this factor get separate tiles, so one large reach can't inflate a bounding box.
_REACH_BAND = 16.0
# Maximum number of probe tiles compared with a tile in one task. The tile is replicated if there are more.
_PROBE_TILES_PER_BATCH = 8


def count_within_reach(
    points: DataFrame, by: Sequence[str], output_col: str, max_points: float = np.inf
) -> DataFrame:
    """Add the number of other points within the sum of both points' ``reach``, which must be positive."""
    point_key = [*_AXES_AND_REACH, *by]
    distinct_points = points.groupBy(*point_key).agg(F.count(F.lit(1)).alias("weight"))
    tiling = tiles.Tiling.of(
        distinct_points,
        by,
        _AXES_AND_REACH,
        F.floor(F.log(_REACH_BAND, "reach")),
        max_points,
    )

    def sum_weights(tile: pa.Table, _: pa.Table) -> pa.Table:
        totals = sum(weights_in_reach(to_float_matrix(tile, _PACKED_COLUMNS)))
        return tile.select(point_key).append_column("weight", pa.array(totals))

    totals = (
        _sum_weights_across_tiles(tiling)
        if tiling.levels
        else tiling.meet_at_home(sum_weights, distinct_points.schema)
    )
    neighbour_counts = totals.select(
        *point_key, (F.col("weight") - 1).alias(output_col)
    )
    return points.join(
        staging.hint_by_size(neighbour_counts, tiling.size), point_key, "left"
    )


def has_neighbour_within(
    points: DataFrame, by: Sequence[str], radius: float, output_col: str
) -> DataFrame:
    """Add a flag for whether another point is strictly closer than ``radius``.

    Two points in the same small grid cube are always that close, so a count resolves dense clusters.
    Only points alone in their cube need a neighbour search, and each region can hold few of those.
    """
    cube_key = [*by, "_cube"]
    region_key = [*by, "_region"]
    gridded = points.withColumn("_cube", _grid_cell(radius / 2))
    distinct_points = staging.checkpoint(gridded.groupBy(*cube_key, *_AXES).count())
    cubes = distinct_points.groupBy(*cube_key).agg(
        F.sum("count").alias("count"),
        *(F.min(axis).alias(f"_{axis}") for axis in _AXES),
    )
    probes = cubes.where(F.col("count") == 1).drop("count")
    for axis in _AXES:
        first, last = (
            F.floor((F.col(f"_{axis}") + offset) / (2 * radius))
            for offset in (-radius, radius)
        )
        probes = probes.withColumn(f"_cell_{axis}", F.explode(F.sequence(first, last)))
    probes = probes.withColumn("_region", F.array(*(f"_cell_{axis}" for axis in _AXES)))
    distance = euclidean_norm(*(F.col(axis) - F.col(f"_{axis}") for axis in _AXES))
    matched_cubes = (
        distinct_points.withColumn("_region", _grid_cell(2 * radius))
        .join(
            staging.prepare_lookup(probes.withColumnRenamed("_cube", "_lone")),
            region_key,
        )
        .where((F.col("_cube") != F.col("_lone")) & (distance < radius))
        .select(*by, F.col("_lone").alias("_cube"))
        .distinct()
    )
    flagged_cubes = (
        cubes.where(F.col("count") > 1).select(*cube_key).unionByName(matched_cubes)
    )
    flagged_cubes = flagged_cubes.withColumn(output_col, F.lit(True))
    return (
        staging.attach(gridded, flagged_cubes, cube_key)
        .fillna(False, output_col)
        .drop("_cube")
    )


def _sum_weights_across_tiles(tiling: tiles.Tiling) -> DataFrame:
    """Return each point with the total ``weight`` in its reach, comparing each pair of tiles once.

    Each tile is packed into one binary value for the shuffle. Within a pair, the probe tile sends only
    the points near the target tile's bounding box, and receives their partial sums back.
    """
    by, tile_key = tiling.by, [*tiling.by, "tile"]
    capacity = staging.get_limit(tiling.places, staging.POINTS_PER_TILE)

    def pack_points(points: pa.Table) -> pa.Table:
        return with_group_key(
            points,
            tile_key,
            {"places": [to_float_matrix(points, _PACKED_COLUMNS).tobytes()]},
        )

    def compare_tiles(target: pa.Table, probes: pa.Table) -> pa.Table:
        points = _unpack_points(target["places"][0])
        results = []
        totals = (
            sum(weights_in_reach(points))
            if target["turn"] == target["own_turn"]
            else np.zeros(len(points), np.int64)
        )
        for probe_points in probes["places"]:
            target_sums, probe_sums = weights_in_reach(
                points, _unpack_points(probe_points)
            )
            totals += target_sums
            results.append(probe_sums.tobytes())
        tile_ids = pa.array([*probes["guest"].to_pylist(), target["tile"][0].as_py()])
        rows = pa.array([*probes["rows"].to_pylist(), None], pa.binary())
        key = target.select(by).take(np.zeros(len(rows), np.int64))
        return pa.table(
            [*key.columns, tile_ids, rows, pa.array([*results, totals.tobytes()])],
            [*tile_key, "rows", "found"],
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(capacity, np.int64)
        for batch in batches:
            for partial in (
                batch.filter(batch["found"].is_valid())
                .select(["rows", "found"])
                .to_pylist()
            ):
                sums = np.frombuffer(partial["found"], np.int64)
                totals[
                    (
                        np.frombuffer(partial["rows"], np.int32)
                        if partial["rows"]
                        else slice(len(sums))
                    )
                ] += sums
            totals += sum(batch["box_weight"].drop_null().to_pylist())
            if len(packed_tile := batch.filter(batch["places"].is_valid())):
                key = packed_tile.select(by)
                points = _unpack_points(packed_tile["places"][0])
        key = key.take(np.zeros(len(points), np.int64))
        yield pa.record_batch(
            [*key.columns, *points.T[:-1], totals[: len(points)]],
            [*by, *_PACKED_COLUMNS],
        )

    packed = staging.spread(tiling.places, tile_key).groupBy(*tile_key)
    packed = staging.checkpoint(
        packed.applyInArrow(
            pack_points, build_result_schema(tiling.places, tile_key, "places binary")
        )
    )
    in_reach = staging.checkpoint(_find_tiles_in_reach(tiling))
    pairs = in_reach.where("is_guest OR tile = other")
    cogrouped = staging.cogroup(
        *_prepare_tile_join_sides(packed, pairs, by), [*tile_key, "turn"]
    )
    partial_sums = cogrouped.applyInArrow(
        compare_tiles,
        build_result_schema(packed, tile_key, "rows binary, found binary"),
    )
    combined = staging.union(
        [
            packed,
            partial_sums,
            in_reach.where(F.col("other").isNull()).select(*tile_key, "box_weight"),
        ]
    )
    fields = ", ".join(
        [*(f"{axis} double" for axis in _AXES_AND_REACH), "weight bigint"]
    )
    return combined.groupBy(*tile_key).applyInArrow(
        merge_partial_sums, build_result_schema(packed, by, fields)
    )


def _prepare_tile_join_sides(
    packed: DataFrame, pairs: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the target and probe sides of the tile join.

    The target side has each tile once per batch (``turn``). The probe side has the ``rows`` and ``places``
    that each probe tile (``guest``) sends to that batch. A tile is compared with itself in ``own_turn``,
    which is null if the tile is entirely within its own reach: its box weight is counted instead.
    """
    tile_key = [*by, "tile"]
    is_self_pair = F.col("tile") == F.col("other")
    schema = build_result_schema(
        packed, tile_key, "turn bigint, guest string, rows binary, places binary"
    )

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probe in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            points = _unpack_points(probe["places"][0])
            for target in probe["hosts"][0].as_py():
                if len(
                    rows := rows_near_box(
                        points, np.array(target["low"]), np.array(target["high"])
                    )
                ):
                    target_key = [
                        *probe.select(by).columns,
                        [target["other"]],
                        [target["turn"]],
                    ]
                    payload = [
                        probe["tile"],
                        [rows.astype(np.int32).tobytes()],
                        [points[rows].tobytes()],
                    ]
                    yield pa.record_batch([*target_key, *payload], schema.names)

    probe_index = (
        F.row_number().over(Window.partitionBy(*by, "other").orderBy("tile")) - 1
    )
    pairs = pairs.withColumn("turn", F.floor(probe_index / _PROBE_TILES_PER_BATCH))
    target_list = F.collect_list(F.struct("other", "turn", "low", "high"))
    routes = (
        pairs.where(~is_self_pair).groupBy(*tile_key).agg(target_list.alias("hosts"))
    )
    batch_ids = pairs.groupBy(*by, "other").agg(
        F.max("turn"), F.max(F.when(is_self_pair, F.col("turn")))
    )
    targets = packed.join(
        staging.prepare_lookup(batch_ids.toDF(*tile_key, "turn", "own_turn")), tile_key
    )
    targets = targets.withColumn("turn", F.explode(F.sequence(F.lit(0), "turn")))
    return targets, packed.join(staging.prepare_lookup(routes), tile_key).mapInArrow(
        route_probes, schema
    )


def _find_tiles_in_reach(tiling: tiles.Tiling) -> DataFrame:
    """Pair each ``tile`` with every ``other`` partly in reach, or with the ``box_weight`` of a box fully in reach.

    Each tile's bounding box descends the tree, so clusters fully in or out of reach are resolved near the root.
    The wider tile of a pair is the probe side (``is_guest``), since less of it lies near the other's box,
    which spans ``low`` to ``high``.
    """
    min_dist = euclidean_norm(
        *(
            F.expr(f"greatest(low_{a} - own.high_{a}, own.low_{a} - high_{a}, 0D)")
            for a in _AXES
        )
    )
    max_dist = euclidean_norm(
        *(
            F.expr(f"greatest(high_{a} - own.low_{a}, own.high_{a} - low_{a})")
            for a in _AXES
        )
    )
    is_candidate = min_dist <= F.expr("own.high_reach + high_reach")
    is_covered = max_dist <= F.expr("own.low_reach + low_reach")
    is_probe = ~is_covered & (_box_width_sort_key("own.") > _box_width_sort_key(""))
    corners = {
        bound: F.array(*(f"{bound}_{a}" for a in _AXES_AND_REACH))
        for bound in ("low", "high")
    }
    frontier = tiling.levels[-1].select(
        *tiling.by,
        F.struct("*").alias("own"),
        F.lit("").alias("tile"),
        F.lit(0).alias("weight"),
    )
    for level in tiling.levels:
        frontier = (
            tiling.step_down(frontier, level)
            .where(F.col("tile").isNull() | is_candidate)
            .select(
                *tiling.by,
                "own",
                F.when(~is_covered, F.col("tile")).alias("tile"),
                F.coalesce("box_weight", "weight").alias("weight"),
                *staging.alias_columns(is_guest=is_probe, **corners),
            )
        )
    pair_exprs = ["own.tile AS tile", "tile AS other"]
    return frontier.selectExpr(
        *tiling.by, *pair_exprs, "weight AS box_weight", "is_guest", *corners
    )


def _box_width_sort_key(prefix: str) -> Column:
    """Return a sort key for the box with this column prefix: its width, with the tile ID as tie-breaker."""
    width = sum(
        (F.expr(f"{prefix}high_{a} - {prefix}low_{a}") for a in _AXES),
        F.col(f"{prefix}high_reach"),
    )
    return F.struct(*staging.alias_columns(width=width, tile=F.col(f"{prefix}tile")))


def _unpack_points(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py()).reshape(-1, len(_PACKED_COLUMNS))


def _grid_cell(cell_size: float) -> Column:
    return F.array(*(F.floor(F.col(axis) / cell_size) for axis in _AXES))
