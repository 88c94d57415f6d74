"""Exact nearest-neighbour join, implemented as an equi-join on grid cells.

A non-uniform grid covers the whole plane, with small cells near the indexed points and larger ones
further away. Each cell stores the few candidate points that can be nearest to a location inside it.
Each row joins to its cell and computes distances to those candidates only, however far it is from
the indexed points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from seatcast.session import materialize, ship_package

POINTS_PER_SLICE = 50_000

_MAX_CELLS_PER_AXIS = 512

# Sentinel for the unbounded edge of a border cell, small enough that products do not overflow.
_MAX_COORDINATE = 1e150


@dataclass(frozen=True)
class _GridAxis:
    """Maps the real line onto ``cells`` cells, half of them within ``reach`` of ``centre``."""

    centre: float
    reach: float
    cells: int

    def cell(self, value: Column) -> Column:
        angle = F.atan((value - self.centre) / self.reach)
        return F.least(
            F.floor((angle / math.pi + 0.5) * self.cells), F.lit(self.cells - 1)
        )

    def edges(self, num_cells: int) -> np.ndarray:
        """Return the cell boundaries of this mapping at a resolution of ``num_cells``."""
        inner = self.centre + self.reach * np.tan(
            np.pi * (np.arange(1, num_cells) / num_cells - 0.5)
        )
        return np.concatenate([[-_MAX_COORDINATE], inner, [_MAX_COORDINATE]])


def _candidate_mask(
    axes: Sequence[_GridAxis], grid_size: int, cell_ids: np.ndarray, coords: np.ndarray
) -> np.ndarray:
    """Return a mask of the (cell, point) pairs not dominated by any cell corner's nearest point.

    Pairs must be sorted by cell. The difference of two squared distances is linear in the location,
    so a point that is closer at the worst-case end of the cell along both axes is closer everywhere
    in the cell.
    """
    starts = np.flatnonzero(np.diff(cell_ids, prepend=-1))
    sizes = np.diff(starts, append=len(cell_ids))
    cell_bounds = [
        (axis.edges(grid_size)[index], axis.edges(grid_size)[index + 1])
        for axis, index in zip(axes, np.divmod(cell_ids, grid_size))
    ]
    corners = [
        np.clip(bounds, axis.centre - 1e3 * axis.reach, axis.centre + 1e3 * axis.reach)
        for axis, bounds in zip(axes, cell_bounds)
    ]
    # Keep near ties so that floating-point rounding resolves them as in a brute-force search.
    tolerance = 1e-9 * (1 + sum(axis.reach**2 for axis in axes))
    is_candidate = np.ones(len(cell_ids), dtype=bool)
    for x, y in product(*corners):
        sq_distance = (coords[0] - x) ** 2 + (coords[1] - y) ** 2
        nearest_idx = np.flatnonzero(
            sq_distance == np.minimum.reduceat(sq_distance, starts).repeat(sizes)
        )
        nearest_coords = coords[
            :, nearest_idx[np.searchsorted(nearest_idx, starts)]
        ].repeat(sizes, axis=1)
        min_sq_distance_diff = sum(
            np.minimum((q - p) * (2 * low - p - q), (q - p) * (2 * high - p - q))
            for p, q, (low, high) in zip(coords, nearest_coords, cell_bounds)
        )
        is_candidate &= ~(min_sq_distance_diff > tolerance)
    return is_candidate


def _find_cell_candidates(
    points: pa.Table, axes: Sequence[_GridAxis], keys: Sequence[str]
) -> pa.Table:
    """Find each cell's candidates in one slice of points by quadtree subdivision and pruning."""
    points = points.sort_by([(key, "ascending") for key in keys]).combine_chunks()
    coords = np.stack([points["_x"].to_numpy(), points["_y"].to_numpy()])
    _, point_ids = np.unique(coords, axis=1, return_index=True)
    cell_ids, grid_size = np.zeros(len(point_ids), dtype=np.int64), 1
    while grid_size < axes[0].cells:
        row, column = np.divmod(cell_ids, grid_size)
        grid_size *= 2
        quadrants = [
            (2 * row + i) * grid_size + 2 * column + j
            for i, j in product((0, 1), repeat=2)
        ]
        cell_ids = np.concatenate(quadrants)
        point_ids = np.tile(point_ids, 4)
        order = np.argsort(cell_ids, kind="stable")
        candidate_idx = order[
            _candidate_mask(
                axes, grid_size, cell_ids[order], coords[:, point_ids[order]]
            )
        ]
        cell_ids = cell_ids[candidate_idx]
        point_ids = point_ids[candidate_idx]

    # All points tie at infinite distance, so border cells also need the point with the lowest key.
    all_cells = np.arange(grid_size * grid_size)
    border_cells = all_cells[
        np.isin(np.divmod(all_cells, grid_size), (0, grid_size - 1)).any(axis=0)
    ]
    insert_idx = np.searchsorted(cell_ids, border_cells)
    cell_ids = np.insert(cell_ids, insert_idx, border_cells)
    point_ids = np.insert(point_ids, insert_idx, 0)

    offsets = np.searchsorted(cell_ids, np.arange(grid_size * grid_size + 1)).astype(
        np.int32
    )
    candidates = points.take(point_ids).to_struct_array().combine_chunks()
    return pa.table(
        {
            "_cell": all_cells,
            "_candidates": pa.ListArray.from_arrays(offsets, candidates),
        }
    )


class NearestPointIndex:
    """A spatial index of points, built once and reused across batch or streaming joins.

    Distance is Euclidean in the input units. Ties are broken by the lowest ``keys``, and points
    with non-finite coordinates are ignored. Points are indexed in slices of bounded size, with one
    task per slice.
    """

    def __init__(
        self,
        points_df: DataFrame,
        x: str,
        y: str,
        keys: Sequence[str],
        points_per_slice: int = POINTS_PER_SLICE,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        points_df = points_df.select(F.col(x).alias("_x"), F.col(y).alias("_y"), *keys)
        points_df = points_df.filter(
            f"abs(_x) < {_MAX_COORDINATE} AND abs(_y) < {_MAX_COORDINATE}"
        )
        num_points, *ranges = points_df.selectExpr(
            "count(*)",
            *(f"percentile_approx({c}, array(0.15, 0.85), 200)" for c in ("_x", "_y")),
        ).first()
        grid_size = min(
            2 ** math.ceil(math.log2(2 * math.sqrt(num_points) + 1)),
            _MAX_CELLS_PER_AXIS,
        )
        axes = [
            _GridAxis((low + high) / 2, (high - low) / 2 or 1.0, grid_size)
            for low, high in (bounds or (0.0, 0.0) for bounds in ranges)
        ]

        ship_package(points_df.sparkSession)
        num_slices = max(math.ceil(num_points / points_per_slice), 1)
        index_df = (
            (points_df.distinct() if num_slices > 1 else points_df)
            .groupBy(F.pmod(F.hash(*points_df.columns), num_slices))
            .applyInArrow(
                lambda table: _find_cell_candidates(table, axes, keys),
                f"_cell bigint, _candidates array<{points_df.schema.simpleString()}>",
            )
        )
        if num_slices > 1:
            merged_candidates = F.flatten(F.collect_list("_candidates"))
            index_df = index_df.groupBy("_cell").agg(
                merged_candidates.alias("_candidates")
            )
        row_bytes = F.size("_candidates") * 8 * (len(keys) + 4)
        self._index = broadcast_if_small(
            materialize(index_df), row_bytes, max_broadcast_bytes
        )
        self._axes, self._keys = axes, list(keys)

    def attach(self, df: DataFrame, x: str, y: str) -> DataFrame:
        """Add the key columns of each row's nearest point and the ``distance`` to it."""
        x_axis, y_axis = self._axes
        cell_id = x_axis.cell(F.col(x)) * y_axis.cells + y_axis.cell(F.col(y))
        sq_distance = (
            f"(`{x}` - c._x) * (`{x}` - c._x) + (`{y}` - c._y) * (`{y}` - c._y)"
        )
        key_fields = ", ".join(f"c.`{key}` AS `{key}`" for key in self._keys)
        nearest = f"array_min(transform(_candidates, c -> struct({sq_distance} AS _squared, {key_fields})))"
        key_cols = {key: F.col("_nearest")[key] for key in self._keys}
        return (
            df.withColumn("_cell", F.when(F.isnotnull(x) & F.isnotnull(y), cell_id))
            .join(self._index, "_cell", "left")
            .withColumn("_nearest", F.expr(nearest))
            .withColumns({**key_cols, "distance": F.sqrt("_nearest._squared")})
            .drop("_cell", "_candidates", "_nearest")
        )
