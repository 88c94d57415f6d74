import numpy as np
import pandas as pd
import pytest

from seatcast.operators.nearest import NearestPointIndex
from tests.comparing import assert_same_rows

RNG = np.random.default_rng(7)
ANGLES = np.linspace(0, 2 * np.pi, 120, endpoint=False)
POINT_LAYOUTS = {
    "clusters": np.concatenate(
        [RNG.normal(c, s, (150, 2)) for c, s in ((0, 0.001), (3, 1))]
    ),
    "lattice": np.array(
        [(x, y) for x in range(12) for y in range(12)] * 2, dtype=float
    ),
    "circle": np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "line": np.column_stack([np.arange(50.0), np.zeros(50)]),
    "single": np.array([[40.7, -73.9]]),
}
QUERY_LOCATIONS = np.concatenate(
    [
        *(RNG.normal(0, scale, (400, 2)) for scale in (0.002, 1, 8, 300)),
        RNG.integers(-4, 28, (400, 2)) / 2,
        [[0, 0], [np.inf, 1], [2, -np.inf], [-1e200, 1e200]],
    ]
)


def run_nearest_join(
    spark, points: np.ndarray, keys: np.ndarray, **options
) -> pd.DataFrame:
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=["a", "b"]).assign(key=keys)
    )
    locations_df = spark.createDataFrame(
        pd.DataFrame(QUERY_LOCATIONS, columns=["x", "y"]).reset_index()
    )
    joined_df = NearestPointIndex(points_df, "a", "b", ["key"], **options).attach(
        locations_df, "x", "y"
    )
    return joined_df.toPandas().sort_values("index")


@pytest.mark.parametrize("layout", POINT_LAYOUTS)
@pytest.mark.parametrize(
    "options", [{}, {"points_per_slice": 40, "max_broadcast_bytes": 0}]
)
def test_nearest_join_matches_brute_force_search(spark, layout, options):
    points = POINT_LAYOUTS[layout]
    keys = np.random.default_rng(0).permutation(len(points))
    with np.errstate(over="ignore"):
        squared_distances = (
            (QUERY_LOCATIONS[:, None] - points[np.argsort(keys)]) ** 2
        ).sum(axis=2)
    actual = run_nearest_join(spark, points, keys, **options)
    assert actual["key"].tolist() == squared_distances.argmin(axis=1).tolist()
    assert (
        actual["distance"].tolist() == np.sqrt(squared_distances.min(axis=1)).tolist()
    )


def test_nearest_join_ignores_invalid_points_and_keeps_unmatched_rows(spark):
    schema = "x double, y double, key int"
    invalid_points = [(float("nan"), 0.0, 1), (0.0, float("inf"), 2), (None, 0.0, 3)]
    locations_df = spark.createDataFrame(
        [(0.0, 0.0), (None, 0.0)], "a double, b double"
    )

    def join_nearest(points):
        index = NearestPointIndex(
            spark.createDataFrame(points, schema), "x", "y", ["key"]
        )
        return index.attach(locations_df, "a", "b")

    null_location_row = (None, 0.0, None, None)
    assert_same_rows(
        join_nearest([*invalid_points, (3.0, 4.0, 9)]),
        [(0.0, 0.0, 9, 5.0), null_location_row],
    )
    assert_same_rows(
        join_nearest(invalid_points), [(0.0, 0.0, None, None), null_location_row]
    )
