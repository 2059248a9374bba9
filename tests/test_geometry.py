"""Tests for geodesic distances, grid lookups and date/time functions."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streetpulse.functions import clock
from streetpulse.functions.geodesy import geodesic_m, short_range_m
from streetpulse.functions.grid import DEFAULT_GRID, Grid, nearest_point
from streetpulse.spatial import ball_tree
from tests import brute
from tests.compare import assert_same, collect_records
from tests.made_up import position

# Published WGS-84 distances: the quadrants, two long flights, and antipodal cases where naive iteration fails to converge.
KNOWN_DISTANCES = [
    (0, 0, 0, 90, 10018754.1714),
    (0, 0, 90, 0, 10001965.7293),
    (40.6, -73.8, 51.6, -0.5, 5551759.4003),
    (-41.32, 174.81, 40.96, -5.5, 19959679.2674),
    (0, 0, 0, 180, 20003931.4586),
    (0, 0, 0.5, 179.5, 19936288.579),
    (0, 0, 0.5, 179.7, 19944127.421),
    (-30, 0, 29.9, 179.8, 19989832.8276),
    (35.7, 51.3, 35.7, 51.3, 0),
]

GRIDS = {
    "home": DEFAULT_GRID,
    "southern": Grid(-41.31, -41.24, -31.87, -31.62, 30, 20),
    "across the zero meridian": Grid(58.2, 58.27, -0.17, 0.19, 12, 80),
    "across the equator": Grid(-0.03, 0.028, 82.4, 82.51, 40, 40),
    "at the date line": Grid(-17.0, -16.9, 179.8, 180.0, 10, 10),
    "finer than a metre": Grid(35.7, 35.7001, 51.3, 51.3001, 30, 30),
    "polar": Grid(89.0, 90.0, -100.0, 120.0, 6, 9),
    "whole earth": Grid(-90.0, 90.0, -180.0, 180.0, 7, 9),
}


def compute_spark_distances(spark, distance_fn, *coords):
    df = spark.createDataFrame(pa.table(dict(zip("abcd", coords))))
    return df.select(distance_fn(*"abcd")).toArrow()[0].to_numpy()


def compute_numpy_distances(lat1, lng1, lat2, lng2):
    return ball_tree.geodesic(
        ball_tree.to_ecef(lat1, lng1), ball_tree.to_ecef(lat2, lng2)
    )


def test_distances_match_published_values(spark):
    *coords, expected = np.array(KNOWN_DISTANCES).T
    np.testing.assert_allclose(
        compute_spark_distances(spark, geodesic_m, *coords), expected, rtol=1e-10
    )
    np.testing.assert_allclose(compute_numpy_distances(*coords), expected, rtol=1e-10)


def test_distances_match_numerical_integration_at_all_scales(spark):
    rng = np.random.default_rng(1)
    lat = rng.uniform(-90, 90, 5000)
    lng = rng.uniform(-180, 180, 5000)
    scale = 10 ** rng.uniform(-6, 2, 5000)
    lat2 = np.clip(lat + scale * rng.uniform(-1, 1, 5000), -90, 90)
    coords = lat, lng, lat2, (lng + scale * rng.uniform(-1, 1, 5000) + 180) % 360 - 180
    expected = brute.metres(*coords)
    np.testing.assert_allclose(
        compute_spark_distances(spark, geodesic_m, *coords), expected, rtol=0, atol=3e-4
    )
    np.testing.assert_allclose(
        compute_numpy_distances(*coords), expected, rtol=0, atol=3e-4
    )
    approx_distances = compute_spark_distances(spark, short_range_m, *coords)
    np.testing.assert_allclose(
        approx_distances[expected < 3000], expected[expected < 3000], rtol=0, atol=1e-6
    )
    np.testing.assert_allclose(approx_distances, expected, rtol=0.01)


@pytest.mark.parametrize("grid", GRIDS.values(), ids=GRIDS)
def test_nearest_point_matches_brute_force(spark, grid):
    rng = np.random.default_rng(2)

    def sample_coordinates(
        count: int, origin: float, step: float, limit: int
    ) -> np.ndarray:
        near_borders = rng.integers(0, count - 1, 500) + 0.5 + rng.normal(0, 0.015, 500)
        offsets = np.concatenate(
            [rng.permutation([*near_borders, *rng.uniform(0, count - 1, 400)]), [0]]
        )
        nearby_coords = origin + step * np.concatenate(
            [offsets, rng.uniform(-3 * count, 4 * count, 150)]
        )
        return np.concatenate(
            [
                np.clip(nearby_coords, -limit, limit),
                rng.uniform(-limit, limit, 40),
                [0, limit],
            ]
        )

    lat = sample_coordinates(grid.rows, grid.south, grid.lat_step, 90)
    lng = sample_coordinates(grid.cols, grid.west, grid.lng_step, 180)
    df = (
        spark.createDataFrame(pa.table({"lat": lat, "lng": lng}))
        .repartition(2)
        .withColumn("grid", grid.layout())
    )
    expected = [
        (*location, brute.find_nearest_point(*location, grid))
        for location in zip(lat, lng)
    ]
    assert_same(df.select("lat", "lng", nearest_point().alias("point")), expected)


@pytest.mark.parametrize("grid", GRIDS.values(), ids=GRIDS)
def test_nearest_point_handles_distant_locations_and_near_ties(spark, grid):
    rng = np.random.default_rng(11)
    lat_offset, lng_offset = rng.choice([-1, 1], (2, 400)) * 10 ** rng.uniform(
        -1, 2, (2, 400)
    )
    # Along great circles leaving the grid due east or west, two grid rows are nearly equidistant.
    great_circle_lat = np.degrees(
        np.arctan(np.tan(np.radians(grid.south)) * np.cos(np.radians(lng_offset)))
    )
    lat = np.clip(
        np.where(rng.random(400) < 0.5, grid.south, great_circle_lat) + lat_offset,
        -90,
        90,
    )
    lng = (grid.east + lng_offset + 180) % 360 - 180
    df = (
        spark.createDataFrame(pa.table({"lat": lat, "lng": lng}))
        .repartition(4)
        .withColumn("grid", grid.layout())
    )
    expected = [
        (*location, brute.find_nearest_point(*location, grid))
        for location in zip(lat, lng)
    ]
    assert_same(df.select("lat", "lng", nearest_point().alias("point")), expected)


def test_whole_metre_tie_selects_lower_point_id_but_nearest_cell(spark):
    df = spark.createDataFrame(
        [position(0.502, 3.0)], "lat double, lng double"
    ).withColumn("grid", DEFAULT_GRID.layout())
    assert tuple(df.select(nearest_point(), DEFAULT_GRID.cell()).first()) == (3, 103)


def test_cells_extend_half_a_step_beyond_grid_bounds(spark):
    inside = [position(-0.499, -0.499), position(99.499, 99.499), position(12.4, 56.6)]
    outside = [
        position(-0.501, 5),
        position(5, 99.501),
        (None, 51.3),
        (float("nan"), 51.3),
        (1e300, -float("inf")),
    ]
    df = spark.createDataFrame(inside + outside, "lat double, lng double").withColumn(
        "cell", DEFAULT_GRID.cell()
    )
    expected = [(0, 0), (9999, 99), (1257, 15), *[(None, None)] * len(outside)]
    assert_same(df.select("cell", DEFAULT_GRID.block().alias("block")), expected)


@pytest.mark.parametrize(
    "bounds", [(1, 0, 0, 1, 5, 5), (0, 1, 0, 181, 5, 5), (0, 1, 0, 1, 1, 5)]
)
def test_invalid_grid_raises_value_error(bounds):
    with pytest.raises(ValueError, match="a grid"):
        Grid(*bounds)


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    times = [
        datetime(1969, 12, 20, tzinfo=UTC) + timedelta(hours=hours, microseconds=-1)
        for hours in range(0, 600, 7)
    ]
    df = spark.createDataFrame(pa.table({"time": times})).withColumn(
        "week_hour", clock.hour_of_week("time")
    )
    columns = (
        clock.day_hour(),
        clock.period_start("time", clock.HOUR),
        clock.week_start(clock.utc_date("time")),
    )
    for row in collect_records(
        df.select("time", *columns).toDF("time", "day_hour", "hour", "monday")
    ):
        assert row.day_hour == brute.day_hour(row.time)
        assert row.hour == row.time.replace(minute=0, second=0, microsecond=0)
        assert row.monday == row.time.date() - timedelta(days=row.time.weekday())


def test_parse_device_time_returns_null_for_invalid_or_malformed_input(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000, tzinfo=UTC),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
    }
    invalid = [
        "2023-02-29 08:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-3-01 08:00:00",
        "2024-03-01",
        "",
    ]
    invalid += [
        "2024-03-01 08:00:00" + suffix for suffix in (".", ".1234567", "Z", " ", "\n")
    ] + ["0000-01-01 00:00:00"]
    input_df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid]], "text string"
    )
    parsed_df = input_df.withColumn("time", clock.parse_device_time(F.col("text")))
    assert_same(parsed_df, [*valid.items(), *((text, None) for text in invalid)])
