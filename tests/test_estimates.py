"""Tests that compare sketches with exact counts, and models with baselines on held-out data."""

import math
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from streetpulse.functions.grid import DEFAULT_GRID
from streetpulse.models.city_points import as_places, learn_city_points
from streetpulse.models.segment_forecast import SegmentForecast
from streetpulse.models.trip_duration import TripDurationModel
from streetpulse.operators import summaries
from streetpulse.operators.pings import assign_points, pings_in_cells
from streetpulse.queries import (
    inputs,
    inputs_sql,
    learning,
    tracks,
    tracks_sql,
    traffic,
    traffic_sql,
)
from streetpulse.sources.tables import read_table
from streetpulse.spatial.nearest import find_nearest_place
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.made_up import centre, write_tables

CUT_OFF = datetime(2024, 3, 11, tzinfo=UTC)


@pytest.fixture(scope="module")
def hops(tables) -> list:
    return collect_records(run_sql(tracks_sql.SEGMENT_HOPS, tables))


def read_pings_on_grid(data_dir: str) -> list:
    sql = f"SELECT *, {inputs_sql.cell()} AS cell FROM ({inputs_sql.VALID_PINGS}) WHERE cell >= 0"
    return collect_records(run_sql(sql, data_dir))


def most_frequent(values) -> int:
    return min(statistics.multimode(values))


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_drivers_per_cell(spark, request, source):
    data_dir = request.getfixturevalue(source)
    driver_ids = defaultdict(list)
    for ping in read_pings_on_grid(data_dir):
        for period in (
            "all",
            str(ping.event_time.date() - timedelta(days=ping.event_time.weekday())),
        ):
            driver_ids[ping.cell, period].append(ping.driver_id)
    expected = [(*key, len(ids), len(set(ids))) for key, ids in driver_ids.items()]
    assert_same(traffic.approx_cell_drivers(spark, data_dir), expected)


def test_driver_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    pings_df = spark.range(600_000).selectExpr(
        "string(id % 100001) driver_id",
        "35.7D lat",
        "51.3D lng",
        "timestamp_seconds(id % 20 * 86400) event_time",
    )
    sketches_df = summaries.daily_driver_sketches(pings_df)
    assert max(len(row.sketch) for row in collect_records(sketches_df)) < 9000
    overall = summaries.drivers_per_period(sketches_df).filter("period = 'all'").first()
    assert overall.drivers == pytest.approx(100_001, 0.05)


def test_time_quantiles(spark, tables, hops):
    times = defaultdict(list)
    for hop in sorted(hops, key=lambda hop: hop.seconds):
        times[hop.from_cell, hop.to_cell].append(hop.seconds)
    actual = collect_records(traffic.approx_time_quantiles(spark, tables))
    assert sorted(row[:3] for row in actual) == sorted(
        (*segment, len(values)) for segment, values in times.items()
    )
    for row in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            low = max(math.floor((q - 0.01) * row.hops), 1)
            high = min(math.ceil((q + 0.01) * row.hops), row.hops)
            assert times[row[:2]][low - 1] <= estimate <= times[row[:2]][high - 1]


def assert_heavy_hitters(actual: list, hops: list) -> None:
    counts = Counter((hop.entered_at.hour, hop.from_cell, hop.to_cell) for hop in hops)
    totals = Counter(hop.entered_at.hour for hop in hops)
    assert {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    } <= {row[:3] for row in actual}
    for row in actual:
        assert row.total_hops == totals[row.hour_of_day]
        assert (
            abs(row.hops - counts[row[:3]]) <= 0.001 * row.total_hops <= counts[row[:3]]
        )


def test_busiest_segments(spark, tables, hops):
    assert_heavy_hitters(
        collect_records(traffic.approx_busiest_segments(spark, tables)), hops
    )


def test_busiest_segments_when_cardinality_exceeds_sketch_capacity(spark):
    hops_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(0) AS entered_at",
        "int(if(id % 2 = 0, pow(pmod(hash(id), 10000) / 10000, 2) * 400, id % 10000)) AS from_cell",
        "int(if(id % 2 = 0, 9999, id div 10000)) AS to_cell",
    )
    assert_heavy_hitters(
        collect_records(summaries.busiest_segments(hops_df)), collect_records(hops_df)
    )


def test_driver_sample_is_about_ten_percent_and_consistent_across_datasets(
    spark, tables, small_tables
):
    full_flags, small_flags = (
        {
            row.driver_id: row.chosen
            for row in collect_records(tracks.sample_drivers(spark, data_dir))
        }
        for data_dir in (tables, small_tables)
    )
    assert (
        abs(sum(full_flags.values()) - len(full_flags) / 10)
        <= 1.2 * len(full_flags) ** 0.5 + 1
    )
    assert all(
        full_flags.get(driver, is_sampled) == is_sampled
        for driver, is_sampled in small_flags.items()
    )
    drivers_df = spark.range(1_000_000).selectExpr("string(id) AS driver_id")
    assert abs(drivers_df.filter(summaries.is_sampled()).count() - 100_000) <= 1201


def test_trip_duration_beats_constant_speed_baseline_without_data_leakage(
    spark, tmp_path, tables
):
    requests = brute.read(tables, "trip_requests")
    valid_requests = {
        req
        for req in requests
        if req.depart_at and None not in (brute.cell(*req[2:4]), brute.cell(*req[4:6]))
    }
    labelled = [req for req in valid_requests if 1 <= (req.actual_seconds or 0) <= 3600]
    is_train = np.array([req.depart_at < CUT_OFF for req in labelled])
    actual = np.array([req.actual_seconds for req in labelled])
    metres = brute.metres(*np.array([req[2:6] for req in labelled]).T)
    baseline_mae = np.abs(
        metres * actual[is_train].sum() / metres[is_train].sum() - actual
    )[~is_train].mean()

    predicted = dict(collect_records(learning.learn_trip_duration(spark, tables)))
    assert predicted.keys() == {
        req.request_id for req in valid_requests if req.depart_at >= CUT_OFF
    }
    errors = [
        abs(predicted[req.request_id] - req.actual_seconds)
        for req in labelled
        if req.depart_at >= CUT_OFF
    ]
    assert statistics.mean(errors) <= 0.7 * baseline_mae

    masked_data_dir = write_tables(
        tmp_path,
        pings=[
            ping for ping in brute.read(tables, "pings") if ping.received_at < CUT_OFF
        ],
        trip_requests=[
            req._replace(actual_seconds=1) if req.request_id in predicted else req
            for req in requests
        ],
    )
    assert_same(learning.learn_trip_duration(spark, masked_data_dir), predicted.items())


def test_segment_forecast_beats_median_baseline(spark, tables, hops):
    held_out = [hop for hop in hops if hop.entered_at >= CUT_OFF]
    median = statistics.median(hop.seconds for hop in hops if hop.entered_at < CUT_OFF)
    forecasts = {
        row[:3]: row
        for row in collect_records(learning.forecast_segment_times(spark, tables))
    }
    keys = [(hop.day_hour, hop.from_cell, hop.to_cell) for hop in held_out]
    assert {key: row.test_hops for key, row in forecasts.items()} == Counter(keys)
    total_error = sum(
        abs(forecasts[key].predicted_seconds - hop.seconds)
        for key, hop in zip(keys, held_out)
    )
    assert total_error <= 0.85 * sum(abs(median - hop.seconds) for hop in held_out)


def test_save_and_load_preserves_predictions(spark, tmp_path, small_tables):
    requests_df = read_table(spark, small_tables, "trip_requests")
    slots_df = spark.createDataFrame(
        [(0, 1, 0), (4249, 4349, 32), (9999, 5, 167)],
        "from_cell int, to_cell int, week_hour int",
    )
    trip_model = TripDurationModel.fit(
        requests_df, inputs.travel_graph(spark, small_tables)
    )
    for model, df in [
        (trip_model, requests_df),
        (SegmentForecast.fit(inputs.hops(spark, small_tables)), slots_df),
    ]:
        path = str(tmp_path / type(model).__name__)
        model.save(path)
        assert_same(type(model).load(spark, path).predict(df), model.predict(df))


def test_next_cell_prediction_beats_most_frequent_baseline(spark, tables, hops):
    next_cells = defaultdict(list)
    for hop in hops:
        if hop.entered_at < CUT_OFF:
            next_cells[hop.from_cell].append(hop.to_cell)
    held_out = [
        (hop.hop_id, hop.from_cell, hop.to_cell)
        for hop in hops
        if hop.entered_at >= CUT_OFF
    ]
    baseline = statistics.mean(
        src in next_cells and most_frequent(next_cells[src]) == dst
        for _, src, dst in held_out
    )
    predictions = collect_records(learning.predict_next_cell(spark, tables))
    assert sorted(row[:3] for row in predictions) == sorted(held_out)
    assert all(0 <= row.predicted_cell <= 9999 for row in predictions)
    assert (
        statistics.mean(row.predicted_cell == row.to_cell for row in predictions)
        >= baseline + 0.25
    )


def test_destination_prediction_beats_most_frequent_baseline(spark, tables):
    def mean_error(pairs: list[tuple]) -> float:
        return statistics.mean(
            float(brute.metres(*centre(a), *centre(b))) for a, b in pairs
        )

    sql = f"""FROM ({tracks_sql.DRIVER_TRIPS}) t WHERE seconds > 180 AND EXISTS (
        FROM pings p WHERE p.driver_id = t.driver_id AND {inputs_sql.cell()} IS NOT NULL
        AND {inputs_sql.seconds_between("started_at", "event_time")} BETWEEN 0 AND 180)"""
    trips = collect_records(run_sql(sql, tables))
    predictions = collect_records(learning.predict_destination(spark, tables))
    held_out = [
        (trip.trip_id, trip.destination_cell)
        for trip in trips
        if trip.started_at >= CUT_OFF
    ]
    baseline_cell = most_frequent(
        trip.destination_cell for trip in trips if trip.started_at < CUT_OFF
    )
    assert sorted(row[:2] for row in predictions) == sorted(held_out)
    assert all(0 <= row.predicted_cell <= 9999 for row in predictions)
    assert mean_error([row[1:] for row in predictions]) <= 0.85 * mean_error(
        [(cell, baseline_cell) for _, cell in held_out]
    )


def test_learned_points_beat_uniform_grid_baseline(spark, tables):
    plane = DEFAULT_GRID.plane
    pings = read_pings_on_grid(tables)
    lat, lng = np.array([(ping.lat, ping.lng) for ping in pings]).T[:, :, None]

    def compute_mse(point_lat: np.ndarray, point_lng: np.ndarray) -> float:
        sq_dists = ((lat - point_lat) * plane.metres_per_lat) ** 2 + (
            (lng - point_lng) * plane.metres_per_lng
        ) ** 2
        return sq_dists.min(axis=1).mean()

    points_df = learning.learn_city_points(spark, tables)
    points = sorted(
        collect_records(points_df), key=lambda point: (point.lat, point.lng)
    )
    point_ids, point_lat, point_lng, counts, rms = np.array(points).T
    assert list(point_ids) == list(range(len(points))) and len(points) <= 400
    assert counts.min() >= 1 and counts.sum() == len(pings)
    assert np.average(rms**2, weights=counts) == pytest.approx(
        compute_mse(point_lat, point_lng), rel=1e-3
    )
    uniform_grid = np.meshgrid(
        np.linspace(DEFAULT_GRID.south, DEFAULT_GRID.north, 20),
        np.linspace(DEFAULT_GRID.west, DEFAULT_GRID.east, 20),
    )
    assert compute_mse(point_lat, point_lng) <= 0.25 * compute_mse(
        *(axis.ravel() for axis in uniform_grid)
    )
    snapped_df = find_nearest_place(
        pings_in_cells(inputs.pings(spark, tables)), as_places(points_df)
    )
    assert snapped_df.dropna().count() == len(pings)


def test_learned_points_are_robust_to_uniform_gps_noise(spark, tables):
    noise_df = spark.range(50_000).selectExpr(
        "-id AS ping_id",
        "'lost' AS driver_id",
        f"{DEFAULT_GRID.south} + rand(1) * {DEFAULT_GRID.north - DEFAULT_GRID.south} AS lat",
        f"{DEFAULT_GRID.west} + rand(200) * {DEFAULT_GRID.east - DEFAULT_GRID.west} AS lng",
        "timestamp_seconds(0) AS event_time",
    )
    oversampled_df = (
        inputs.pings(spark, tables)
        .selectExpr("*", "explode(sequence(1, 25))")
        .select(*noise_df.columns)
    )
    pings_df = pings_in_cells(oversampled_df.unionByName(noise_df))
    learned_mse = (
        learn_city_points(pings_df)
        .selectExpr("sum(pings * rms_m * rms_m) / sum(pings)")
        .first()[0]
    )
    grid_mse = (
        assign_points(pings_df, replace(DEFAULT_GRID, rows=20, cols=20))
        .selectExpr("avg(snap_m * snap_m)")
        .first()[0]
    )
    assert learned_mse <= 0.25 * grid_mse


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_speed_profile_clustering_converges(spark, request, source):
    data_dir = request.getfixturevalue(source)
    rows_by_block = defaultdict(list)
    for row in collect_records(run_sql(traffic_sql.SPEED_PROFILE, data_dir)):
        rows_by_block[row.block].append(row)

    def mean_speed_kmh(rows: list, period: int) -> float:
        rows = [
            row
            for row in rows
            if np.digitize(int(row.day_hour[2:]), [7, 10, 16, 20]) % 4 == period
        ] or rows
        return 3.6 * sum(row.metres for row in rows) / sum(row.seconds for row in rows)

    actual = learning.cluster_speed_profiles(spark, data_dir).toArrow()
    expected = [
        (key, *(mean_speed_kmh(rows, period) for period in range(4)))
        for key, rows in rows_by_block.items()
    ]
    assert_same(actual.drop_columns("cluster"), expected)
    profiles = np.array([row[1:5] for row in collect_records(actual)])
    labels = actual["cluster"].to_numpy()
    assert set(labels) == set(range(min(4, len(profiles))))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert np.array_equal(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1), labels
    )
