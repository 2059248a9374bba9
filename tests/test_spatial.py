"""Tests for nearest-place search, hotspots, track simplification, trip similarity, map matching and street map inference."""

import functools
import random
from collections import Counter, defaultdict
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from streetpulse.functions.grid import DEFAULT_GRID
from streetpulse.operators.requests import explode_trip_origins
from streetpulse.queries import inputs, tracks, tracks_sql
from streetpulse.settings import MAX_BROADCAST_PLACES, MIN_SLICE_ROWS
from streetpulse.spatial import nearest
from streetpulse.spatial.hotspots import stop_hotspots
from streetpulse.spatial.simplify import simplify_tracks
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.effort import measure_query
from tests.made_up import timestamp_at, make_skewed_fleet_pings, write_tables

PLANE = DEFAULT_GRID.plane


def to_lat_lng(x, y) -> tuple:
    """Convert offsets in metres east (x) and north (y) of the city centre to (lat, lng)."""
    return PLANE.lat + y / PLANE.metres_per_lat, PLANE.lng + x / PLANE.metres_per_lng


def project_to_plane(lat, lng) -> np.ndarray:
    return np.array(
        [
            (lng - PLANE.lng) * PLANE.metres_per_lng,
            (lat - PLANE.lat) * PLANE.metres_per_lat,
        ]
    )


@pytest.mark.parametrize("limit", [10_000, 25], ids=["broadcast", "tiles"])
def test_nearest_place_matches_brute_force_worldwide(
    spark, configure, monkeypatch, limit
):
    configure(MAX_BROADCAST_PLACES, limit)
    monkeypatch.setattr(nearest, "_POINTS_PER_GROUP", 100)
    rng = np.random.default_rng(8)

    def sample_coordinates(count: int) -> tuple[np.ndarray, np.ndarray]:
        centres = np.array([(35.7, 51.3), (35.7, 51.3), (-17.0, 180.0), (89.9, 0.0)])[
            rng.integers(0, 4, count)
        ]
        lat, lng = (
            centres
            + rng.normal(size=(count, 2)) * 10 ** rng.uniform(-5.5, 1, (count, 1))
        ).T
        return np.clip(lat, -90, 90), (lng + 180) % 360 - 180

    ids, (place_lat, place_lng), (lat, lng) = (
        rng.permutation(333),
        sample_coordinates(333),
        sample_coordinates(600),
    )
    places = spark.createDataFrame(
        pa.table({"place_id": ids, "lat": place_lat, "lng": place_lng})
    )
    points = spark.createDataFrame(
        pa.table({"ping_id": range(600), "lat": lat, "lng": lng})
    )
    expected = []
    for ping_id, distances in enumerate(
        brute.metres(lat[:, None], lng[:, None], place_lat, place_lng)
    ):
        nearest_index = np.lexsort((ids, np.floor(distances)))[0]
        expected.append((ping_id, ids[nearest_index], distances[nearest_index]))
    assert_same(nearest.find_nearest_place(points, places), expected)


def reference_dbscan(ids: list[int], lat: np.ndarray, lng: np.ndarray) -> list[tuple]:
    adjacency = brute.metres(lat[:, None], lng[:, None], lat, lng) <= 100
    neighbours = {
        stop: [other for other, is_near in zip(ids, row) if is_near]
        for stop, row in zip(ids, adjacency)
    }
    core_ids = {stop for stop in ids if len(neighbours[stop]) >= 4}
    core_labels = brute.components(
        core_ids,
        [
            (stop, other)
            for stop in core_ids
            for other in neighbours[stop]
            if other in core_ids
        ],
    )
    labels = {
        stop: min(
            (core_labels[other] for other in neighbours[stop] if other in core_ids),
            default=None,
        )
        for stop in ids
    }
    roles = {
        stop: (
            "core"
            if stop in core_ids
            else "noise" if labels[stop] is None else "border"
        )
        for stop in ids
    }
    return [(stop, roles[stop], labels[stop]) for stop in ids]


def test_hotspots_match_reference_dbscan(spark, tables):
    stops = run_sql(tracks_sql.DRIVER_STOPS, tables)
    expected = reference_dbscan(
        stops["stop_id"].to_pylist(), stops["lat"].to_numpy(), stops["lng"].to_numpy()
    )
    assert_same(tracks.stop_hotspots(spark, tables), expected)


def test_hotspots_with_gaps_just_above_and_below_distance_threshold(spark):
    rng = np.random.default_rng(9)
    lines = [
        np.column_stack([rng.uniform(0, 150, 50), np.full(50, y)])
        for y in (0, 99.9, 200.1)
    ]
    x, y = np.concatenate(
        [*lines, np.zeros((60, 2)), rng.uniform(300, 1800, (260, 2))]
    ).T
    ids, (lat, lng) = rng.permutation(len(x)).tolist(), to_lat_lng(x, y)
    stops = spark.createDataFrame(pa.table({"stop_id": ids, "lat": lat, "lng": lng}))
    expected = reference_dbscan(ids, lat, lng)
    assert expected[0][2] == expected[50][2] != expected[100][2]
    assert_same(stop_hotspots(stops), expected)


def test_refining_dense_clusters_keeps_task_memory_bounded(spark):
    def measure_task_memory(stops_per_cluster: int) -> float:
        """Return the memory per task for two clusters of increasingly dense stops, just too far apart to merge."""
        x = np.tile(8 / 2 ** np.arange(stops_per_cluster), 2)
        y = np.repeat([0, 100.002], stops_per_cluster)
        ids, (lat, lng) = list(range(len(x))), to_lat_lng(x, y)
        stops = spark.createDataFrame(
            pa.table({"stop_id": ids, "lat": lat, "lng": lng})
        )
        get_hotspots = functools.cache(lambda: stop_hotspots(stops))
        metrics = measure_query(spark, get_hotspots)
        expected = reference_dbscan(ids, lat, lng)
        assert expected[0][2] != expected[-1][2]
        assert_same(get_hotspots(), expected)
        return metrics.memory_per_task

    assert measure_task_memory(14) < 1.25 * measure_task_memory(4)


def fewest_pings(track: list) -> int:
    """Return the ping count of the optimal simplification by checking every pair of segment endpoints."""
    time = np.array(
        [(ping.event_time - track[0].event_time).total_seconds() for ping in track]
    )
    points = np.array(
        [complex(*project_to_plane(ping.lat, ping.lng)) for ping in track]
    )
    min_counts = np.arange(1, len(track) + 1)
    for end in range(1, len(track)):
        fraction = (time[:end] - time[:end, None]) / (time[end] - time[:end, None])
        error = np.abs(
            points[:end, None]
            + (points[end] - points[:end, None]) * fraction
            - points[:end]
        )
        min_counts[end] = 1 + min_counts[:end][np.triu(error).max(axis=1) <= 25].min()
    return min_counts[-1]


def assert_within_tolerance(track: list, retained: set) -> None:
    assert {track[0], track[-1]} <= retained
    time, lat, lng = np.array(
        [(ping.event_time.timestamp(), ping.lat, ping.lng) for ping in track]
    ).T
    is_retained = [ping in retained for ping in track]
    interpolated = (
        np.interp(time, time[is_retained], values[is_retained]) for values in (lat, lng)
    )
    assert brute.metres(lat, lng, *interpolated).max() <= 25.001


@pytest.mark.parametrize("slice_rows", [MIN_SLICE_ROWS.default, 100])
def test_simplified_tracks_are_within_tolerance_and_near_optimal(
    spark, configure, tables, slice_rows
):
    configure(MIN_SLICE_ROWS, slice_rows)
    sql = f"""SELECT ping_id, driver_id, event_time, lat, lng
        FROM pings JOIN ({tracks_sql.PING_VERDICTS}) USING (ping_id)
        WHERE verdict = 'kept' ORDER BY driver_id, event_time"""
    cleaned = collect_records(run_sql(sql, tables))
    simplified = collect_records(tracks.simplify_tracks(spark, tables))
    all_tracks = [[cleaned[0]]]
    for prev_ping, ping in pairwise(cleaned):
        if (
            prev_ping.driver_id != ping.driver_id
            or (ping.event_time - prev_ping.event_time).total_seconds() > 60
        ):
            all_tracks.append([])
        all_tracks[-1].append(ping)
    retained = set(simplified)
    assert len(retained & set(cleaned)) == len(simplified)
    for track in all_tracks:
        assert_within_tolerance(track, retained)
    assert len(simplified) <= 1.02 * sum(map(fewest_pings, all_tracks))


@pytest.mark.parametrize("batch_rows", [10_000, 10])
def test_stationary_track_simplifies_to_its_endpoints(
    spark, configure, tmp_path, slicing, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    pings = [
        (n, "parked", *to_lat_lng(0, n % 7), timestamp_at(5 * n), timestamp_at(5 * n))
        for n in reversed(range(500))
    ]
    pings_df = inputs.pings(spark, write_tables(tmp_path, pings=pings))
    assert sorted(
        row.ping_id
        for row in collect_records(
            simplify_tracks(pings_df, max_stretch_pings=batch_rows)
        )
    ) == [0, 499]


def test_simplification_of_noisy_stationary_tracks_is_near_optimal(spark, tmp_path):
    noise = np.random.default_rng(11).normal(0, 7, (8 * 200, 2))
    pings = [
        (
            n,
            f"{n // 200}",
            *to_lat_lng(*point),
            timestamp_at(5 * n),
            timestamp_at(5 * n),
        )
        for n, point in enumerate(noise)
    ]
    pings_df = inputs.pings(spark, write_tables(tmp_path, pings=pings))
    simplified = simplify_tracks(pings_df)
    all_pings = sorted(collect_records(pings_df.select(simplified.columns)))
    retained = set(collect_records(simplified))
    for track in batched(all_pings, 200):
        assert_within_tolerance(track, retained)
        assert len(retained.intersection(track)) <= fewest_pings(track) + 1


def test_oversized_track_is_split_where_movement_starts(spark, tmp_path):
    pings = [
        (
            n,
            "car",
            *to_lat_lng(30 * max(0, n - 300), 0),
            timestamp_at(5 * n),
            timestamp_at(5 * n),
        )
        for n in range(400)
    ]
    pings_df = inputs.pings(spark, write_tables(tmp_path, pings=pings))
    assert sorted(
        row.ping_id
        for row in collect_records(simplify_tracks(pings_df, max_stretch_pings=150))
    ) == [0, 300, 399]


def test_simplification_with_hot_key_uses_at_most_two_full_shuffles(
    spark, configure, tmp_path
):
    configure(MIN_SLICE_ROWS, 400)
    pings = make_skewed_fleet_pings()
    data_dir = write_tables(tmp_path, pings=pings)
    assert inputs.tracks(spark, data_dir).timeline.is_cut
    assert measure_query(
        spark, lambda: tracks.simplify_tracks(spark, data_dir)
    ).shuffled_rows < 3 * len(pings)


def test_long_trip_is_exploded_across_multiple_tasks(spark):
    origins = explode_trip_origins(
        spark.range(5000).selectExpr("1 AS trip_id", "int(id) AS cell", "id AS time")
    )
    rows_per_task = Counter(
        collect_records(origins.selectExpr("spark_partition_id() AS task"))
    )
    assert rows_per_task.total() == 5000
    assert max(rows_per_task.values()) < 1500


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_similar_trips_meet_jaccard_threshold_with_high_recall(
    spark, request, source, slicing
):
    data_dir = request.getfixturevalue(source)
    sql = f"""SELECT trip_id, seconds, cells FROM ({tracks_sql.DRIVER_TRIPS}) JOIN (
        SELECT first(ping_id ORDER BY event_time, ping_id) AS trip_id, list_distinct(list(cell)) AS cells
        FROM ({tracks_sql.TRIP_PINGS}) GROUP BY driver_id, run) USING (trip_id) WHERE len(cells) >= 10"""
    trips = collect_records(run_sql(sql, data_dir))
    expected_matches = defaultdict(set)
    for a, b in combinations(trips, 2):
        similarity = len({*a.cells} & {*b.cells}) / len({*a.cells, *b.cells})
        if similarity >= 0.7:
            expected_matches[a.trip_id].add((b.trip_id, similarity, b.seconds))
            expected_matches[b.trip_id].add((a.trip_id, similarity, a.seconds))
    actual = collect_records(tracks.similar_trips(spark, data_dir))
    assert sorted(row.trip_id for row in actual) == sorted(
        trip.trip_id for trip in trips
    )
    matched = [row for row in actual if row[1:] != (None, None, None)]
    assert len(matched) >= 0.95 * len(expected_matches) > 0
    assert all(row[1:] in expected_matches[row.trip_id] for row in matched)


def simulate_pings(
    routes: dict[str, list[tuple]], noise_std: float = 3.0
) -> list[tuple]:
    """Generate a noisy ping every five seconds for each driver following their waypoints at 10 m/s."""
    rng, pings = random.Random(10), []
    for driver_id, waypoints in routes.items():
        x, y = np.array(waypoints).T
        cumulative_distances = np.concatenate(
            [[0], np.cumsum(np.hypot(np.diff(x), np.diff(y)))]
        )
        for distance in np.arange(rng.uniform(0, 50), cumulative_distances[-1], 50):
            point = to_lat_lng(
                *(
                    np.interp(distance, cumulative_distances, axis)
                    + rng.gauss(0, noise_std)
                    for axis in (x, y)
                )
            )
            pings.append(
                (
                    len(pings),
                    driver_id,
                    *point,
                    timestamp_at(distance / 10),
                    timestamp_at(distance / 10),
                )
            )
    return pings


def collect_paths(matched_steps: list) -> dict[int, list]:
    paths = defaultdict(list)
    for step in sorted(matched_steps):
        paths[step.trip_id].append(step)
    return paths


def are_adjacent(a, b) -> bool:
    return (
        max(abs(a.cell // 100 - b.cell // 100), abs(a.cell % 100 - b.cell % 100)) == 1
    )


def test_map_matching_fills_gaps_from_other_drivers_routes(spark, tmp_path):
    waypoints = [(105, 40), (105, 850), (1160, 850), (1160, 40)]
    pings = simulate_pings(dict.fromkeys(["patchy", *"abcdefgh"], waypoints))
    pings = [
        row
        for row in pings
        if row[1] != "patchy" or not timestamp_at(40) < row[4] < timestamp_at(220)
    ]
    paths = collect_paths(
        collect_records(
            tracks.match_tracks_to_graph(spark, write_tables(tmp_path, pings=pings))
        )
    ).values()
    street_cells = [
        *range(5050, 6050, 100),
        *range(6050, 6055),
        *range(6055, 5054, -100),
    ]
    filled_path = next(path for path in paths if path[0].driver_id == "patchy")
    assert [
        step.cell for step in filled_path if step.cell not in (5050, 5055)
    ] == street_cells[1:-1]
    assert sum(not step.observed for step in filled_path) >= 12


def test_map_matching_ignores_jitter_across_cell_boundary(spark, tmp_path):
    pings = [
        (
            n,
            "waiting",
            *to_lat_lng(105, 3 * (-1) ** n),
            timestamp_at(5 * n),
            timestamp_at(5 * n),
        )
        for n in range(41)
    ]
    matched = tracks.match_tracks_to_graph(spark, write_tables(tmp_path, pings=pings))
    assert_same(matched, [(0, "waiting", 1, 5050, True, timestamp_at(0), 1)])


def test_outliers_and_off_grid_pings_do_not_split_matched_path(spark, tmp_path):
    waypoints = [(105, -3000), (105, -4300), (740, -4300), (740, -3000)]
    pings = simulate_pings({"car": waypoints})
    for i in (5, 6):
        pings[i] = (*pings[i][:2], *to_lat_lng(2500, i), *pings[i][4:])
    (path,) = collect_paths(
        collect_records(
            tracks.match_tracks_to_graph(spark, write_tables(tmp_path, pings=pings))
        )
    ).values()
    assert {(step.trip_id, step.part_no) for step in path} == {(0, 1)}
    assert {step.cell % 100 for step in path} == {50, 51, 52, 53}
    assert all(are_adjacent(a, b) for a, b in pairwise(path))


def test_each_trip_has_one_contiguous_path_regardless_of_slicing(
    spark, configure, tables
):
    matched = tracks.match_tracks_to_graph(spark, tables).toArrow()
    trips = collect_records(run_sql(tracks_sql.DRIVER_TRIPS, tables))
    assert collect_paths(collect_records(matched)).keys() == {
        trip.trip_id for trip in trips if trip.origin_cell is not None
    }
    assert len(
        {step.trip_id for step in collect_records(matched) if step.part_no > 1}
    ) < 0.03 * len(trips)
    for path in collect_paths(collect_records(matched)).values():
        assert [step.step_no for step in path] == list(range(1, len(path) + 1))
        assert path[0].observed and path[-1].observed
        for a, b in pairwise(path):
            assert (
                are_adjacent(a, b)
                if a.part_no == b.part_no
                else b.part_no == a.part_no + 1
            )
            assert a.passed_at <= b.passed_at
    configure(MIN_SLICE_ROWS, 4)
    assert_same(tracks.match_tracks_to_graph(spark, tables), matched)


def test_street_map_infers_junction_of_two_way_and_one_way_streets(spark, tmp_path):
    two_way_street = [(-1000, 0), (1000, 0)]
    one_way_street = [(220, -800), (220, 800)]
    routes = {
        f"{i}": [two_way_street, two_way_street[::-1], one_way_street][i % 3]
        for i in range(90)
    }
    segments = collect_records(
        tracks.infer_street_map(
            spark, write_tables(tmp_path, pings=simulate_pings(routes))
        )
    )
    total_length = 0
    for segment in segments:
        (x, y), (to_x, to_y) = project_to_plane(
            segment.from_lat, segment.from_lng
        ), project_to_plane(segment.to_lat, segment.to_lng)
        total_length += np.hypot(to_x - x, to_y - y)
        if np.hypot(x - 220, y) > 100:
            on_one_way_street = abs(x - 220) < 5
            assert on_one_way_street or abs(y) < 5
            assert segment.one_way == on_one_way_street == (to_y - y > 25)
            assert not segment.from_junction
    assert any(segment.from_junction for segment in segments)
    assert total_length == pytest.approx(3600, rel=0.06)
    edges = [(segment.from_node, segment.to_node) for segment in segments]
    assert (
        len(
            set(
                brute.components(
                    [node for edge in edges for node in edge], edges
                ).values()
            )
        )
        == 1
    )


def test_street_map_ignores_outlier_tracks_near_heavy_traffic(spark, tmp_path):
    routes = dict.fromkeys(map(str, range(400)), [(-1000, 20), (1000, 20)])
    routes |= dict.fromkeys(["stray", "lost", "astray"], [(220, 20), (220, 500)])
    segments = collect_records(
        tracks.infer_street_map(
            spark, write_tables(tmp_path, pings=simulate_pings(routes))
        )
    )
    assert len(segments) >= 35
    assert all(
        abs(project_to_plane(segment.to_lat, segment.to_lng)[1] - 20) < 5
        and not segment.to_junction
        for segment in segments
    )


def test_street_map_keeps_low_traffic_streets_near_busy_street_even_at_low_sampling_rate(
    spark, tmp_path
):
    routes = {f"busy {i}": [(-500, 20), (500, 20)] for i in range(2000)}
    routes |= {f"quiet {i}": [(-500, 320), (500, 320)] for i in range(20)}
    routes |= {f"slow {i}": [(-500, 2020), (500, 2020)] for i in range(20)}
    pings = [
        row
        for row in simulate_pings(routes)
        if row[0] % 2 or not row[1].startswith("slow")
    ]
    segments = collect_records(
        tracks.infer_street_map(spark, write_tables(tmp_path, pings=pings))
    )
    segments_per_street = Counter(
        round(project_to_plane(segment.to_lat, segment.to_lng)[1], -2)
        for segment in segments
    )
    assert segments_per_street.keys() == {0, 300, 2000}
    assert min(segments_per_street.values()) >= 17


def test_street_map_of_sample_data_is_connected_and_covers_traffic(spark, large_tables):
    segments = collect_records(tracks.infer_street_map(spark, large_tables))
    edges = [(segment.from_node, segment.to_node) for segment in segments]
    component_sizes = Counter(
        brute.components([node for edge in edges for node in edge], edges).values()
    )
    assert max(component_sizes.values()) >= 0.98 * component_sizes.total()

    moving_pings = inputs.tracks(spark, large_tables).pings.filter(
        "linked AND metres > 15 AND ping_id % 200 = 0"
    )
    points = np.array(
        [
            complex(*project_to_plane(*row))
            for row in collect_records(moving_pings.select("lat", "lng"))
        ]
    )[:, None]
    starts = np.array(
        [
            complex(*project_to_plane(segment.from_lat, segment.from_lng))
            for segment in segments
        ]
    )
    vectors = (
        np.array(
            [
                complex(*project_to_plane(segment.to_lat, segment.to_lng))
                for segment in segments
            ]
        )
        - starts
    )
    distances = np.abs(
        starts + vectors * ((points - starts) / vectors).real.clip(0, 1) - points
    ).min(axis=1)
    assert np.mean(distances <= 20) >= 0.97
