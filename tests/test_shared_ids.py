"""Shared driver IDs are split into feasible, regularly sampled tracks that tolerate a missing ping. Drives are synthetic."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import pairwise

from streetpulse.queries import inputs, tracks
from streetpulse.settings import TASK_ROWS
from streetpulse.spatial.shared_ids import split_shared_ids, with_track_driver_ids
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.effort import measure_query
from tests.made_up import (
    timestamp_at,
    make_skewed_fleet_pings,
    make_ping,
    position,
    write_tables,
)

VALID_PINGS_SQL = "FROM pings WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180"

metres = cache(brute.metres)


def is_feasible_step(
    start: tuple, end: tuple, min_seconds: float, max_seconds: float
) -> bool:
    seconds = (end[0] - start[0]).total_seconds()
    return (
        min_seconds <= seconds <= max_seconds
        and metres(*start[1:], *end[1:]) <= 50 * seconds
    )


def max_regular_step_count(reports: list[tuple]) -> int:
    by_second, predecessors = defaultdict(list), {}
    for report in reports:
        by_second[report[0].replace(microsecond=0)].append(report)
    candidate_successors = {
        start: [
            end
            for offset in (4, 5, 6)
            for end in by_second[
                start[0].replace(microsecond=0) + timedelta(seconds=offset)
            ]
            if is_feasible_step(start, end, 4.9, 5.1)
        ]
        for start in reports
    }

    def augment_matching(start: tuple, visited: set) -> bool:
        for end in candidate_successors[start]:
            if end not in visited:
                visited.add(end)
                if end not in predecessors or augment_matching(
                    predecessors[end], visited
                ):
                    predecessors[end] = start
                    return True
        return False

    return sum(augment_matching(report, set()) for report in reports)


def assert_valid_tracks(spark, data_dir: str) -> None:
    pings_by_id = {
        row.ping_id: row for row in collect_records(run_sql(VALID_PINGS_SQL, data_dir))
    }
    actual = collect_records(tracks.split_shared_ids(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in pings_by_id.values()
    )
    tracks_by_driver = defaultdict(lambda: defaultdict(list))
    for row in actual:
        tracks_by_driver[row.driver_id][row.track_id].append(pings_by_id[row.ping_id])
    for pings_by_track in tracks_by_driver.values():
        assert all(
            track_id == min(rows).ping_id for track_id, rows in pings_by_track.items()
        )
        paths = [
            sorted({(row.event_time, row.lat, row.lng) for row in rows})
            for rows in pings_by_track.values()
        ]
        reports = [report for path in paths for report in path]
        steps = [step for path in paths for step in pairwise(path)]
        assert len(reports) == len(set(reports))
        assert all(is_feasible_step(*step, 4, 60) for step in steps)
        assert sum(
            is_feasible_step(*step, 4.9, 5.1) for step in steps
        ) >= 30 / 31 * max_regular_step_count(reports)
        assert not any(
            is_feasible_step(path_a[-1], path_b[0], 4, 11)
            for path_a in paths
            for path_b in paths
        )


def test_tracks_are_valid_for_sample_pings(spark, small_tables):
    assert_valid_tracks(spark, small_tables)


def test_tracks_are_valid_for_edge_case_pings(spark, awkward_tables):
    assert_valid_tracks(spark, awkward_tables)


def test_tracks_are_valid_for_dense_pings_where_nearest_neighbour_matching_fails(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(3)
    driver_times = [
        ("crowd", 5 * rng.randrange(60) + rng.randrange(-3, 4) / 20) for _ in range(900)
    ]
    driver_times += [("off the beat", rng.uniform(0, 400)) for _ in range(900)]
    # These IDs have so few reports, all at a window boundary, that the tolerance allows no missed steps.
    driver_times += [
        (f"few {n % 60}", rng.choice([120, 125]) + rng.randrange(-2, 3) / 20)
        for n in range(600)
    ]
    pings = [
        (
            ping_id,
            driver_id,
            *position(rng.uniform(10, 16), rng.uniform(10, 12)),
            timestamp_at(seconds),
            timestamp_at(seconds),
        )
        for ping_id, (driver_id, seconds) in enumerate(driver_times)
    ]
    assert_valid_tracks(spark, write_tables(tmp_path, pings=pings))


def test_splits_two_cars_with_duplicate_missing_and_outlier_pings(spark, tmp_path):
    moving_pings = [
        make_ping(10 + step, "0", 1001 + 100 * step, 110 + 5 * step)
        for step in (0, 1, 3, 4)
    ]
    parked_pings = [
        make_ping(20 + step, "0", 9000 if step == 2 else 1050, 110 + 5 * step)
        for step in range(5)
    ]
    data_dir = write_tables(
        tmp_path, pings=[*moving_pings, *parked_pings, make_ping(1, "0", 1301, 125)]
    )
    expected = {"0/1": [1, 10, 11, 13, 14], "0/20": [20, 21, 23, 24], "0/22": [22]}
    assert_same(
        with_track_driver_ids(inputs.pings(spark, data_dir)).select(
            "driver_id", "ping_id"
        ),
        [
            (driver_id, ping_id)
            for driver_id, ping_ids in expected.items()
            for ping_id in ping_ids
        ],
    )


def test_shuffles_pings_only_for_matching_and_track_id_assignment(spark, tmp_path):
    pings = make_skewed_fleet_pings()
    data_dir = write_tables(tmp_path, pings=pings)
    metrics = measure_query(spark, lambda: tracks.split_shared_ids(spark, data_dir))
    assert metrics.shuffled_rows < 2.5 * len(pings)
    assert metrics.written_rows < 1.2 * len(pings)


def test_tracks_are_unchanged_when_hot_key_is_split_across_time_spans(
    spark, tmp_path, configure
):
    rng = random.Random(5)
    times = [
        1500 + 5 * rng.randrange(120) + rng.randrange(-3, 4) / 20 for _ in range(1500)
    ]
    reports = [
        (
            "crowd",
            *position(rng.uniform(10, 16), rng.uniform(10, 12)),
            timestamp_at(time),
            timestamp_at(0),
        )
        for time in times
    ]
    pings = [
        (ping_id, *report)
        for ping_id, report in enumerate([*reports, *[reports[0]] * 500])
    ]
    pings += [
        make_ping(5000 + step, "lone", 1001, 1700 + 5 * step) for step in range(50)
    ]
    data_dir = write_tables(tmp_path, pings=pings)
    assert_valid_tracks(spark, data_dir)
    expected = split_shared_ids(inputs.pings(spark, data_dir)).toArrow()
    configure(TASK_ROWS, 100)
    assert_same(split_shared_ids(inputs.pings(spark, data_dir)), expected)
