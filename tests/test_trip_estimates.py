"""Test that streaming trip estimates match shortest paths on a graph rebuilt from all pings received by `as_of`."""

from collections import defaultdict

import pytest

from streetpulse.queries import streams, streams_sql
from streetpulse.streaming.trip_estimates import (
    TripEstimatesJob,
    merge_trip_requests_and_pings,
)
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.made_up import timestamp_at, centre, make_ping
from tests.test_jobs import run
from tests.test_streaming import FileSource, arrivals


def expected_estimates(tables_dir: str) -> list[tuple]:
    graphs = defaultdict(lambda: defaultdict(dict))
    for link in collect_records(run_sql(streams_sql.LINKS_AS_OF, tables_dir)):
        graphs[link.as_of][link.from_cell][link.to_cell] = link.seconds
    estimates = []
    for request_id, as_of, *endpoints in collect_records(
        run_sql(streams_sql.TRIPS_AS_OF, tables_dir)
    ):
        seconds = (
            None
            if None in endpoints
            else brute.dijkstra(graphs[as_of], endpoints[0]).get(endpoints[1])
        )
        status = (
            "no_cell"
            if None in endpoints
            else "unreachable" if seconds is None else "ok"
        )
        estimates.append((request_id, as_of, status, seconds))
    return estimates


@pytest.fixture(scope="module")
def awkward_estimates(awkward_tables) -> list[tuple]:
    expected = expected_estimates(awkward_tables)
    assert {status for _, _, status, _ in expected} == {"ok", "no_cell", "unreachable"}
    return expected


def test_estimates_match_reference_on_edge_cases(
    spark, awkward_tables, awkward_estimates, slicing
):
    assert_same(streams.stream_trip_estimates(spark, awkward_tables), awkward_estimates)


def test_cli_matches_reference_on_small_tables(spark, small_tables, tmp_path):
    pings_path, requests_path = (
        f"{small_tables}/{name}.parquet" for name in ("pings", "trip_requests")
    )
    run(
        "trip-estimates",
        "--once",
        "--finish",
        f"--ping-files={pings_path}",
        requests=requests_path,
        state=tmp_path,
    )
    assert_same(
        spark.read.parquet(str(tmp_path / "answers")).drop("batch"),
        expected_estimates(small_tables),
    )


def test_late_ping_affects_only_later_estimates_even_after_finish(spark, tmp_path):
    ping_source = FileSource(spark, tmp_path, "pings")
    request_source = FileSource(spark, tmp_path, "trip_requests")

    def process_batch(new_pings: list, departures: dict[int, int]) -> TripEstimatesJob:
        ping_source.deliver(new_pings)
        request_source.deliver(
            [
                (request_id, timestamp_at(time), *centre(901), *centre(1001), None)
                for request_id, time in departures.items()
            ]
        )
        job = TripEstimatesJob(spark, tmp_path / "state")
        return job.catch_up(
            merge_trip_requests_and_pings(request_source.stream, ping_source.stream)
        ).finish()

    process_batch(
        [make_ping(1, "7", 901, 0), make_ping(2, "7", 1001, 20)], {1: 899, 2: 900}
    )
    job = process_batch(
        [make_ping(3, "7", 1001, 10, delay=890)], {2: 900, 3: 1800, 4: 0}
    )
    assert_same(
        job.result(),
        [
            (1, timestamp_at(0), "unreachable", None),
            (2, timestamp_at(900), "ok", 20.0),
            (3, timestamp_at(1800), "ok", 10.0),
        ],
    )
    assert_same(job.overtaken_requests.read().select("request_id"), [(4,)])
