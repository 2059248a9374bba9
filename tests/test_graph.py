"""Tests for routing and graph algorithms against reference implementations such as Dijkstra's algorithm."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.components import connected_components
from streetpulse.graph.districts import detect_traffic_districts
from streetpulse.graph.join_router import JoinRouter
from streetpulse.graph.rank import compute_cell_pagerank
from streetpulse.graph.travel import select_router
from streetpulse.plans.scratch import materialize
from streetpulse.queries import (
    edges_sql,
    inputs_sql,
    routing,
    tracks_sql,
    traffic,
    traffic_sql,
)
from streetpulse.settings import MAX_LINKS_IN_TASK
from tests import brute
from tests.compare import assert_same, collect_records, run_sql

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class ReferenceTravelGraph:
    """Reference travel graph for the pings in a directory, built from a SQL query returning hops and their durations."""

    def __init__(
        self,
        tables_dir: str,
        ping_filter: str = "true",
        moves: str = tracks_sql.SEGMENT_HOPS,
    ) -> None:
        durations_by_link = defaultdict(list)
        for hop in collect_records(
            run_sql(inputs_sql.with_ping_filter(ping_filter, moves), tables_dir)
        ):
            durations_by_link[hop.from_cell, hop.to_cell].append(
                round(hop.seconds * 1e6)
            )
        self.hops = {link: len(micros) for link, micros in durations_by_link.items()}
        self.cells = {cell for link in durations_by_link for cell in link}
        self.links = defaultdict(dict)
        for (a, b), micros in durations_by_link.items():
            self.links[a][b] = sum(micros) // len(micros)
        self.costs_from = cache(lambda cell: brute.dijkstra(self.links, cell))

    def seconds(self, start: int | None, end: int | None) -> float | None:
        return (
            self.costs_from(start)[end] / 1e6
            if start is not None and end in self.costs_from(start)
            else None
        )


def read_requests_with_cells(tables_dir: str) -> list[tuple]:
    requests = {
        request.request_id: request
        for request in brute.read(tables_dir, "trip_requests")
    }.values()
    return [
        (
            row,
            brute.cell(row.from_lat, row.from_lng),
            brute.cell(row.to_lat, row.to_lng),
        )
        for row in requests
    ]


@pytest.fixture(params=["searches in tasks", "searches by joins"])
def folder(request, configure, tables, awkward_tables) -> str:
    """Return the standard test tables for the default router, or a small dense graph for the join-based router."""
    if request.param == "searches in tasks":
        return tables
    configure(MAX_LINKS_IN_TASK, 10)
    configure(ARROW_BATCH_ROWS, 10)
    return awkward_tables


@pytest.fixture
def network(folder) -> ReferenceTravelGraph:
    return ReferenceTravelGraph(folder)


def test_fastest_trips(spark, folder, network):
    actual = routing.fastest_trips(spark, folder).toArrow()
    expected = []
    for request, start, end in read_requests_with_cells(folder):
        seconds = network.seconds(start, end)
        status = (
            "no_cell"
            if None in (start, end)
            else "unreachable" if seconds is None else "ok"
        )
        expected.append((request.request_id, start, end, status, seconds))
    assert_same(actual.drop_columns("path"), expected)
    for trip in collect_records(actual):
        assert (trip.path is None) == (trip.seconds is None)
        if trip.path:
            path = [int(cell) for cell in trip.path.split(">")]
            assert (path[0], path[-1]) == (trip.from_cell, trip.to_cell)
            assert (
                sum(network.links[a][b] for a, b in pairwise(path)) / 1e6
                == trip.seconds
            )


def test_fastest_trips_by_hour(spark, folder):
    graphs_by_hour = defaultdict(lambda: defaultdict(dict))
    for entry in collect_records(run_sql(traffic_sql.WEEKLY_TIME_TABLE, folder)):
        graphs_by_hour[entry.day_hour][entry.from_cell][entry.to_cell] = entry.seconds
    expected = []
    for request, start, end in read_requests_with_cells(folder):
        if None not in (request.depart_at, start, end):
            hour = brute.day_hour(request.depart_at)
            expected.append(
                (
                    request.request_id,
                    hour,
                    brute.dijkstra(graphs_by_hour[hour], start).get(end),
                )
            )
    assert_same(routing.fastest_trips_by_hour(spark, folder), expected)


def expected_scores(train_graph: ReferenceTravelGraph, tables_dir: str) -> list[tuple]:
    samples_by_hour = defaultdict(list)
    for request, start, end in read_requests_with_cells(tables_dir):
        is_eligible = (
            None not in (request.depart_at, start, end)
            and 1 <= (request.actual_seconds or 0) <= 3600
        )
        if is_eligible and request.depart_at >= datetime(2024, 3, 11, tzinfo=UTC):
            samples_by_hour[request.depart_at.hour].append(
                (train_graph.seconds(start, end), request.actual_seconds)
            )
    expected = []
    for hour, samples in samples_by_hour.items():
        estimate, actual = (
            np.array([pair for pair in samples if pair[0] is not None]).reshape(-1, 2).T
        )
        scores = (
            (np.abs(estimate - actual).mean(), estimate.sum() / actual.sum())
            if actual.size
            else (None, None)
        )
        expected.append((hour, len(samples), actual.size, *scores))
    return expected


def test_backtest_uses_only_pings_before_cutoff(spark, folder):
    train_graph = ReferenceTravelGraph(folder, f"received_at < {inputs_sql.CUT_OFF}")
    assert_same(
        routing.eta_backtest(spark, folder), expected_scores(train_graph, folder)
    )


def test_backtest_with_count_based_weights(spark, folder):
    published_edges_sql = f"""
        SELECT p1[7:]::int AS from_cell, p2[7:]::int AS to_cell, 5 * edge AS seconds FROM ({edges_sql.DRIVER_EDGES})"""
    train_graph = ReferenceTravelGraph(
        folder, f"received_at < {inputs_sql.CUT_OFF}", published_edges_sql
    )
    assert_same(
        routing.edge_weight_backtest(spark, folder),
        expected_scores(train_graph, folder),
    )


def test_block_time_matrix(spark, folder, network):
    outgoing_hops = Counter()
    for (cell, _), hops in network.hops.items():
        outgoing_hops[cell] += hops
    hubs = {
        brute.block(cell): cell
        for cell in sorted(outgoing_hops, key=lambda cell: (outgoing_hops[cell], -cell))
    }
    expected = [
        (a, b, hubs[a], hubs[b], network.seconds(hubs[a], hubs[b]))
        for a, b in product(hubs, repeat=2)
    ]
    assert_same(routing.block_time_matrix(spark, folder), expected)


def test_depot_catchments(spark, folder, network):
    places = brute.read(folder, "places")
    depots = {
        place.place_id: brute.cell(place.lat, place.lng)
        for place in places
        if place.kind == "depot"
    }
    expected = []
    for cell in network.cells:
        candidates = [
            (network.seconds(start, cell), place_id)
            for place_id, start in depots.items()
        ]
        seconds, place_id = min(
            (pair for pair in candidates if pair[0] is not None), default=(None, None)
        )
        expected.append((cell, place_id, seconds))
    assert_same(routing.depot_catchments(spark, folder), expected)


def test_isochrone_reach(spark, folder, network):
    def count_reachable(cell: int, seconds: int) -> int:
        return sum(
            0 < cost <= seconds * 1e6 for cost in network.costs_from(cell).values()
        )

    expected = [
        (cell, *(count_reachable(cell, seconds) for seconds in (120, 300, 600)))
        for cell in network.cells
    ]
    assert_same(routing.isochrone_reach(spark, folder), expected)


def test_route_load(spark, folder, network):
    load = dict.fromkeys(network.hops, 0.0)
    for (start, end), request_count in Counter(
        row[1:] for row in read_requests_with_cells(folder) if None not in row
    ).items():
        paths = brute.find_shortest_paths(network.links, start, end)
        for link in (link for path in paths for link in pairwise(path)):
            load[link] += request_count / len(paths)
    assert_same(
        routing.segment_route_load(spark, folder),
        [(*link, units) for link, units in load.items()],
    )


def test_closure_detours(spark, folder, network):
    expected = []
    for (a, b), hops in network.hops.items():
        detour = brute.dijkstra(network.links, a, closed=(a, b)).get(b)
        expected.append(
            (a, b, hops, network.links[a][b] / 1e6, detour and detour / 1e6)
        )
    assert_same(routing.closure_detours(spark, folder), expected)


def test_graph_components(spark, folder, network):
    reachable = network.costs_from
    strong = {
        cell: min(other for other in reachable(cell) if cell in reachable(other))
        for cell in network.cells
    }
    weak = brute.components(network.cells, network.hops)
    strong_sizes = Counter(strong.values())
    weak_sizes = Counter(weak.values())
    expected = [
        (
            cell,
            strong[cell],
            strong_sizes[strong[cell]],
            weak[cell],
            weak_sizes[weak[cell]],
        )
        for cell in weak
    ]
    assert_same(traffic.graph_components(spark, folder), expected)


def test_cell_rank_matches_exact_pagerank(spark, folder, network):
    cells = sorted(network.cells)
    hops = np.zeros((len(cells), len(cells)))
    for link, count in network.hops.items():
        hops[tuple(np.searchsorted(cells, link))] = count
    outgoing_hops = hops.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outgoing_hops > 0, hops / np.maximum(outgoing_hops, 1), 1 / len(cells)
    )
    scores = np.linalg.solve(
        np.eye(len(cells)) - 0.85 * transition_matrix.T,
        np.full(len(cells), 0.15 / len(cells)),
    )
    assert_same(
        traffic.cell_rank(spark, folder),
        zip(cells, hops.sum(axis=0), outgoing_hops[:, 0], scores),
    )


def assert_valid_districts(
    district_by_cell: dict[int, int], hops: dict[tuple, int], get_block
) -> None:
    total = sum(hops.values())

    def compute_weight_fractions(get_group) -> tuple[Counter, Counter]:
        pair_weight, degree = Counter(), Counter()
        for link, count in hops.items():
            groups = tuple(sorted(map(get_group, link)))
            pair_weight[groups] += count / total
            for group in groups:
                degree[group] += count / total / 2
        return pair_weight, degree

    def compute_modularity(get_group) -> float:
        pair_weight, degree = compute_weight_fractions(get_group)
        return sum(
            pair_weight[group, group] - fraction**2
            for group, fraction in degree.items()
        )

    cells = {cell for link in hops for cell in link}
    assert district_by_cell == brute.components(
        cells, [(a, b) for a, b in hops if district_by_cell[a] == district_by_cell[b]]
    )
    assert compute_modularity(district_by_cell.get) >= compute_modularity(get_block)
    pair_weight, degree = compute_weight_fractions(district_by_cell.get)
    assert all(
        pair_weight[a, b] <= 2 * degree[a] * degree[b] + 1e-12
        for a, b in combinations(sorted(degree), 2)
    )


def test_districts(spark, folder, network):
    assert_valid_districts(
        dict(collect_records(traffic.traffic_districts(spark, folder))),
        network.hops,
        brute.block,
    )


def test_districts_on_larger_grid_are_independent_of_row_order(spark):
    rng = random.Random(4)
    hops = {
        (cell, cell + step): rng.randint(1, 3)
        for cell in range(90 * 120, 110 * 120)
        for step in (1, 120)
    }
    links_df = spark.createDataFrame(
        [(*link, n) for link, n in hops.items()],
        "from_cell int, to_cell int, hops long",
    )
    grid = Grid(0.0, 1.0, 0.0, 1.0, 120, 120)
    first, second = (
        dict(
            collect_records(
                detect_traffic_districts(materialize(links_df.repartition(n)), grid)
            )
        )
        for n in (1, 5)
    )
    assert first == second
    assert_valid_districts(
        first, hops, lambda cell: cell // 1200 * 12 + cell % 120 // 10
    )


def test_jam_clusters(spark, folder):
    incidents = collect_records(run_sql(traffic_sql.TRAFFIC_INCIDENTS, folder))
    adjacent_pairs = [
        (a, b)
        for a, b in combinations(incidents, 2)
        if {*a[1:3]} & {*b[1:3]}
        and abs(a.hour_start - b.hour_start) <= timedelta(hours=1)
    ]
    jams = defaultdict(list)
    for incident, first_incident in brute.components(incidents, adjacent_pairs).items():
        jams[first_incident].append(incident)
    expected = [
        (
            *first_incident[:3],
            max(jam).hour_start,
            len(jam),
            len({cell for incident in jam for cell in incident[1:3]}),
            sum(incident.hops for incident in jam),
            max(incident.slowdown for incident in jam),
        )
        for first_incident, jam in jams.items()
    ]
    assert_same(traffic.jam_clusters(spark, folder), expected)


def test_route_eta_uses_time_dependent_leg_durations(spark, folder):
    travel_times = {
        entry[:3]: entry.seconds
        for entry in collect_records(run_sql(traffic_sql.WEEKLY_TIME_TABLE, folder))
    }
    mean_seconds = statistics.mean(
        hop.seconds for hop in collect_records(run_sql(tracks_sql.SEGMENT_HOPS, folder))
    )
    point_ids = {f"POINT_{point_id}": point_id for point_id in range(10_000)}
    expected = {}
    for route_id, depart_at, labels in brute.read(folder, "planned_routes"):
        expected[route_id] = (route_id, False, None, None, None)
        if depart_at and labels and all(label in point_ids for label in labels):
            legs = [(point_ids[a], point_ids[b]) for a, b in pairwise(labels) if a != b]
            elapsed = 0.0
            for leg in legs:
                elapsed += travel_times.get(
                    (*leg, brute.day_hour(depart_at + timedelta(seconds=elapsed))),
                    mean_seconds,
                )
            expected[route_id] = (
                route_id,
                True,
                len(legs),
                sum((*leg, "1_0") not in travel_times for leg in legs),
                elapsed,
            )
    assert_same(routing.route_eta(spark, folder), expected.values())


@pytest.mark.parametrize("limit", [1000, 1])
def test_equal_cost_paths_share_load_and_one_way_links_split_components(
    spark, configure, limit
):
    configure(MAX_LINKS_IN_TASK, limit)
    lattice = [
        (100 * row + col, 100 * row + col + 1, 1)
        for row in range(4)
        for col in range(3)
    ]
    lattice += [
        (100 * row + col, 100 * row + col + 100, 1)
        for row in range(3)
        for col in range(4)
    ]
    links_df = materialize(
        spark.createDataFrame(
            [*lattice, (303, 202, 9)], "from_cell int, to_cell int, cost long"
        )
    )
    router = select_router(links_df, links_df.count(), DEFAULT_GRID)
    assert isinstance(router, JoinRouter) == (limit == 1)

    def count_paths(rows: int, cols: int) -> int:
        return math.comb(rows + cols, rows)

    demand_df = spark.createDataFrame(
        [(0, 303, 20), (303, 0, 5), (7, 8, 5)], "from_cell int, to_cell int, units long"
    )
    expected = [
        (a, b, count_paths(*divmod(a, 100)) * count_paths(*divmod(303 - b, 100)))
        for a, b, _ in lattice
    ]
    assert_same(router.loads(demand_df), expected)
    cells = [100 * row + col for row in range(4) for col in range(4)]
    assert_same(
        router.strong_components(),
        [(cell, 202 if cell in (203, 302, 303) else cell) for cell in cells],
    )


@pytest.mark.parametrize("limit", [10_000, 40, 1])
def test_connected_components_of_long_chains_and_stars(spark, configure, limit):
    configure(ARROW_BATCH_ROWS, limit)
    nodes = random.Random(5).sample(range(-(2**40), 2**40), 600)
    pairs = [
        *pairwise(nodes[:300]),
        *pairwise(sorted(nodes[300:400])),
        (nodes[400], nodes[400]),
    ]
    pairs += [(max(nodes[401:]), node) for node in nodes[401:]]
    actual_df = connected_components(spark.createDataFrame(pairs, "x long, y long"))
    assert_same(actual_df, brute.components(nodes, pairs).items())


def test_pagerank_redistributes_dangling_node_rank_uniformly(spark):
    links_df = spark.createDataFrame(
        [(1, 2, 3)], "from_cell int, to_cell int, hops long"
    )
    assert_same(
        compute_cell_pagerank(links_df), [(1, 0, 3, 1 / 2.85), (2, 3, 0, 1.85 / 2.85)]
    )
