"""Brute-force reference implementations that do not use Spark."""

import hashlib
import heapq
import json
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from tests.compare import collect_records

_QUADRATURE = np.polynomial.legendre.leggauss(10)


def read(folder: str, name: str) -> list:
    return collect_records(pq.read_table(f"{folder}/{name}.parquet"))


def metres(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Compute geodesic distance by evaluating Bessel's two integrals numerically. Not for nearly antipodal points."""
    flattening = 1 / 298.257223563
    eccentricity2 = flattening * (2 - flattening)
    lat1, lng1, lat2, lng2 = np.radians(np.broadcast_arrays(lat1, lng1, lat2, lng2))
    u1, u2 = (np.arctan((1 - flattening) * np.tan(lat)) for lat in (lat1, lat2))
    nodes, weights = _QUADRATURE
    omega = lng2 - lng1
    for _ in range(7):
        east = np.cos(u2) * np.sin(omega)
        north = np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(omega)
        arc = np.arctan2(
            np.hypot(east, north),
            np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(omega),
        )
        azimuth = np.arctan2(east, north)
        sigma = arc[..., None] * (nodes + 1) / 2
        sin_u = np.sin(u1)[..., None] * np.cos(sigma) + (np.cos(u1) * np.cos(azimuth))[
            ..., None
        ] * np.sin(sigma)
        scale = np.sqrt(1 - eccentricity2 * (1 - sin_u**2))
        omega = (
            lng2
            - lng1
            + eccentricity2
            * np.cos(u1)
            * np.sin(azimuth)
            * arc
            / 2
            * (1 / (1 + scale) @ weights)
        )
    return 6378137 * arc / 2 * (scale @ weights)


def find_nearest_point(lat: float, lng: float, grid: Grid = DEFAULT_GRID) -> int:
    """Return the nearest grid point by geodesic distance, prefiltering candidates by haversine distance."""
    lats = np.linspace(grid.south, grid.north, grid.rows)[:, None]
    lngs = np.linspace(grid.west, grid.east, grid.cols)
    lng_term = (
        np.cos(np.radians(lat))
        * np.cos(np.radians(lats))
        * np.sin(np.radians(lngs - lng) / 2) ** 2
    )
    haversine = 12_742_000 * np.arcsin(
        np.sqrt(np.minimum(np.sin(np.radians(lats - lat) / 2) ** 2 + lng_term, 1))
    )
    nearby = np.flatnonzero(haversine <= 1.02 * haversine.min() + 2)
    return int(
        nearby[
            np.floor(
                metres(lat, lng, lats[nearby // grid.cols, 0], lngs[nearby % grid.cols])
            ).argmin()
        ]
    )


def cell(lat: float | None, lng: float | None) -> int | None:
    if lat is None or lng is None:
        return None
    row = (lat - DEFAULT_GRID.south) / DEFAULT_GRID.lat_step
    col = (lng - DEFAULT_GRID.west) / DEFAULT_GRID.lng_step
    return (
        int(row + 0.5) * 100 + int(col + 0.5)
        if -0.5 <= row < 99.5 and -0.5 <= col < 99.5
        else None
    )


def block(cell: int) -> int:
    return cell // 1000 * 10 + cell % 100 // 10


def day_hour(time: datetime) -> str:
    return f"{time.isoweekday() % 7 + 1}_{time.hour}"


def path_edges(path: Sequence[str]) -> list[tuple[int, str, str, int]]:
    point_counts = Counter(path)
    edges = [(a, b) for a, b in pairwise(path) if a != b]
    return [
        (position, a, b, point_counts[a]) for position, (a, b) in enumerate(edges, 1)
    ]


def edge_key(*parts: str) -> str:
    return hashlib.md5("".join(parts).encode()).hexdigest()


def parse_json_object(payload: bytes) -> dict | None:
    try:
        value = json.loads(payload.decode(), strict=False)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_ping(payload: bytes | None) -> tuple | str:
    """Return (driver, latitude, longitude, time), or the rejection reason if the payload is invalid."""
    if payload is None:
        return "no_value"
    fields = parse_json_object(payload)
    if fields is None:
        return "not_object"
    driver, lat, lng, time = map(fields.get, ("driverId", "lat", "long", "time"))
    if type(driver) not in (str, int):
        return "bad_driver"
    if not (
        {type(lat), type(lng)} <= {int, float} and abs(lat) <= 90 and abs(lng) <= 180
    ):
        return "bad_position"
    if not (
        isinstance(time, str)
        and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", time, re.ASCII)
    ):
        return "bad_time"
    try:
        parsed = datetime.strptime(
            time, "%Y-%m-%d %H:%M:%S.%f" if "." in time else "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return "bad_time"
    return str(driver), float(lat), float(lng), parsed.replace(tzinfo=UTC)


def decode_pings(messages: Iterable) -> list[tuple]:
    """Return each valid message together with its decoded ping fields."""
    pairs = ((message, decode_ping(message.msg_value)) for message in messages)
    return [(message, *ping) for message, ping in pairs if isinstance(ping, tuple)]


def message_edges(
    messages: Iterable, topic: str, grid: Grid = DEFAULT_GRID
) -> list[tuple]:
    groups = defaultdict(list)
    for message, driver, lat, lng, time in decode_pings(
        msg for msg in messages if msg.topic == topic
    ):
        label = f"POINT_{find_nearest_point(lat, lng, grid)}"
        groups[driver, day_hour(time)].append(
            (time, message.msg_partition, message.msg_offset, label)
        )
    return [
        (*key, *edge)
        for key, rows in groups.items()
        for edge in path_edges([row[-1] for row in sorted(rows)])
    ]


def audit_edge(key: bytes | None, payload: bytes | None) -> tuple:
    """Validate an edge message and return its status, followed by its five fields."""
    if payload is None:
        return "delete", *[None] * 5
    *fields, weight = map(
        (parse_json_object(payload) or {}).get,
        ("driverId", "dayOfWeek_Hour", "p1", "p2", "edge"),
    )
    if not (
        all(isinstance(field, str) for field in fields)
        and type(weight) is int
        and 1 <= weight < 2**31
    ):
        return "damaged", *[None] * 5
    status = (
        "no_key"
        if key is None
        else "ok" if key == edge_key(*fields[1:]).encode() else "wrong_key"
    )
    return status, *fields, weight


def dijkstra(
    graph: dict[int, dict[int, float]], source: int, closed: tuple | None = None
) -> dict[int, float]:
    distances, queue = {}, [(0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for neighbour, weight in graph.get(node, {}).items():
                if (node, neighbour) != closed:
                    heapq.heappush(queue, (cost + weight, neighbour))
    return distances


def find_shortest_paths(
    graph: dict[int, dict[int, float]], source: int, target: int
) -> list[list[int]]:
    distances = dijkstra(graph, source)
    predecessors = defaultdict(list)
    for node in distances:
        for neighbour, weight in graph.get(node, {}).items():
            if distances[node] + weight == distances[neighbour]:
                predecessors[neighbour].append(node)

    def build_paths_to(node: int) -> list[list[int]]:
        return [
            [*path, node]
            for prev in predecessors[node]
            for path in build_paths_to(prev)
        ] or [[source]]

    return build_paths_to(target) if target in distances else []


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(dict)
    for a, b in edges:
        adjacency[a][b] = adjacency[b][a] = 0
    component_ids = {}
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(dijkstra(adjacency, node), node)
    return component_ids
