"""Synthetic test data, including deliberately malformed lines and messages."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from streetpulse.functions.grid import DEFAULT_GRID
from streetpulse.sources.schemas import TABLES

# A Sunday evening, four hours before both the week boundary and the training cutoff.
START = datetime(2024, 3, 10, 20, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def position(row: float, col: float) -> tuple[float, float]:
    """Convert a row and column of the default grid to ``(lat, lng)``."""
    return (
        DEFAULT_GRID.south + row * DEFAULT_GRID.lat_step,
        DEFAULT_GRID.west + col * DEFAULT_GRID.lng_step,
    )


def centre(cell: int) -> tuple[float, float]:
    return position(*divmod(cell, DEFAULT_GRID.cols))


def make_ping(
    ping_id: int, driver: str, cell: int, seconds: float, delay: float = 0
) -> tuple:
    return (
        ping_id,
        driver,
        *centre(cell),
        timestamp_at(seconds),
        timestamp_at(seconds + delay),
    )


def make_skewed_fleet_pings() -> list[tuple]:
    """Generate 12,000 pings, a sixth of them from driver 0. Each car drives east and stops once for 195 seconds."""
    driver_steps = [
        (str(driver), step)
        for driver in range(101)
        for step in range(100 if driver else 2000)
    ]
    return [
        (
            ping_id,
            driver,
            *position(10, (min(step, 30) + max(step - 69, 0)) / 4),
            timestamp_at(5 * step),
            timestamp_at(5 * step),
        )
        for ping_id, (driver, step) in enumerate(driver_steps)
    ]


def make_noisy_driver_pings() -> list[tuple]:
    """Generate 3,000 pings for one driver with duplicate timestamps, GPS outlier runs and gaps of about a minute."""
    rng = random.Random(4)
    offsets = accumulate(
        rng.choices([0, 0.5, 5, 30, 60, 60.001], [2, 1, 2, 1, 6, 1], k=3000)
    )
    return [
        (
            ping_id,
            "0",
            *position(10, rng.choice([5, 5, 90]) + rng.random() / 50),
            timestamp_at(seconds),
            timestamp_at(seconds),
        )
        for ping_id, seconds in zip(rng.sample(range(3000), 3000), offsets)
    ]


def make_message(
    offset: int,
    value: bytes | None,
    key: bytes | None = None,
    topic: str = "metro-locations",
) -> tuple:
    return offset, topic, 0, key, value, timestamp_at(offset)


def ping_json(
    driver: object, lat: float, lng: float, event_time: datetime | None
) -> bytes:
    formatted_time = event_time and event_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return json.dumps(
        {"driverId": driver, "time": formatted_time, "lat": lat, "long": lng}
    ).encode()


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in TABLES[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``rows`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate small tables with ties, duplicates, nulls, skewed keys and boundary values."""
    rng = random.Random(7)
    pings = _make_edge_case_pings(rng)
    return {
        "pings": pings,
        "ping_lines": _make_edge_case_lines(rng, pings),
        "ping_messages": _make_edge_case_messages(rng, pings),
        "trip_requests": _make_edge_case_requests(rng),
        "planned_routes": _make_edge_case_routes(rng),
        "places": _make_edge_case_places(rng),
    }


def _make_edge_case_pings(rng: random.Random) -> list[tuple]:
    readings = []
    for driver in ["0"] * 5 + ["7", " 7", "", "cab", "CAB", "７"]:
        row, col, seconds = (
            rng.uniform(7, 12),
            rng.uniform(0, 3),
            rng.randrange(0, 600, 5),
        )
        for _ in range(500):
            gap = rng.choices(
                [5, 0, 20, 60, 60.000001, 300, 300.000001, 4000],
                [70, 6, 15, 3, 1, 1, 1, 1],
            )[0]
            seconds = round(seconds) + gap
            if gap or rng.random() < 0.3:
                row = min(max(row + rng.uniform(-1, 1), 7), 12)
                col = min(max(col + rng.uniform(-0.5, 0.5), -0.8), 3)
            spike = 30 * (rng.random() < 0.02)
            readings.append((driver, *position(row + spike, col), seconds))
    readings += [("parked", *position(9, 1), 60 * minute) for minute in range(400)]
    readings += [("parked", *position(10, 1), 60 * 400)]
    readings += [
        ("frozen", *position(rng.choice([8, 8, 9]), 2), 1000) for _ in range(900)
    ]
    readings += [
        ("weekly", *position(row, 1), 604800 * week + 5 * row)
        for week in (-3, -1, 0)
        for row in range(14)
    ]
    readings += [
        ("7", 0.0, 0.0, 50),
        ("7", 51.3, 35.7, 55),
        ("7", 90.0, 180.0, 65),
        (None, 35.7, 51.3, 0),
    ]
    readings += [
        ("lost", lat, 51.3, 0) for lat in (None, float("nan"), float("inf"), 90.000001)
    ]
    readings += [
        ("ancient", *position(row, 1), -1_800_000_003.5 + 7 * row) for row in range(5)
    ]
    ids = rng.sample(range(-100, 2 * len(readings)), len(readings))
    delays = rng.choices(
        [0, 1, 60, 3000, 7200, 7200.000001, -0.000001],
        [30, 50, 5, 8, 4, 1, 1],
        k=len(readings),
    )
    pings = [
        (
            ping_id,
            driver,
            lat,
            lng,
            timestamp_at(seconds),
            timestamp_at(max(seconds, -2_000_000) + delay * (driver != "parked")),
        )
        for ping_id, (driver, lat, lng, seconds), delay in zip(ids, readings, delays)
    ]
    return [*pings, (2**40, "7", 35.7, 51.3, None, timestamp_at(0))]


def _make_edge_case_lines(rng: random.Random, pings: list[tuple]) -> list[tuple]:
    lines = [
        f"{driver},{lat + 0.001 * (rng.random() < 0.1)},{lng},{event_time:%Y-%m-%d %H:%M:%S.%f}"
        for _, driver, lat, lng, event_time, _ in rng.sample(pings[:6000], 800)
    ]
    lines += [
        "",
        "  ",
        "\t",
        "driverId,lat,long,time",
        "7,35.7",
        "7,35,7,51,3,2024-03-10 20:00:00",
    ]
    lines += [
        f"{driver},35.7,51.3,2024-03-10 20:00:00"
        for driver in ("", " ", "+007", "-3", "1" * 18, "1" * 19)
    ]
    lines += [
        f"7,{lat}, 51.3 ,2024-03-10 20:00:01"
        for lat in ("", "NaN", "1e1", "35.", ".5", "+35.7", "35.7d", "91")
    ]
    lines += [
        f"7,35.7,51.3,{time}"
        for time in (
            "2023-02-29 08:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10T20:00:00",
        )
    ]
    rng.shuffle(lines)
    lines_by_file = {1: lines[:700], 2: [], 5: lines[700:]}
    return [
        (file_id, line_no, line)
        for file_id, file_lines in lines_by_file.items()
        for line_no, line in enumerate(["driverId,lat,long,time", *file_lines], 1)
    ]


def _make_edge_case_messages(rng: random.Random, pings: list[tuple]) -> list[tuple]:
    offsets = sorted(rng.sample(range(2**33, 2**33 + 1100), 1000))
    return [
        (
            offset,
            "metro-locations",
            rng.choice([0] * 9 + [1]),
            None,
            ping_json(*reading),
            received_at,
        )
        for offset, (_, *reading, received_at) in zip(offsets, rng.sample(pings, 1000))
    ]


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    def sample_position() -> tuple[float, float]:
        return position(rng.uniform(6, 13), rng.uniform(-0.8, 3.6))

    requests = [
        (
            request_id,
            timestamp_at(rng.randrange(0, 40_000, 5)),
            *sample_position(),
            *sample_position(),
            rng.choice([None, 0, 40, 90, 3601]),
        )
        for request_id in range(300)
    ]
    invalid = [
        (300, None, *centre(901), *centre(1001), 30),
        (301, timestamp_at(0), None, 51.3, float("nan"), 0.0, 30),
    ]
    return requests + requests[:30] + invalid


def _make_edge_case_routes(rng: random.Random) -> list[tuple]:
    def sample_labels(count: int) -> list[str]:
        return [
            f"POINT_{rng.choice([801, 901, 902, 1001, 1002])}" for _ in range(count)
        ]

    paths = [sample_labels(rng.randrange(2, 60)) for _ in range(40)] + [
        sample_labels(3000),
        None,
        [],
        sample_labels(1),
    ]
    paths += [
        ["POINT_1", label]
        for label in (
            None,
            "",
            "point_2",
            "POINT_02",
            "POINT_10000",
            "POINT_2\n",
            "POINT_0",
        )
    ]
    routes = [
        (route_id, timestamp_at(rng.randrange(0, 40_000, 5)), points)
        for route_id, points in enumerate(paths)
    ]
    return [*routes, *routes[:5], (99, None, sample_labels(3))]


def _make_edge_case_places(rng: random.Random) -> list[tuple]:
    locations = [position(rng.uniform(5, 14), rng.uniform(-1, 5)) for _ in range(60)]
    locations += locations[:10] + [(None, 51.3), (float("nan"), 51.3), (135.7, 51.3)]
    ids = rng.sample(range(1000), len(locations))
    kinds = ["depot", "Depot", None, "stand"]
    return [
        (place_id, None, rng.choice(kinds), *location)
        for place_id, location in zip(ids, locations)
    ]
