"""Tests for message decoding and encoding. All payloads are synthetic, and many are intentionally malformed."""

import json
import random
import re
import statistics
from collections import defaultdict

import pytest

from streetpulse.queries import edges, edges_sql, tracks
from tests import brute
from tests.compare import assert_same, collect_records, run_sql
from tests.made_up import timestamp_at, make_message, ping_json, write_tables

PING = (
    b'{"driverId": 7, "time": "2024-03-05 08:01:02.345678", "lat": 35.7, "long": 51.3}'
)
COMPLEX_PING = b'{"x":[1,{"lat":"\\""}],"driverId":"a\\u00e9\\\\","lat":-0.5e1,"long":0,"time":"2024-03-05 08:01:02"}'
EDGE = b'{"driverId":"7","dayOfWeek_Hour":"3_8","p1":"POINT_5","p2":"POINT_6","edge":2}'
EDGE_KEY = brute.edge_key("3_8", "POINT_5", "POINT_6").encode()

EDGE_CASE_VALUES = [
    *(
        b"null",
        b"true",
        b"7.0",
        b"7e0",
        b"-0",
        b"007",
        b"+7",
        b"90",
        b"-90.0000001",
        b"2147483647",
        b"2147483648",
    ),
    *(
        b"NaN",
        b"Infinity",
        b"-Infinity",
        b"1e999",
        b"9" * 40,
        b"[7]",
        b'{"driverId": 7}',
        b"[1,,2]",
        b'{"a" 1}',
    ),
    *(
        b'""',
        b'"7"',
        b'"NaN"',
        b'"s"',
        b'"a\tb"',
        b'"\\x"',
        b'"\\u12"',
        b'"\xff"',
        b"'7'",
        '"７😀"'.encode(),
    ),
]


def fuzz_payload(payload: bytes, fields: list[bytes]) -> list[bytes | None]:
    """Return payload variants with edge-case field values, extra prefixes or suffixes, truncation and random corruption."""
    variants = [
        None,
        b"",
        b" ",
        b"null",
        b"{}",
        b"[]",
        b"[%s]" % payload,
        b"\xef\xbb\xbf" + payload,
        payload.lower(),
    ]
    variants += [
        payload + suffix
        for suffix in (
            b" \n",
            b"x",
            b",",
            b"]}",
            b"\0",
            payload,
            b',{"complete":true}]}',
        )
    ]
    for field in fields:
        variants += [
            b'%s, "%s": %s}' % (payload[:-1], field, value)
            for value in EDGE_CASE_VALUES
        ]
        variants += [
            b'{"%s": %s, %s' % (field, value, payload[1:]) for value in EDGE_CASE_VALUES
        ]
    variants += [payload[:end] for end in range(len(payload) + 1)]
    variants.append(b'{"junk": "%s", %s' % (b'\\"x' * 50_000, payload[1:]))
    rng = random.Random(3)
    for _ in range(4000):
        corrupted = bytearray(payload)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(corrupted))
            corrupted[index : index + rng.randint(0, 1)] = rng.choices(
                b'"\\{}[],: .-e01\t', k=rng.randint(0, 2)
            )
        variants.append(bytes(corrupted))
    return variants


@pytest.fixture(params=["test tables", "damaged payloads"])
def folder(request, tables, tmp_path) -> str:
    if request.param == "test tables":
        return tables
    pings = fuzz_payload(PING, [b"driverId", b"lat", b"time", b"other"]) + fuzz_payload(
        COMPLEX_PING, [b"long"]
    )
    feed = [
        (EDGE_KEY, value) for value in fuzz_payload(EDGE, [b"driverId", b"p2", b"edge"])
    ]
    feed += [(key, EDGE) for key in (None, b"", EDGE_KEY.upper(), b"\xff")] + [
        (None, None)
    ]
    return write_tables(
        tmp_path,
        ping_messages=[
            make_message(offset, value) for offset, value in enumerate(pings)
        ],
        edge_feed=[
            make_message(offset, value, key) for offset, (key, value) in enumerate(feed)
        ],
    )


def message_identity(row) -> tuple:
    return row.topic, row.msg_partition, row.msg_offset


def test_weight_drift(spark, tables):
    published = {}
    for row in sorted(
        brute.read(tables, "edge_feed"),
        key=lambda row: (row.received_at, *message_identity(row)),
    ):
        _, *edge, weight = brute.audit_edge(row.msg_key, row.msg_value)
        if weight:
            published[tuple(edge)] = weight
    recomputed = {
        (*row[:2], row.p1, row.p2): row.edge
        for row in collect_records(run_sql(edges_sql.DRIVER_EDGES, tables))
    }
    weights_by_segment = defaultdict(lambda: ([], []))
    for source_index, weights in enumerate((published, recomputed)):
        for edge, weight in weights.items():
            weights_by_segment[edge[2:]][source_index].append(weight)
    expected = []
    for segment, (old, new) in weights_by_segment.items():
        old_avg, new_avg = (
            statistics.mean(values) if values else None for values in (old, new)
        )
        status = "both" if old and new else "gone" if old else "new"
        ratio = new_avg / old_avg if status == "both" else None
        expected.append((*segment, status, len(old), len(new), old_avg, new_avg, ratio))
    assert_same(edges.edge_weight_drift(spark, tables), expected)


def test_city_coverage_includes_boundary_points(spark, tmp_path):
    outline = (0.0, 0.0, -2.0, 4.0, 2.0, 3.0, 4.0, 1.0)
    self_intersecting = (0.0, 0.0, 4.0, 4.0, 0.0, 4.0, 4.0, 0.0)
    in_both = [(0, 0), (1, 2), (3, 2)]
    in_neither = [(-2, 5), (5, 1)]
    only_outline = [(-1, 2), (-1, 3)]
    only_grid = [(4, 4)]
    locations = in_both + only_outline + only_grid + in_neither
    tables_dir = write_tables(
        tmp_path,
        ping_messages=[
            make_message(offset, ping_json(7, *location, timestamp_at(0)), topic="t")
            for offset, location in enumerate(locations)
        ],
        city_grids=[
            ("plain", "t", 5, 5, *outline),
            ("bow tie", "t", 0, 0, *self_intersecting),
            ("silent", "T", 5, 5, *outline),
        ],
    )
    expected = [
        ("plain", 8, 4, 5, 2, 2),
        ("bow tie", 8, 4, 2, 0, 4),
        ("silent", 0, 0, 0, 0, 0),
    ]
    assert_same(tracks.city_coverage(spark, tables_dir), expected)
