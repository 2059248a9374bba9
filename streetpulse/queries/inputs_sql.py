"""Shared SQL fragments for the DuckDB reference queries."""

SOUTH = "35.68602496156509::double"
NORTH = "35.75822235875991::double"
WEST = "51.24860651228167::double"
EAST = "51.479952120431854::double"

CUT_OFF = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"

IS_VALID = """coalesce(
    driver_id IS NOT NULL AND event_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false)"""

IS_TIMELY = f"{IS_VALID} AND epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 7200000000"

VALID_PINGS = f"SELECT * FROM pings WHERE {IS_VALID}"


def with_ping_filter(condition: str, query: str) -> str:
    """Wrap ``query`` so that it reads only the rows of ``pings`` that match ``condition``."""
    return f"WITH chosen AS (FROM pings WHERE {condition}) FROM (WITH pings AS (FROM chosen) FROM ({query}))"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def day_hour(timestamp: str) -> str:
    return f"((dayofweek({utc(timestamp)}) + 1) || '_' || hour({utc(timestamp)}))"


def truncate_to_minutes(timestamp: str, minutes: int) -> str:
    return f"make_timestamptz(epoch_us(time_bucket(INTERVAL {minutes} MINUTE, {utc(timestamp)})))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def cell(lat: str = "lat", lng: str = "lng") -> str:
    row = f"({lat} - {SOUTH}) / ({NORTH} - {SOUTH}) * 99"
    col = f"({lng} - {WEST}) / ({EAST} - {WEST}) * 99"
    return f"""CASE WHEN {row} BETWEEN -0.5 AND 99.5 AND {col} BETWEEN -0.5 AND 99.5
        THEN (least(floor({row} + 0.5), 99) * 100 + least(floor({col} + 0.5), 99))::int END"""


def block(cell: str) -> str:
    return f"({cell} // 1000 * 10 + {cell} % 100 // 10)"


def with_metres(
    query: str, lat1: str, lng1: str, lat2: str, lng2: str, output_col: str = "metres"
) -> str:
    """Add a geodesic distance column to ``query``, using six iterations of the standard Vincenty formula."""
    flattening = "(1 / 298.257223563::double)"
    query = f"""SELECT *, {{
        u1: atan((1 - {flattening}) * tan(radians({lat1}))), u2: atan((1 - {flattening}) * tan(radians({lat2}))),
        l: radians({lng2} - {lng1})}} AS v, radians({lng2} - {lng1}) AS v_next FROM ({query})"""
    terms = f"""
        sqrt((cos(v.u2) * sin(v_next)) ^ 2 + (cos(v.u1) * sin(v.u2) - sin(v.u1) * cos(v.u2) * cos(v_next)) ^ 2) AS v_s,
        sin(v.u1) * sin(v.u2) + cos(v.u1) * cos(v.u2) * cos(v_next) AS v_c,
        coalesce(cos(v.u1) * cos(v.u2) * sin(v_next) / nullif(v_s, 0), 0) AS v_a,
        coalesce(v_c - 2 * sin(v.u1) * sin(v.u2) / nullif(1 - v_a ^ 2, 0), 0) AS v_m"""
    c = f"({flattening} / 16 * (1 - v_a ^ 2) * (4 + {flattening} * (4 - 3 * (1 - v_a ^ 2))))"
    for _ in range(6):
        query = f"""SELECT * EXCLUDE (v_s, v_c, v_a, v_m) REPLACE (v.l + (1 - {c}) * {flattening} * v_a
            * (atan2(v_s, v_c) + {c} * v_s * (v_m + {c} * v_c * (2 * v_m ^ 2 - 1))) AS v_next)
            FROM (SELECT *, {terms} FROM ({query}))"""
    u = f"((1 - v_a ^ 2) * (1 / (1 - {flattening}) ^ 2 - 1))"
    a = f"(1 + {u} / 16384 * (4096 + {u} * (-768 + {u} * (320 - 175 * {u}))))"
    b = f"({u} / 1024 * (256 + {u} * (-128 + {u} * (74 - 47 * {u}))))"
    return f"""SELECT * EXCLUDE (v, v_next, v_s, v_c, v_a, v_m),
        6378137 * (1 - {flattening}) * {a} * (atan2(v_s, v_c) - {b} * v_s * (v_m + {b} / 4
            * (v_c * (2 * v_m ^ 2 - 1) - {b} / 6 * v_m * (4 * v_s ^ 2 - 3) * (4 * v_m ^ 2 - 3)))) AS {output_col}
        FROM (SELECT *, {terms} FROM ({query}))"""
