"""DuckDB reference SQL for the ``edges`` queries."""

from streetpulse.queries.ingest_sql import CSV_PINGS
from streetpulse.queries.inputs_sql import (
    EAST,
    NORTH,
    SOUTH,
    VALID_PINGS,
    WEST,
    day_hour,
    utc,
    with_metres,
)


def snap_to_grid_sql(pings_sql: str) -> str:
    """Return SQL that adds ``point``, ``snap_m`` and ``day_hour`` to ``pings_sql``.

    Pings near the city are compared with 9 candidate grid points, and all others with the full grid.
    """
    candidates_sql = f"""
        SELECT lat, lng, r * 100 + c AS number,
               {SOUTH} + r * ({NORTH} - {SOUTH}) / 99 AS point_lat, {WEST} + c * ({EAST} - {WEST}) / 99 AS point_lng
        FROM (SELECT *, unnest(range(greatest(near_col - reach, 0), least(near_col + reach, 99) + 1)) AS c
        FROM (SELECT *, unnest(range(greatest(near_row - reach, 0), least(near_row + reach, 99) + 1)) AS r
        FROM (SELECT DISTINCT lat, lng,
                least(greatest(round((lat - {SOUTH}) / ({NORTH} - {SOUTH}) * 99), 0), 99)::int AS near_row,
                least(greatest(round((lng - {WEST}) / ({EAST} - {WEST}) * 99), 0), 99)::int AS near_col,
                if(lat BETWEEN 35.6 AND 35.85 AND lng BETWEEN 51.21 AND 51.52, 1, 99) AS reach
              FROM unsnapped)))"""
    return f"""
        WITH unsnapped AS ({pings_sql}), closest AS (
            FROM ({with_metres(candidates_sql, "lat", "lng", "point_lat", "point_lng")})
            QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY floor(metres), number) = 1
        )
        SELECT unsnapped.*, 'POINT_' || number AS point, metres AS snap_m, {day_hour("event_time")} AS day_hour
        FROM unsnapped JOIN closest USING (lat, lng)"""


def weighted_edges_sql(points_sql: str, partition_by: str, order_by: str) -> str:
    """Return SQL that emits a weighted edge for each change of ``point`` within a partition."""
    return f"""
        SELECT {partition_by}, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::int AS edge_no,
               point AS p1, p2, edge
        FROM (SELECT *, lead(point) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS p2,
                     count(*) OVER (PARTITION BY {partition_by}, point)::int AS edge
              FROM ({points_sql}))
        WHERE point != p2"""


SNAPPED_PINGS = snap_to_grid_sql(VALID_PINGS)

GRID_POINTS = """
SELECT city, 'POINT_' || (r * n_cols + c) AS label, r::int AS grid_row, c::int AS grid_col,
       sw_lat + r * (nw_lat - sw_lat) / (n_rows - 1) AS lat, sw_lng + c * (se_lng - sw_lng) / (n_cols - 1) AS lng
FROM (SELECT *, unnest(range(n_cols)) AS c FROM (SELECT *, unnest(range(n_rows)) AS r FROM city_grids))
WHERE n_rows >= 2 AND n_cols >= 2 AND -90 <= sw_lat AND sw_lat < nw_lat AND nw_lat <= 90
  AND -180 <= sw_lng AND sw_lng < se_lng AND se_lng <= 180
"""

ASSIGNED_POINTS = f"SELECT ping_id, point, snap_m, day_hour FROM ({SNAPPED_PINGS})"

# Spherical distance is within 1% of ellipsoidal distance, so prefiltering on it leaves few places to measure exactly.
_PLACE_CANDIDATES = f"""
SELECT ping_id, place_id, p.lat, p.lng, q.lat AS place_lat, q.lng AS place_lng,
       asin(sqrt(sin(radians(p.lat - q.lat) / 2) ^ 2
           + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(p.lng - q.lng) / 2) ^ 2)) * 12742000 AS rough
FROM ({VALID_PINGS}) p JOIN places q ON abs(q.lat) <= 90 AND abs(q.lng) <= 180
QUALIFY rough <= 1.02 * min(rough) OVER (PARTITION BY ping_id) + 2
"""

NEAREST_PLACES = f"""
SELECT ping_id, place_id, metres
FROM ({VALID_PINGS})
LEFT JOIN ({with_metres(_PLACE_CANDIDATES, "lat", "lng", "place_lat", "place_lng")}) USING (ping_id)
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY floor(metres), place_id) = 1
"""

DRIVER_PATHS = f"""
SELECT driver_id, day_hour, string_agg(point, '>' ORDER BY event_time, ping_id) AS path, count(*) AS pings,
       count(DISTINCT point)::int AS points, max(event_time) AS last_time
FROM ({SNAPPED_PINGS}) GROUP BY ALL
"""

POINT_WEIGHTS = f"""
SELECT driver_id, day_hour, point, count(*) AS weight, count(*) * 5 AS dwell_seconds FROM ({SNAPPED_PINGS}) GROUP BY ALL
"""

DRIVER_EDGES = weighted_edges_sql(
    SNAPPED_PINGS, "driver_id, day_hour", "event_time, ping_id"
)

EDGE_MESSAGES = f"""
SELECT 'metro-locations-result' AS topic, md5(day_hour || p1 || p2) AS msg_key,
       json_object('driverId', driver_id, 'dayOfWeek_Hour', day_hour, 'p1', p1, 'p2', p2, 'edge', edge)::varchar
           AS msg_value
FROM ({DRIVER_EDGES})
"""

ROUTE_EDGES = weighted_edges_sql(
    """FROM (SELECT DISTINCT route_id, unnest(point_labels) AS point, generate_subscripts(point_labels, 1) AS place
             FROM planned_routes) WHERE point IS NOT NULL""",
    "route_id",
    "place",
)

CSV_EDGES = weighted_edges_sql(
    snap_to_grid_sql(f"FROM ({CSV_PINGS}) WHERE status = 'ok'"),
    "driver_id, day_hour",
    "event_time, file_id, line_no",
)

EDGE_AVERAGES = f"""
SELECT day_hour, p1, p2, avg(edge) AS edge_on_avg, count(*) AS edges, count(DISTINCT driver_id) AS drivers,
       md5(day_hour || p1 || p2) AS msg_key
FROM ({DRIVER_EDGES}) GROUP BY day_hour, p1, p2
"""

_PINGS_AT_PLACES = f"""
SELECT *, place_id AS point, {day_hour("event_time")} AS day_hour FROM pings JOIN ({NEAREST_PLACES}) USING (ping_id)
"""

PLACE_EDGE_AVERAGES = f"""
SELECT day_hour, p1 AS from_place, p2 AS to_place, avg(edge) AS edge_on_avg, count(*) AS edges,
       count(DISTINCT driver_id) AS drivers
FROM ({weighted_edges_sql(_PINGS_AT_PLACES, "driver_id, day_hour", "event_time, ping_id")}) GROUP BY ALL
"""

LOADED_EDGES = f"""
FROM ({DRIVER_EDGES}) JOIN (
    SELECT driver_id, {day_hour("event_time")} AS day_hour,
           max(date_trunc('week', {utc("received_at")}))::date AS loaded_week
    FROM ({VALID_PINGS}) GROUP BY ALL
) USING (driver_id, day_hour)
"""
