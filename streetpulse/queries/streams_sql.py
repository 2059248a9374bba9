"""DuckDB SQL for the expected output of the ``streams`` jobs once the ping stream is fully consumed."""

from streetpulse.queries.edges_sql import weighted_edges_sql, snap_to_grid_sql
from streetpulse.queries.inputs_sql import (
    CUT_OFF,
    IS_TIMELY,
    block,
    cell,
    truncate_to_minutes,
    with_ping_filter,
    seconds_between,
)
from streetpulse.queries.tracks_sql import DRIVER_TRIPS, SEGMENT_HOPS
from streetpulse.queries.traffic_sql import BASELINE_TIMES

_TIMELY_PINGS = f"SELECT *, {truncate_to_minutes('event_time', 60)} AS hour_start FROM pings WHERE {IS_TIMELY}"
_MAX_EVENT_TIME = f"(SELECT max(event_time) FROM ({_TIMELY_PINGS}))"
_PINGS_WITH_BLOCKS = f"SELECT *, {block('cell')} AS block FROM (SELECT *, {cell()} AS cell FROM ({_TIMELY_PINGS})) WHERE cell >= 0"

HOURLY_EDGES = f"""
SELECT driver_id, hour_start, edge_no, day_hour, p1, p2, edge
FROM ({weighted_edges_sql(snap_to_grid_sql(_TIMELY_PINGS), "driver_id, hour_start, day_hour", "event_time, ping_id")})
"""

CLOSED_HOUR_AVERAGES = f"""
SELECT hour_start, p1, p2, avg(edge) AS edge_on_avg, count(*) AS edges, md5(day_hour || p1 || p2) AS msg_key
FROM ({HOURLY_EDGES}) WHERE {seconds_between("hour_start", _MAX_EVENT_TIME)} >= 3 * 3600 GROUP BY hour_start, day_hour, p1, p2
"""

DISTINCT_TIMELY_PINGS = (
    f"SELECT DISTINCT driver_id, event_time, lat, lng FROM ({_TIMELY_PINGS})"
)

BLOCK_DENSITY = f"""
SELECT window_start, block, count(*) AS pings, count(DISTINCT driver_id) AS drivers
FROM (SELECT *, {truncate_to_minutes("event_time", 5)} - to_minutes(unnest([0, 5])) AS window_start FROM ({_PINGS_WITH_BLOCKS}))
WHERE {seconds_between("window_start", f"(SELECT max(event_time) FROM ({_PINGS_WITH_BLOCKS}))")} >= 7800 GROUP BY ALL
"""

CLOSED_TRIPS = f"""
SELECT * EXCLUDE (seconds, metres) FROM ({with_ping_filter(IS_TIMELY, DRIVER_TRIPS)})
WHERE {seconds_between("ended_at", _MAX_EVENT_TIME)} > 7500
"""

QUARTER_HOUR_SEGMENT_TIMES = f"""
SELECT {truncate_to_minutes("entered_at", 15)} AS window_start, from_cell, to_cell, count(*) AS hops,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM ({with_ping_filter(IS_TIMELY, SEGMENT_HOPS)}) GROUP BY ALL
"""

SLOWDOWN_ALERTS = f"""
SELECT hop_id, driver_id, from_cell, to_cell, entered_at, seconds, usual / 1e6 AS usual_seconds
FROM ({with_ping_filter(f"{IS_TIMELY} AND received_at >= {CUT_OFF}", SEGMENT_HOPS)})
JOIN ({with_ping_filter(f"received_at < {CUT_OFF}", BASELINE_TIMES)}) USING (from_cell, to_cell)
WHERE seconds >= 30 AND round(seconds * 1e6) > 3 * usual
"""

REQUEST_TRAFFIC = f"""
WITH requests AS (
    SELECT DISTINCT request_id, depart_at, {block("cell")} AS block
    FROM (SELECT *, {cell("from_lat", "from_lng")} AS cell FROM trip_requests)
    WHERE cell IS NOT NULL AND depart_at IS NOT NULL
)
SELECT request_id, r.block, count(ping_id) AS pings, count(DISTINCT driver_id) AS drivers,
       max(event_time) AS last_seen_at
FROM requests r LEFT JOIN ({_PINGS_WITH_BLOCKS}) p
  ON r.block = p.block AND {seconds_between("event_time", "depart_at")} BETWEEN 0 AND 600
GROUP BY ALL
"""

TRIPS_AS_OF = f"""
SELECT DISTINCT request_id, {truncate_to_minutes("depart_at", 15)} AS as_of,
       {cell("from_lat", "from_lng")} AS from_cell, {cell("to_lat", "to_lng")} AS to_cell
FROM trip_requests WHERE depart_at IS NOT NULL
"""

LINKS_AS_OF = f"""
WITH known AS (
    SELECT pings.* REPLACE ({{driver: driver_id, as_of: as_of}} AS driver_id)
    FROM pings JOIN (SELECT DISTINCT as_of FROM ({TRIPS_AS_OF})) ON received_at < as_of WHERE {IS_TIMELY}
), hops AS (
    SELECT *, driver_id.as_of AS as_of, {seconds_between("entered_at", "driver_id.as_of")} <= 3600 AS is_fresh
    FROM (WITH pings AS (FROM known) FROM ({SEGMENT_HOPS}))
)
SELECT as_of, from_cell, to_cell, if(count_if(is_fresh) >= 3, avg(seconds) FILTER (is_fresh), avg(seconds)) AS seconds
FROM hops GROUP BY ALL
"""
