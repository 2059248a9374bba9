"""DuckDB SQL for the expected results of the ``tracks`` queries."""

from streetpulse.queries.inputs_sql import (
    EAST,
    IS_VALID,
    NORTH,
    SOUTH,
    VALID_PINGS,
    WEST,
    block,
    cell,
    day_hour,
    seconds_between,
    utc,
    with_metres,
)

_DRIVER_WINDOW = "(PARTITION BY driver_id ORDER BY event_time, ping_id)"
_FIRST_PING = "first(ping_id ORDER BY event_time, ping_id)"

_PAIRED_PINGS = f"""
SELECT *, {cell()} AS cell, lag({cell()}) OVER w AS prev_cell, lag(ping_id) OVER w AS prev_ping_id,
       lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng,
       {seconds_between("lag(event_time) OVER w", "event_time")} AS seconds
FROM ({VALID_PINGS}) WINDOW w AS {_DRIVER_WINDOW}
"""

STEPPED_PINGS = f"""
SELECT *, coalesce(seconds <= 60 AND metres <= 50 * seconds, false) AS linked
FROM ({with_metres(_PAIRED_PINGS, "prev_lat", "prev_lng", "lat", "lng")})
"""


def _with_run_numbers(start_condition: str) -> str:
    return f"SELECT *, count(*) FILTER ({start_condition}) OVER {_DRIVER_WINDOW} AS run FROM ({STEPPED_PINGS})"


PING_STEPS = f"""
SELECT ping_id, prev_ping_id, driver_id, seconds, metres, linked FROM ({STEPPED_PINGS}) WHERE prev_ping_id IS NOT NULL
"""

_NUMBERED_VISITS = f"""
SELECT {_FIRST_PING} AS visit_id, driver_id, cell, {block("cell")} AS block, min(event_time) AS entered_at,
       max(event_time) AS last_seen_at, count(*) AS pings, run, first(linked ORDER BY event_time, ping_id) AS driven_in
FROM ({_with_run_numbers("NOT linked OR cell IS DISTINCT FROM prev_cell")}) WHERE cell IS NOT NULL GROUP BY driver_id, run, cell
"""

CELL_VISITS = f"SELECT * EXCLUDE (run, driven_in) FROM ({_NUMBERED_VISITS})"

SEGMENT_HOPS = f"""
WITH visits AS MATERIALIZED ({_NUMBERED_VISITS})
SELECT a.visit_id AS hop_id, b.visit_id AS next_visit_id, a.driver_id, a.cell AS from_cell, b.cell AS to_cell,
       a.entered_at, {day_hour("a.entered_at")} AS day_hour,
       {seconds_between("a.entered_at", "b.entered_at")} AS seconds
FROM visits a JOIN visits b ON a.driver_id = b.driver_id AND a.run + 1 = b.run AND b.driven_in
"""

TRIP_PINGS = _with_run_numbers("seconds > 300")

DRIVER_TRIPS = f"""
SELECT {_FIRST_PING} AS trip_id, driver_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       {seconds_between("min(event_time)", "max(event_time)")} AS seconds, count(*) AS pings,
       sum(if(linked, metres, 0)) AS metres,
       first(cell ORDER BY event_time, ping_id) FILTER (cell IS NOT NULL) AS origin_cell,
       last(cell ORDER BY event_time, ping_id) FILTER (cell IS NOT NULL) AS destination_cell
FROM ({TRIP_PINGS}) GROUP BY driver_id, run HAVING ended_at > started_at
"""

DRIVER_STOPS = f"""
SELECT {_FIRST_PING} AS stop_id, driver_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS pings, avg(lat) AS lat, avg(lng) AS lng
FROM ({_with_run_numbers("NOT (linked AND metres <= seconds)")})
GROUP BY driver_id, run HAVING {seconds_between("started_at", "ended_at")} >= 120
"""

_NEIGHBOURS = f"""
SELECT ping_id, lat, lng, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0, lead(lat) OVER w AS lat2,
       lead(lng) OVER w AS lng2, {seconds_between("lag(event_time) OVER w", "event_time")} AS s_in,
       {seconds_between("event_time", "lead(event_time) OVER w")} AS s_out
FROM (FROM ({VALID_PINGS}) QUALIFY ping_id = min(ping_id) OVER (PARTITION BY driver_id, event_time))
WINDOW w AS {_DRIVER_WINDOW}
"""
_WITH_INBOUND_DISTANCE = with_metres(_NEIGHBOURS, "lat0", "lng0", "lat", "lng", "m_in")
_WITH_OUTBOUND_DISTANCE = with_metres(
    _WITH_INBOUND_DISTANCE, "lat", "lng", "lat2", "lng2", "m_out"
)

PING_VERDICTS = f"""
SELECT ping_id, CASE WHEN NOT {IS_VALID} THEN 'invalid' ELSE coalesce(verdict, 'repeat') END AS verdict
FROM pings LEFT JOIN (
    SELECT ping_id, if(s_in <= 60 AND s_out <= 60 AND m_in / s_in > 50 AND m_out / s_out > 50
                       AND m_past / (s_in + s_out) <= 50, 'spike', 'kept') AS verdict
    FROM ({with_metres(_WITH_OUTBOUND_DISTANCE, "lat0", "lng0", "lat2", "lng2", "m_past")})
) USING (ping_id)
"""

RESAMPLED_TRACKS = f"""
WITH pairs AS (
    SELECT driver_id, lat, lng, lead(lat) OVER w AS lat2, lead(lng) OVER w AS lng2,
           epoch_us(event_time) AS t, epoch_us(lead(event_time) OVER w) AS t2
    FROM pings JOIN ({PING_VERDICTS}) USING (ping_id) WHERE verdict = 'kept' WINDOW w AS {_DRIVER_WINDOW}
), ticks AS (
    SELECT *, (t // 5000000 + unnest(range(-1, 14))) * 5000000 AS micros FROM pairs WHERE t2 - t <= 60000000
)
SELECT driver_id, make_timestamptz(micros) AS tick, lat + (lat2 - lat) * (micros - t) / (t2 - t) AS lat,
       lng + (lng2 - lng) * (micros - t) / (t2 - t) AS lng
FROM ticks WHERE t <= micros AND micros < t2
"""

DRIVER_FEED_QUALITY = f"""
SELECT driver_id, count(*) AS pings, count(*) FILTER (NOT {IS_VALID}) AS invalid,
       count(*) FILTER ({IS_VALID}) - count(DISTINCT (event_time, lat, lng)) FILTER ({IS_VALID}) AS resends,
       count(*) FILTER (seconds > 60) AS gaps, count(*) FILTER (seconds <= 60 AND NOT linked) AS jumps,
       median(seconds) FILTER (linked AND seconds > 0) AS median_interval
FROM pings LEFT JOIN ({PING_STEPS}) USING (driver_id, ping_id) WHERE driver_id IS NOT NULL GROUP BY driver_id
"""

ARRIVAL_DELAYS = f"""
SELECT {utc("received_at")}::date AS arrival_date, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS prompt, count(*) FILTER (delay > 60 AND delay <= 7200) AS delayed,
       count(*) FILTER (delay > 7200) AS late, count(*) FILTER (event_time < prev_time) AS out_of_order
FROM (SELECT *, {seconds_between("event_time", "received_at")} AS delay,
             lag(event_time) OVER (PARTITION BY driver_id ORDER BY received_at, ping_id) AS prev_time
      FROM ({VALID_PINGS}))
GROUP BY ALL
"""

_PINGS_PER_GRID_SIZE = f"""
SELECT n, lat, lng, floor((lat - {SOUTH}) / ({NORTH} - {SOUTH}) * (n - 1) + 0.5) AS r,
       floor((lng - {WEST}) / ({EAST} - {WEST}) * (n - 1) + 0.5) AS c,
       if(linked AND prev_lat BETWEEN {SOUTH} AND {NORTH} AND prev_lng BETWEEN {WEST} AND {EAST},
          floor((prev_lat - {SOUTH}) / ({NORTH} - {SOUTH}) * (n - 1) + 0.5) * n
              + floor((prev_lng - {WEST}) / ({EAST} - {WEST}) * (n - 1) + 0.5), NULL) AS prev_point,
       r * n + c AS point,
       {SOUTH} + r * ({NORTH} - {SOUTH}) / (n - 1) AS point_lat, {WEST} + c * ({EAST} - {WEST}) / (n - 1) AS point_lng
FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS n FROM ({STEPPED_PINGS}))
WHERE lat BETWEEN {SOUTH} AND {NORTH} AND lng BETWEEN {WEST} AND {EAST}
"""

GRID_RESOLUTION_SWEEP = f"""
SELECT n AS grid_size, count(DISTINCT point) AS points_used, avg(metres) AS mean_snap_m,
       count(*) FILTER (point != prev_point) AS moves,
       count(DISTINCT (prev_point, point)) FILTER (point != prev_point) AS segments,
       count(*) FILTER (point != prev_point AND alike = 1) AS single_segments
FROM (SELECT unnest([25, 50, 100, 200, 400]) AS n) LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY n, prev_point, point) AS alike
    FROM ({with_metres(_PINGS_PER_GRID_SIZE, "lat", "lng", "point_lat", "point_lng")})
) USING (n) GROUP BY n
"""
