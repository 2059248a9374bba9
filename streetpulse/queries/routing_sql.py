"""DuckDB reference SQL for the ``routing`` queries that need no path search."""

from streetpulse.queries.inputs_sql import cell, seconds_between
from streetpulse.queries.tracks_sql import SEGMENT_HOPS, TRIP_PINGS

ROUTE_ETA_AS_OF = f"""
WITH routes AS (
    SELECT DISTINCT route_id, epoch_us(depart_at) AS depart,
           [try_cast(label[7:] AS int) FOR label IN point_labels] AS cells
    FROM planned_routes
    WHERE depart_at IS NOT NULL AND len(point_labels) > 0
      AND len([label FOR label IN point_labels IF label SIMILAR TO 'POINT_(0|[1-9][0-9]{{0,3}})']) = len(point_labels)
), legs AS (
    FROM (SELECT route_id, depart, unnest(cells) AS from_cell, unnest(cells[2:]) AS to_cell FROM routes)
    WHERE from_cell != to_cell
), ended AS (
    SELECT from_cell, to_cell, epoch_us(entered_at) + round(seconds * 1e6)::bigint AS ended,
           arg_max(seconds, hop_id) AS seconds
    FROM ({SEGMENT_HOPS}) GROUP BY ALL
), measured AS (
    SELECT route_id, l.from_cell, seconds, depart - ended AS age
    FROM legs l ASOF LEFT JOIN ended e ON l.from_cell = e.from_cell AND l.to_cell = e.to_cell AND l.depart >= e.ended
)
SELECT route_id, count(from_cell)::int AS legs, count(seconds)::int AS measured_legs,
       count(*) FILTER (age <= 3600000000)::int AS fresh_legs, coalesce(sum(seconds), 0) AS measured_seconds
FROM routes LEFT JOIN measured USING (route_id) GROUP BY route_id
"""

TRIP_TIMES_FROM_HISTORY = f"""
WITH seen AS MATERIALIZED (
    SELECT driver_id, run, cell, event_time FROM ({TRIP_PINGS})
), requests AS (
    SELECT DISTINCT request_id, {cell("from_lat", "from_lng")} AS from_cell, {cell("to_lat", "to_lng")} AS to_cell
    FROM trip_requests
), served AS (
    SELECT request_id, {seconds_between("a.first_time", "min(b.event_time)")} AS seconds
    FROM requests
    JOIN (SELECT driver_id, run, cell, min(event_time) AS first_time FROM seen GROUP BY ALL) a ON a.cell = from_cell
    JOIN seen b ON b.driver_id = a.driver_id AND b.run = a.run AND b.cell = to_cell AND b.event_time > a.first_time
    WHERE from_cell != to_cell GROUP BY request_id, a.driver_id, a.run, a.first_time
)
SELECT request_id, count(seconds) AS trips, min(seconds) AS min_seconds, median(seconds) AS median_seconds
FROM requests LEFT JOIN served USING (request_id) GROUP BY request_id
"""
