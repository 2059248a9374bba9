"""DuckDB SQL for the expected results of the ``traffic`` queries."""

from streetpulse.queries.inputs_sql import (
    VALID_PINGS,
    block,
    cell,
    truncate_to_minutes,
    day_hour,
    utc,
)
from streetpulse.queries.tracks_sql import DRIVER_TRIPS, SEGMENT_HOPS, STEPPED_PINGS

_WITH_HOPS = f"WITH hops AS MATERIALIZED (SELECT *, round(seconds * 1e6)::bigint AS micros FROM ({SEGMENT_HOPS}))"

_SEGMENT_BASELINES = "SELECT from_cell, to_cell, list_sort(list(micros))[(count(*) + 1) // 2] AS usual FROM hops GROUP BY ALL"

BASELINE_TIMES = f"{_WITH_HOPS} {_SEGMENT_BASELINES}"

SEGMENT_TRAVEL_TIMES = f"""{_WITH_HOPS}
SELECT day_hour, from_cell, to_cell, count(*) AS hops, count(DISTINCT driver_id) AS drivers,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM hops GROUP BY ALL
"""

WEEKLY_TIME_TABLE = f"""{_WITH_HOPS}, slots AS (
    SELECT from_cell, to_cell, (h // 24 + 1) || '_' || h % 24 AS slot, seconds,
           day_hour = slot AS same_bucket, hour({utc("entered_at")}) = h % 24 AS same_hour
    FROM (SELECT *, unnest(range(168)) AS h FROM hops)
)
SELECT from_cell, to_cell, slot AS day_hour, unnest(CASE
    WHEN count(*) FILTER (same_bucket) >= 3
    THEN {{seconds: avg(seconds) FILTER (same_bucket), source: 'bucket', hops: count(*) FILTER (same_bucket)}}
    WHEN count(*) FILTER (same_hour) >= 3
    THEN {{seconds: avg(seconds) FILTER (same_hour), source: 'hour', hops: count(*) FILTER (same_hour)}}
    ELSE {{seconds: avg(seconds), source: 'segment', hops: count(*)}} END)
FROM slots GROUP BY from_cell, to_cell, slot
"""

WEEKLY_SEGMENT_TREND = f"""{_WITH_HOPS}, weeks AS (
    SELECT from_cell, to_cell, date_trunc('week', {utc("entered_at")})::date AS week_start,
           count(*) AS hops, avg(seconds) AS mean_seconds
    FROM hops GROUP BY ALL
)
SELECT w.*, coalesce(p.hops, 0) AS prev_hops, p.mean_seconds AS prev_mean_seconds,
       w.mean_seconds / p.mean_seconds AS time_ratio
FROM weeks w LEFT JOIN weeks p
  ON w.from_cell = p.from_cell AND w.to_cell = p.to_cell AND w.week_start = p.week_start + 7
"""

CONGESTION_INDEX = f"""{_WITH_HOPS}
SELECT {block("from_cell")} AS block, day_hour, count(*) AS hops, sum(seconds) AS seconds, sum(free) AS free_seconds,
       sum(seconds) / sum(free) AS congestion
FROM hops JOIN (
    SELECT from_cell, to_cell, quantile_cont(seconds, 0.15) AS free FROM hops GROUP BY ALL HAVING count(*) >= 3
) USING (from_cell, to_cell) GROUP BY ALL
"""

WORST_BOTTLENECKS = f"""{_WITH_HOPS}, delays AS (
    SELECT day_hour, from_cell, to_cell, count(*) AS hops, sum(greatest(micros - usual, 0)) AS delay
    FROM hops JOIN ({_SEGMENT_BASELINES}) USING (from_cell, to_cell) GROUP BY ALL
)
SELECT day_hour, row_number() OVER (PARTITION BY day_hour ORDER BY delay DESC, from_cell, to_cell)::int AS delay_rank,
       from_cell, to_cell, hops, delay / 1e6 AS delay_seconds
FROM delays WHERE delay > 0 QUALIFY delay_rank <= 10
"""

TRAFFIC_INCIDENTS = f"""{_WITH_HOPS}
SELECT {truncate_to_minutes("entered_at", 60)} AS hour_start, from_cell, to_cell, count(*) AS hops,
       count(DISTINCT driver_id) AS drivers, avg(seconds) AS mean_seconds, usual / 1e6 AS usual_seconds,
       avg(micros) / usual AS slowdown
FROM hops JOIN ({_SEGMENT_BASELINES}) USING (from_cell, to_cell) GROUP BY hour_start, from_cell, to_cell, usual
HAVING sum(micros) >= 30000000 * count(*) AND sum(micros) > 2 * usual * count(*)
"""

DRIVER_PACE = f"""{_WITH_HOPS}, compared AS (
    SELECT a.hop_id, a.driver_id, a.seconds, avg(b.seconds) AS peer
    FROM hops a LEFT JOIN hops b ON a.from_cell = b.from_cell AND a.to_cell = b.to_cell
        AND hour({utc("a.entered_at")}) = hour({utc("b.entered_at")}) AND a.driver_id != b.driver_id
    GROUP BY ALL
)
SELECT driver_id, count(*) AS hops, count(peer) AS compared_hops,
       sum(seconds) FILTER (peer IS NOT NULL) / sum(peer) AS pace
FROM compared GROUP BY ALL
"""

TRAFFIC_HEATMAP = f"""
SELECT coalesce(place, -1) AS cell, coalesce(bucket, 'all') AS day_hour, count(*) AS pings,
       count(DISTINCT driver_id) AS drivers
FROM (SELECT driver_id, {cell()} AS place, {day_hour("event_time")} AS bucket FROM ({VALID_PINGS}))
WHERE place IS NOT NULL GROUP BY CUBE (place, bucket)
"""

SPEED_PROFILE = f"""
SELECT {block("cell")} AS block, {day_hour("event_time")} AS day_hour, count(*) AS steps, sum(metres) AS metres,
       sum(seconds) AS seconds, 3.6 * sum(metres) / sum(seconds) AS speed_kmh
FROM ({STEPPED_PINGS}) WHERE linked AND seconds > 0 AND cell IS NOT NULL GROUP BY ALL
"""

TURN_SHARES = f"""{_WITH_HOPS}
SELECT a.from_cell, b.from_cell AS via_cell, b.to_cell, count(*) AS turns,
       count(*) / sum(count(*)) OVER (PARTITION BY a.from_cell, b.from_cell) AS share, avg(b.seconds) AS mean_seconds
FROM hops a JOIN hops b ON a.next_visit_id = b.hop_id GROUP BY a.from_cell, b.from_cell, b.to_cell
"""

FREQUENT_CORRIDORS = f"""{_WITH_HOPS}, corridors AS (
    WITH RECURSIVE chains AS (
        SELECT driver_id, next_visit_id, [from_cell, to_cell] AS cells, seconds FROM hops
        UNION ALL
        SELECT c.driver_id, h.next_visit_id, list_append(cells, h.to_cell), c.seconds + h.seconds
        FROM chains c JOIN hops h ON c.next_visit_id = h.hop_id WHERE len(cells) < 8
    )
    SELECT array_to_string(cells, '>') AS corridor, count(DISTINCT driver_id) AS drivers, count(*) AS passes,
           avg(seconds) AS mean_seconds
    FROM chains WHERE list_unique(cells) = 8 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY drivers DESC, passes DESC, corridor)::int AS corridor_rank, *
FROM corridors QUALIFY corridor_rank <= 100
"""

ORIGIN_DESTINATION_MATRIX = f"""
SELECT hour({utc("started_at")})::int AS start_hour, {block("origin_cell")} AS from_block,
       {block("destination_cell")} AS to_block, count(*) AS trips, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, avg(metres) AS mean_metres
FROM ({DRIVER_TRIPS}) WHERE origin_cell IS NOT NULL GROUP BY ALL
"""
