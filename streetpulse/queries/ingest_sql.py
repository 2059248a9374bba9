"""DuckDB reference SQL for the ``ingest`` queries."""

from streetpulse.queries.inputs_sql import VALID_PINGS

OFFSET_GAPS = """
SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing,
       lag(received_at) OVER w AS before_time, received_at AS after_time
FROM ping_messages
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""

CSV_PINGS = r"""
WITH fields AS (
    SELECT file_id, line_no, string_split(line_text, ',') AS f
    FROM ping_lines WHERE line_no != 1 AND trim(line_text, ' ') != ''
), typed AS (
    SELECT *,
        if(trim(f[2], ' ') SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(f[2] AS double), NULL) AS lat,
        if(trim(f[3], ' ') SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(f[3] AS double), NULL) AS lng,
        if(trim(f[4], ' ') SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?',
           try_cast(trim(f[4], ' ') || '+00' AS timestamptz), NULL) AS event_time
    FROM fields
), judged AS (
    SELECT *, CASE WHEN len(f) != 4 THEN 'bad_shape'
                   WHEN f[1] = '' THEN 'bad_driver'
                   WHEN NOT coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) THEN 'bad_position'
                   WHEN event_time IS NULL THEN 'bad_time'
                   ELSE 'ok' END AS status
    FROM typed
)
SELECT file_id, line_no, status, if(status = 'ok', f[1], NULL) AS driver_id, if(status = 'ok', lat, NULL) AS lat,
       if(status = 'ok', lng, NULL) AS lng, if(status = 'ok', event_time, NULL) AS event_time
FROM judged
"""

BACKFILLED_PINGS = f"""
WITH archive AS (
    FROM ({VALID_PINGS}) QUALIFY row_number() OVER (PARTITION BY driver_id, event_time ORDER BY ping_id DESC) = 1
), changes AS (
    FROM ({CSV_PINGS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY driver_id, event_time ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT driver_id, event_time, coalesce(c.lat, a.lat) AS lat, coalesce(c.lng, a.lng) AS lng,
       CASE WHEN a.ping_id IS NULL THEN 'inserted'
            WHEN c.file_id IS NULL THEN 'kept'
            WHEN a.lat != c.lat OR a.lng != c.lng THEN 'updated'
            ELSE 'confirmed' END AS action
FROM archive a FULL JOIN changes c USING (driver_id, event_time)
"""
