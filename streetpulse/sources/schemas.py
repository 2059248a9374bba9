"""Schemas for all input tables. Coordinates are WGS-84 degrees and timestamps are UTC instants."""

PINGS = "ping_id bigint, driver_id string, lat double, lng double, event_time timestamp, received_at timestamp"

MESSAGES = "msg_offset bigint, topic string, msg_partition int, msg_key binary, msg_value binary, received_at timestamp"

LINES = "file_id bigint, line_no bigint, line_text string"

TRIP_REQUESTS = (
    "request_id bigint, depart_at timestamp, from_lat double, from_lng double, to_lat double, to_lng double, "
    "actual_seconds int"
)

PLANNED_ROUTES = "route_id bigint, depart_at timestamp, point_labels array<string>"

PLACES = "place_id bigint, place_name string, kind string, lat double, lng double"

CITY_GRIDS = (
    "city string, topic string, n_rows int, n_cols int, sw_lat double, sw_lng double, se_lat double, "
    "se_lng double, ne_lat double, ne_lng double, nw_lat double, nw_lng double"
)

TABLES = {
    "pings": PINGS,
    "ping_messages": MESSAGES,
    "ping_lines": LINES,
    "edge_feed": MESSAGES,
    "trip_requests": TRIP_REQUESTS,
    "planned_routes": PLANNED_ROUTES,
    "places": PLACES,
    "city_grids": CITY_GRIDS,
}
