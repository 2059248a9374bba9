"""The traffic graph over an irregular set of places, such as junctions or learned points, instead of a grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import hour_of_week
from streetpulse.operators.edges import WEEKLY_GROUP, average_weights, weighted_edges
from streetpulse.operators.pings import PING_ORDER, valid_pings
from streetpulse.plans.scratch import materialize
from streetpulse.spatial.nearest import find_nearest_place


def build_place_graph(pings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the mean edge weight across all drivers for each hour of the week and pair of places."""
    matched_pings = find_nearest_place(
        valid_pings(pings), places, keep=["driver_id", "event_time"]
    )
    points = matched_pings.select(
        "driver_id",
        hour_of_week("event_time").alias("week_hour"),
        *PING_ORDER,
        F.col("place_id").alias("point")
    )
    edges = weighted_edges(
        materialize(points).dropna(subset="point"), WEEKLY_GROUP, PING_ORDER
    )
    return average_weights(edges, ["week_hour"]).selectExpr(
        "day_hour",
        "point AS from_place",
        "next_point AS to_place",
        "edge_on_avg",
        "edges",
        "drivers",
    )
