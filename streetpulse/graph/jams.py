"""Cluster slow segments that are adjacent in space and time into traffic jams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOUR, period_index
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.components import connected_components
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize


def find_jam_clusters(incidents: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one row per cluster of incidents connected by a shared cell in the same or consecutive hours.

    Uses connected components to avoid pairwise comparison of incidents. Each node is a (cell, hour) pair. An incident
    links two nodes, and each node is linked to the same cell in the next hour if that also has an incident.
    """
    offset = period_index("hour_start", HOUR) * grid.size
    incidents = materialize(
        incidents.withColumns(
            {"node": offset + F.col("from_cell"), "end": offset + F.col("to_cell")}
        )
    )
    nodes = incidents.selectExpr("explode(array(node, end)) AS end").distinct()
    temporal_links = nodes.selectExpr("end AS node", f"end + {grid.size} AS end").join(
        nodes, "end", "left_semi"
    )
    jams = connected_components(
        incidents.select("node", "end").unionByName(temporal_links)
    )
    return (
        lookup_join(incidents, jams, ["node"])
        .groupBy("component")
        .agg(
            F.min(F.struct(F.col("hour_start").alias("first_hour"), *SEGMENT)).alias(
                "first"
            ),
            F.max("hour_start").alias("last_hour"),
            F.count("*").alias("incidents"),
            F.size(
                F.array_union(F.collect_set("from_cell"), F.collect_set("to_cell"))
            ).alias("cells"),
            F.sum("hops").alias("hops"),
            F.max("slowdown").alias("worst_slowdown"),
        )
        .select("first.*", "last_hour", "incidents", "cells", "hops", "worst_slowdown")
    )
