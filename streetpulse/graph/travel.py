"""Travel graph with one directed link per measured segment, and trip time estimates derived from it.

Pings are reduced to links by a standard aggregation. The link count is bounded regardless of traffic volume: a linked
step spans at most 3 km, so each of the default grid's 10,000 cells has fewer than 2,400 possible neighbours.
Searches run once per distinct source cell, not per request, so their number is also bounded by the grid size.
"""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import (
    HOURS_PER_WEEK,
    MINUTE,
    SECOND,
    day_hour,
    hour_of_day,
    hour_of_week,
)
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.components import connected_components
from streetpulse.graph.join_router import JoinRouter
from streetpulse.graph.router import Router
from streetpulse.graph.task_router import TaskRouter
from streetpulse.operators.pings import PING_INTERVAL_SECONDS
from streetpulse.operators.requests import IS_LABELLED, assign_request_cells
from streetpulse.operators.time_table import hourly_entries, segment_profiles
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.settings import MAX_LINKS_IN_TASK

REACH_LIMITS = {
    "within_2min": 2 * MINUTE,
    "within_5min": 5 * MINUTE,
    "within_10min": 10 * MINUTE,
}

TRIP_STATUS_SQL = """CASE WHEN from_cell IS NULL OR to_cell IS NULL THEN 'no_cell'
    WHEN seconds IS NULL THEN 'unreachable' ELSE 'ok' END AS status"""


def select_router(
    links: DataFrame, links_per_layer: int, grid: Grid, num_layers: int = 1
) -> Router:
    """Return the faster ``TaskRouter`` if one layer of links fits in a task, otherwise a ``JoinRouter``."""
    if links_per_layer <= MAX_LINKS_IN_TASK.get(links.sparkSession):
        return TaskRouter(links, grid.size, num_layers)
    return JoinRouter(links, num_layers)


class TravelGraph:
    """Directed graph of travel times between cells.

    ``links`` holds each segment's hop count (``hops``) and mean travel time in whole microseconds (``cost``).
    """

    def __init__(self, links: DataFrame, grid: Grid = DEFAULT_GRID) -> None:
        self.links = links
        self.grid = grid

    @classmethod
    def from_hops(cls, hops: DataFrame, grid: Grid = DEFAULT_GRID) -> Self:
        mean_micros = F.expr("sum(CAST(micros AS decimal(20, 0))) div count(*)")
        return cls(
            materialize(
                hops.groupBy(*SEGMENT).agg(
                    F.count("*").alias("hops"), mean_micros.alias("cost")
                )
            ),
            grid,
        )

    @classmethod
    def from_edges(cls, edges: DataFrame, grid: Grid = DEFAULT_GRID) -> Self:
        """Build the graph from ``weighted_edges`` output, treating each counted ping as five seconds.

        To match downstream consumers, all edges are included, even those from the end of one trip to the next's start.
        """
        hops = edges.selectExpr(
            "int(point) AS from_cell",
            "int(next_point) AS to_cell",
            f"edge * {PING_INTERVAL_SECONDS * SECOND}L micros",
        )
        return cls.from_hops(hops, grid)

    @cached_property
    def router(self) -> Router:
        return select_router(self.links, self.links.count(), self.grid)

    def with_fastest(self, trips: DataFrame, with_path: bool = False) -> DataFrame:
        """Add the minimum ``seconds`` from ``from_cell`` to ``to_cell``; null if either is null or no path exists."""
        routes = self.router.cheapest(
            trips.select(*SEGMENT).dropna().distinct(), with_path
        )
        return lookup_join(
            trips,
            routes.withColumn("seconds", F.col("cost") / SECOND).drop("cost"),
            SEGMENT,
            "left",
        )

    def fastest_trips(self, requests: DataFrame) -> DataFrame:
        """Return each request's fastest route and travel time, with a ``status`` that explains any missing route."""
        trips = materialize(
            assign_request_cells(requests, self.grid).select("request_id", *SEGMENT)
        )
        return self.with_fastest(trips, with_path=True).selectExpr(
            "request_id",
            *SEGMENT,
            TRIP_STATUS_SQL,
            "seconds",
            "array_join(CAST(path AS array<string>), '>') AS path",
        )

    def backtest(self, requests: DataFrame) -> DataFrame:
        """Compare estimated travel times with the requests' reported durations, per departure hour."""
        labelled = assign_request_cells(requests.filter(IS_LABELLED), self.grid).dropna(
            subset=[*SEGMENT, "depart_at"]
        )
        labelled = materialize(
            labelled.select(
                hour_of_day("depart_at").alias("depart_hour"),
                *SEGMENT,
                "actual_seconds",
            )
        )
        return (
            self.with_fastest(labelled)
            .groupBy("depart_hour")
            .agg(
                F.count("*").alias("requests"),
                F.count("seconds").alias("answered"),
                F.expr("avg(abs(seconds - actual_seconds)) AS mae_seconds"),
                F.expr(
                    "sum(seconds) / sum(if(seconds IS NULL, NULL, actual_seconds)) AS time_ratio"
                ),
            )
        )

    def block_time_matrix(self) -> DataFrame:
        """Return the minimum travel time between all block hubs. A hub is the block's cell with most outbound hops."""
        hubs = materialize(
            self.links.groupBy("from_cell")
            .agg(F.sum("hops").alias("hops"))
            .groupBy(self.grid.block("from_cell").alias("block"))
            .agg(F.expr("min_by(from_cell, struct(-hops, from_cell)) AS hub"))
        )
        pairs = hubs.selectExpr(
            "block AS from_block",
            "hub AS from_cell",
            f"explode(sequence(0, {self.grid.blocks - 1})) AS to_block",
        ).join(hubs.selectExpr("block AS to_block", "hub AS to_cell"), "to_block")
        return self.with_fastest(pairs).selectExpr(
            "from_block",
            "to_block",
            "from_cell AS from_hub",
            "to_cell AS to_hub",
            "seconds",
        )

    def depot_catchments(self, places: DataFrame) -> DataFrame:
        """Assign each cell to the depot with the shortest travel time to it."""
        depots = (
            places.filter("kind = 'depot'")
            .groupBy(self.grid.cell().alias("from_cell"))
            .agg(F.min("place_id").alias("source_id"))
            .dropna()
        )
        catchments = self.router.cells().join(
            self.router.nearest_source(depots), "cell", "left"
        )
        return catchments.selectExpr(
            "cell", "source_id AS place_id", f"cost / {SECOND} AS seconds"
        )

    def isochrone_reach(self) -> DataFrame:
        """Count the other cells reachable from each cell within 2, 5 and 10 minutes."""
        return self.router.reach(REACH_LIMITS)

    def route_load(self, requests: DataFrame) -> DataFrame:
        """Count the requests whose fastest route uses each link, splitting a request evenly across tied routes."""
        trips = assign_request_cells(requests, self.grid).filter("from_cell != to_cell")
        loads = self.router.loads(
            trips.groupBy(*SEGMENT).agg(F.count("*").alias("units"))
        )
        return self.links.join(loads, SEGMENT, "left").selectExpr(
            *SEGMENT, "coalesce(load, 0D) AS route_load"
        )

    def closure_detours(self) -> DataFrame:
        """Return the travel time of the fastest detour around each link."""
        detours = self.router.detours().withColumnRenamed("cost", "detour")
        return self.links.join(detours, SEGMENT, "left").selectExpr(
            *SEGMENT,
            "hops",
            f"cost / {SECOND} AS direct_seconds",
            f"detour / {SECOND} AS detour_seconds",
        )

    def components(self) -> DataFrame:
        """Return the ID (lowest cell ID) and size of each cell's strongly and weakly connected components."""

        def count_cells(component_col: str) -> Column:
            return F.count("*").over(Window.partitionBy(component_col)).cast("int")

        strong = self.router.strong_components().toDF("cell", "strong_id")
        weak = connected_components(self.links.select(*SEGMENT)).selectExpr(
            "int(node) cell", "int(component) weak_id"
        )
        return strong.join(weak, "cell").select(
            "cell",
            "strong_id",
            count_cells("strong_id").alias("strong_size"),
            "weak_id",
            count_cells("weak_id").alias("weak_size"),
        )


def find_fastest_trips_by_hour(
    requests: DataFrame, hops: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return each request's minimum travel time, using the weekly time table's link costs for its departure hour."""
    profiles = materialize(segment_profiles(hops))
    links = hourly_entries(profiles).selectExpr(
        *SEGMENT, "week_hour AS layer", "seconds AS cost"
    )
    router = select_router(links, profiles.count(), grid, HOURS_PER_WEEK)
    trips = assign_request_cells(requests, grid).select(
        "request_id", hour_of_week("depart_at").alias("layer"), *SEGMENT
    )
    trips = materialize(trips.dropna())
    routes = router.cheapest(trips.drop("request_id").distinct())
    return lookup_join(trips, routes, ["layer", *SEGMENT], "left").select(
        "request_id", day_hour("layer"), F.col("cost").alias("seconds")
    )
