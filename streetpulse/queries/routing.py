"""Travel time queries: planned routes, trip requests and reachability in the travel graph."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.graph import travel
from streetpulse.operators import edges, requests, routes
from streetpulse.queries import inputs
from streetpulse.sources.tables import read_table


def route_eta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each planned route's travel time, accounting for the hour changing en route."""
    return routes.route_eta(
        read_table(spark, folder, "planned_routes"), inputs.hops(spark, folder)
    )


def route_eta_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each planned route's travel time from the latest measurements as of its departure."""
    return routes.route_eta_as_of(
        read_table(spark, folder, "planned_routes"), inputs.hops(spark, folder)
    )


def trip_time_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each request's travel time from historical trips through both its origin and destination."""
    return requests.trip_time_from_history(
        read_table(spark, folder, "trip_requests"), inputs.tracks(spark, folder)
    )


def fastest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find each request's fastest path through the graph of measured travel times."""
    return inputs.travel_graph(spark, folder).fastest_trips(
        read_table(spark, folder, "trip_requests")
    )


def fastest_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find each request's shortest travel time given the traffic for its weekday and hour."""
    return travel.find_fastest_trips_by_hour(
        read_table(spark, folder, "trip_requests"), inputs.hops(spark, folder)
    )


def eta_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the travel graph as of the cut-off against the durations of later requests."""
    graph = travel.TravelGraph.from_hops(inputs.hops_before_cut_off(spark, folder))
    return graph.backtest(inputs.requests_since_cut_off(spark, folder))


def edge_weight_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same backtest as ``eta_backtest`` on a graph of the published, count-based edge weights."""
    graph = travel.TravelGraph.from_edges(
        edges.weekly_edges(inputs.pings_before_cut_off(spark, folder))
    )
    return graph.backtest(inputs.requests_since_cut_off(spark, folder))


def block_time_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time between every pair of blocks."""
    return inputs.travel_graph(spark, folder).block_time_matrix()


def depot_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Find the depot with the shortest travel time to each cell."""
    return inputs.travel_graph(spark, folder).depot_catchments(
        read_table(spark, folder, "places")
    )


def isochrone_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the city is reachable from each cell within 2, 5 and 10 minutes."""
    return inputs.travel_graph(spark, folder).isochrone_reach()


def segment_route_load(spark: SparkSession, folder: str) -> DataFrame:
    """For each segment, count the requests whose fastest path uses it."""
    return inputs.travel_graph(spark, folder).route_load(
        read_table(spark, folder, "trip_requests")
    )


def closure_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the detour time for each segment if it is closed."""
    return inputs.travel_graph(spark, folder).closure_detours()
