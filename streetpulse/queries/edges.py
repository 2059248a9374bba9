"""Core batch queries: grid points, nearest points, paths, weighted edges and their averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.jobs import csv_jobs, tables
from streetpulse.jobs.edge_loads import IncrementalEdgeLoader, list_received_weeks
from streetpulse.operators import cities, edges, feeds, messages
from streetpulse.operators.pings import assign_points, valid_pings
from streetpulse.plans.scratch import scratch_path
from streetpulse.queries import inputs
from streetpulse.sources.tables import read_table
from streetpulse.sources.topics import HOME_TOPIC, RESULT_SUFFIX
from streetpulse.spatial import nearest
from streetpulse.spatial.place_graph import build_place_graph


def grid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the labelled grid points for every configured city."""
    return cities.grid_points(
        cities.build_city_layouts(read_table(spark, folder, "city_grids"))
    )


def assign_point(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid ping its nearest point on the default grid and its hour of the week."""
    return assign_points(inputs.pings(spark, folder))


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest place to each valid ping."""
    return nearest.find_nearest_place(
        valid_pings(inputs.pings(spark, folder)), read_table(spark, folder, "places")
    )


def driver_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's ordered list of grid points per hour of the week."""
    return edges.driver_paths(inputs.pings(spark, folder))


def point_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dwell time per driver, grid point and hour of the week."""
    return edges.point_weights(inputs.pings(spark, folder))


def driver_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build each driver's weighted edges between grid points."""
    return edges.driver_edges(inputs.pings(spark, folder))


def edge_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the archive's edges as keyed JSON messages to backfill a new result topic without a stream replay."""
    encoded = messages.encode_edges(driver_edges(spark, folder), messages.segment_key())
    return encoded.select(
        F.lit(HOME_TOPIC + RESULT_SUFFIX).alias("topic"), "msg_key", "msg_value"
    )


def route_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each planned route's point labels to weighted edges in the same format as driver edges."""
    routes = read_table(spark, folder, "planned_routes").dropDuplicates(["route_id"])
    return edges.path_edges(routes, "route_id", "point_labels")


def csv_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build each driver's weighted edges from the CSV files."""
    return csv_jobs.build_edges_from_csv(
        read_table(spark, folder, "ping_lines"), scratch_path(spark, "bad-lines")
    )


def edge_average(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the traffic graph: the mean edge weight per hour of the week and segment."""
    output_path = scratch_path(spark, "traffic-graph")
    quarantine_path = scratch_path(spark, "invalid-pings")
    return tables.write_traffic_graph(
        inputs.pings(spark, folder), output_path, quarantine_path
    )


def place_edge_average(spark: SparkSession, folder: str) -> DataFrame:
    """Build the traffic graph between places, which match the street network better than grid points do."""
    return build_place_graph(
        inputs.pings(spark, folder), read_table(spark, folder, "places")
    )


def merge_edge_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load pings into an empty edge table, one week at a time, and return the table."""
    pings = inputs.pings(spark, folder)
    loader = IncrementalEdgeLoader(spark, scratch_path(spark, "edge-loads"))
    for week_start in list_received_weeks(pings):
        loader.apply(pings, week_start)
    return loader.read()


def edge_weight_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recomputed edge weights with previously published weights, per segment."""
    feed = read_table(spark, folder, "edge_feed").filter(
        F.col("topic") == HOME_TOPIC + RESULT_SUFFIX
    )
    return feeds.weight_drift(
        feeds.published_weights(messages.audit_edge_messages(feed)),
        driver_edges(spark, folder),
    )
