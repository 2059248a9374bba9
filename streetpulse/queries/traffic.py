"""Traffic queries: travel times, volumes, congestion, incidents and network topology."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.graph import districts, jams, rank
from streetpulse.jobs import tables
from streetpulse.operators import flows, segments, summaries
from streetpulse.plans.scratch import scratch_path
from streetpulse.queries import inputs


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and p90 travel time per segment and hour of the week."""
    return segments.travel_times(inputs.hops(spark, folder))


def weekly_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a travel time for every known segment in all 168 hours of the week."""
    return tables.write_time_table(
        inputs.pings(spark, folder), scratch_path(spark, "time-table")
    )


def weekly_segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's volume and travel time week over week."""
    return segments.weekly_trend(inputs.hops(spark, folder))


def congestion_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of observed to free-flow travel time per block and hour of the week."""
    return segments.congestion_index(inputs.hops(spark, folder))


def worst_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten segments by total delay for each hour of the week."""
    return segments.worst_bottlenecks(inputs.hops(spark, folder))


def traffic_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the hours in which a segment's travel time far exceeded its baseline."""
    return segments.incidents(inputs.hops(spark, folder))


def jam_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spatially and temporally adjacent incidents into traffic jams."""
    return jams.find_jam_clusters(traffic_incidents(spark, folder))


def driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's travel times with those of other drivers on the same segments at the same hour."""
    return segments.driver_pace(inputs.hops(spark, folder))


def traffic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count pings and distinct drivers per cell and hour of the week, with all subtotals."""
    return flows.traffic_heatmap(inputs.pings(spark, folder))


def speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total distance and mean speed per block and hour of the week."""
    return flows.speed_profile(inputs.tracks(spark, folder))


def turn_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute turn probabilities at each cell, conditional on the previous cell."""
    return flows.turn_shares(inputs.tracks(spark, folder))


def frequent_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 eight-cell corridors by distinct driver count."""
    return flows.frequent_corridors(inputs.tracks(spark, folder))


def origin_destination_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trip counts and durations by origin block, destination block and hour of the day."""
    return flows.origin_destination_matrix(inputs.tracks(spark, folder))


def approx_cell_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct drivers per cell, weekly and overall, from persisted daily sketches."""
    sketches = tables.write_driver_sketches(
        inputs.pings(spark, folder), scratch_path(spark, "driver-sketches")
    )
    return summaries.drivers_per_period(sketches)


def approx_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each segment's travel time over the full history."""
    return summaries.time_quantiles(inputs.hops(spark, folder))


def approx_busiest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Find the segments with the largest share of each hour's traffic (heavy hitters) in bounded memory."""
    return summaries.busiest_segments(inputs.hops(spark, folder))


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the travel graph's connected components, which reveal disconnected areas and one-way dead ends."""
    return inputs.travel_graph(spark, folder).components()


def cell_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cells by their PageRank in the travel graph."""
    return rank.compute_cell_pagerank(inputs.travel_graph(spark, folder).links)


def traffic_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect districts: communities in the travel graph whose traffic is mostly internal."""
    return districts.detect_traffic_districts(inputs.travel_graph(spark, folder).links)
