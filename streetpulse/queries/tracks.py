"""Vehicle track queries: steps, cell visits, hops, trips, stops and ping data quality."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.functions.clock import day_hour
from streetpulse.jobs import tables
from streetpulse.operators import cities, cleaning, messages, quality, summaries
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.scratch import scratch_path
from streetpulse.queries import inputs
from streetpulse.sources.tables import read_table
from streetpulse.spatial import (
    hotspots,
    matching,
    shared_ids,
    similar,
    simplify,
    street_map,
)


def ping_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time and distance between each driver's consecutive pings, with a plausibility flag."""
    return inputs.tracks(spark, folder).steps()


def cell_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle visit to a grid cell, with its entry and last-seen times."""
    return inputs.tracks(spark, folder).visits()


def segment_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell-to-cell transition, with its travel time in seconds."""
    hops = inputs.hops(spark, folder)
    return hops.select(
        "hop_id",
        "next_visit_id",
        "driver_id",
        *SEGMENT,
        "entered_at",
        day_hour(),
        "seconds"
    )


def driver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's trips, with origin, destination, duration and distance."""
    return inputs.tracks(spark, folder).trips()


def driver_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Detect multi-minute stops, which inflate edge weights without indicating congestion."""
    return inputs.tracks(spark, folder).stops()


def stop_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stops by density to identify taxi stands and waiting areas."""
    return hotspots.stop_hotspots(driver_stops(spark, folder))


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return each ping's validation result."""
    output_path = scratch_path(spark, "clean-pings")
    quarantine_path = scratch_path(spark, "dropped-pings")
    return tables.write_clean_tracks(
        inputs.pings(spark, folder), output_path, quarantine_path
    ).select("ping_id", "verdict")


def split_shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a track ID to each valid ping to distinguish vehicles that share a driver ID."""
    return shared_ids.split_shared_ids(inputs.pings(spark, folder)).select(
        "ping_id", "driver_id", "track_id"
    )


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the cleaned tracks at fixed five-second intervals."""
    return cleaning.resample_tracks(inputs.pings(spark, folder))


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce tracks to the pings needed to reconstruct every cleaned position to within 25 metres."""
    return simplify.simplify_tracks(inputs.pings(spark, folder))


def similar_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Match each trip to another that covers nearly the same cells, to compare their durations."""
    return similar.find_similar_trips(inputs.tracks(spark, folder))


def match_tracks_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Map-match each trip to its most likely contiguous path of cells."""
    return matching.match_tracks(inputs.pings(spark, folder))


def infer_street_map(spark: SparkSession, folder: str) -> DataFrame:
    """Infer street centreline segments, junctions and one-way restrictions."""
    return street_map.infer_street_map(inputs.tracks(spark, folder))


def sample_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tracks of a deterministic 10% driver sample, and report whether each driver was sampled."""
    pings = inputs.pings(spark, folder)
    tables.write_driver_sample(pings, scratch_path(spark, "driver-sample"))
    return summaries.sample_report(pings)


def driver_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-driver quality metrics that indicate irregular reporting, invalid data or a shared ID."""
    return quality.driver_feed_quality(inputs.pings(spark, folder))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ping arrival delays per day, including how many exceed the two-hour allowed lateness."""
    return quality.arrival_delays(inputs.pings(spark, folder))


def city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each city's traffic falls inside its boundary but outside its grid."""
    pings = messages.decode_pings(read_table(spark, folder, "ping_messages"))
    return cities.compute_city_coverage(pings, read_table(spark, folder, "city_grids"))


def grid_resolution_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five grid resolutions by snapping error and sparsity of observations per segment."""
    return quality.grid_resolution_sweep(inputs.tracks(spark, folder))
