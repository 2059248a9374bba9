"""Streaming queries. Each runs a job to the end of a stored table and returns the output written so far."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.functions.grid import DEFAULT_GRID
from streetpulse.operators.cities import build_city_layouts, build_single_city_layout
from streetpulse.operators.edges import EDGE_COLUMNS
from streetpulse.plans.scratch import scratch_path
from streetpulse.queries import inputs
from streetpulse.sources.tables import (
    read_table,
    estimate_replay_batches,
    replay_in_order,
    table_path,
)
from streetpulse.sources.topics import HOME_TOPIC, FolderTopics
from streetpulse.streaming.edge_feed import EdgeAverageJob, EdgeLookupJob
from streetpulse.streaming.edge_messages import (
    EdgeMessageJob,
    get_latest_publications,
    report_invalid_cities,
)
from streetpulse.streaming.hops import SegmentTimesJob, SlowdownAlertJob
from streetpulse.streaming.hourly import HourlyAverageJob, HourlyEdgesJob
from streetpulse.streaming.landing import ArchiveJob, DriverPositionsJob
from streetpulse.streaming.request_traffic import (
    RequestTrafficJob,
    merge_requests_and_pings,
)
from streetpulse.streaming.trip_estimates import (
    TripEstimatesJob,
    merge_trip_requests_and_pings,
)
from streetpulse.streaming.windows import BlockDensityJob, DeduplicatePingsJob, TripsJob


def stream_edge_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``EdgeMessageJob`` on the home topic and return the latest published message for each edge."""
    published = _publish_edges(
        spark, folder, build_single_city_layout(spark, HOME_TOPIC, DEFAULT_GRID)
    )
    return published.selectExpr(
        "topic", "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def multi_city_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``EdgeMessageJob`` for every configured city and return the final edges with their result topics."""
    city_grids = read_table(spark, folder, "city_grids")
    report_invalid_cities(city_grids)
    published = _publish_edges(spark, folder, build_city_layouts(city_grids))
    return published.selectExpr("city", *EDGE_COLUMNS, "topic AS result_topic")


def archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all location topics into a deduplicated, date-partitioned ping table and return its summary."""
    job = ArchiveJob(spark, scratch_path(spark, "archive"))
    return job.catch_up(_stream_messages(spark, folder, "ping_messages")).summary()


def stream_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's latest position."""
    job = DriverPositionsJob(spark, scratch_path(spark, "positions"))
    return job.catch_up(_stream_messages(spark, folder, "ping_messages")).result()


def stream_edge_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the result topic into a lookup table with the latest message per key."""
    job = EdgeLookupJob(spark, scratch_path(spark, "edge-lookup"))
    return job.catch_up(_stream_messages(spark, folder, "edge_feed")).result()


def stream_edge_feed_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average the published weights across drivers, deduplicating republished edges."""
    job = EdgeAverageJob(spark, scratch_path(spark, "feed-average"))
    return job.catch_up(_stream_messages(spark, folder, "edge_feed")).result()


def stream_hourly_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build edges per driver and clock hour from pings that arrive at most two hours late."""
    return (
        HourlyEdgesJob(spark, scratch_path(spark, "hourly-edges"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_edge_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average the edge weights in each closed hourly window."""
    return (
        HourlyAverageJob(spark, scratch_path(spark, "hourly-average"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated pings that arrived within the allowed lateness."""
    return (
        DeduplicatePingsJob(spark, scratch_path(spark, "distinct-pings"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_block_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count pings and drivers per block in each closed ten-minute window."""
    return (
        BlockDensityJob(spark, scratch_path(spark, "block-density"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that have been finalised after driver inactivity."""
    return (
        TripsJob(spark, scratch_path(spark, "trips"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_segment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each segment's travel time per 15-minute window."""
    return (
        SegmentTimesJob(spark, scratch_path(spark, "segment-times"))
        .catch_up(_replay_pings(spark, folder))
        .result()
    )


def stream_slowdown_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hops after the cut-off that took far longer than the baseline from before it."""
    pings_since_cut_off = inputs.pings(spark, folder).filter(
        ~inputs.before_cut_off("received_at")
    )
    job = SlowdownAlertJob(
        spark, scratch_path(spark, "alerts"), inputs.hops_before_cut_off(spark, folder)
    )
    return job.catch_up(
        replay_in_order(
            pings_since_cut_off, "received_at", _get_batch_count(spark, folder)
        )
    ).result()


def stream_request_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drivers seen near each request's origin in the preceding ten minutes."""
    job = RequestTrafficJob(spark, scratch_path(spark, "request-traffic"))
    return job.catch_up(
        merge_requests_and_pings(
            _replay_requests(spark, folder), _replay_pings(spark, folder)
        )
    ).result()


def stream_trip_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each request's shortest travel time from pings received by the start of its 15-minute window."""
    job = TripEstimatesJob(spark, scratch_path(spark, "trip-estimates"))
    return (
        job.catch_up(
            merge_trip_requests_and_pings(
                _replay_requests(spark, folder), _replay_pings(spark, folder)
            )
        )
        .finish()
        .result()
    )


def _publish_edges(spark: SparkSession, folder: str, cities: DataFrame) -> DataFrame:
    sink = FolderTopics(scratch_path(spark, "result-topics"))
    job = EdgeMessageJob(spark, scratch_path(spark, "edge-job"), cities, sink)
    job.catch_up(job.subscribe(FolderTopics(table_path(folder, "ping_messages"))))
    return get_latest_publications(sink.sent(spark))


def _stream_messages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return FolderTopics(table_path(folder, table)).subscribe(spark)


def _replay_pings(spark: SparkSession, folder: str) -> DataFrame:
    return replay_in_order(
        inputs.pings(spark, folder), "received_at", _get_batch_count(spark, folder)
    )


def _replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    return replay_in_order(
        read_table(spark, folder, "trip_requests"),
        "depart_at",
        _get_batch_count(spark, folder),
    )


def _get_batch_count(spark: SparkSession, folder: str) -> int:
    return estimate_replay_batches(spark, table_path(folder, "pings"))
