"""Commands that run a streaming job."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetpulse.cli.options import KAFKA_SCHEME, Command, open_topics
from streetpulse.operators.cities import build_city_layouts, build_single_city_layout
from streetpulse.operators.messages import (
    as_ping_table,
    decode_pings,
    driver_segment_key,
    segment_key,
)
from streetpulse.operators.tracks import Tracks
from streetpulse.sources.schemas import PINGS, TRIP_REQUESTS
from streetpulse.sources.stored import read_parquet
from streetpulse.sources.tables import ALL_FILES, stream_files
from streetpulse.sources.topics import RESULT_SUFFIX, FolderTopics
from streetpulse.streaming.arrival import ArrivalOrderJob
from streetpulse.streaming.edge_feed import EdgeAverageJob, EdgeLookupJob
from streetpulse.streaming.edge_messages import EdgeMessageJob, report_invalid_cities
from streetpulse.streaming.hops import SegmentTimesJob, SlowdownAlertJob
from streetpulse.streaming.hourly import HourlyAverageJob, HourlyEdgesJob
from streetpulse.streaming.job import StreamJob, wait_for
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

_CONSUMER_OPTIONS = (
    "--source --max-messages --max-files --kafka-option --state --every --once"
)
_PING_OPTIONS = f"{_CONSUMER_OPTIONS} --topic --ping-files"


class _StreamRunner:
    """Run a command's streaming queries: the main job and any upstream jobs that sort file-based input."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args
        self._started: list[StreamingQuery] = []

    def pings(self) -> DataFrame:
        """Return a stream of typed pings in arrival order."""
        spark, args = self.spark, self.args
        if args.ping_files:
            return self._in_order(
                stream_files(spark, args.ping_files, PINGS, ALL_FILES), "received_at"
            )
        if args.source.startswith(KAFKA_SCHEME):
            return as_ping_table(
                decode_pings(
                    open_topics(args.source, args).subscribe(spark, [args.topic])
                )
            )
        messages = FolderTopics(args.source, ALL_FILES).subscribe(spark, [args.topic])
        return self._in_order(as_ping_table(decode_pings(messages)), "received_at")

    def requests(self) -> DataFrame:
        """Return a stream of trip requests in departure order."""
        return self._in_order(
            stream_files(self.spark, self.args.requests, TRIP_REQUESTS, ALL_FILES),
            "depart_at",
        )

    def run(self, job: StreamJob, stream: DataFrame) -> None:
        self._start(job, stream)
        wait_for(*self._started)

    def _in_order(self, file_stream: DataFrame, time_col: str) -> DataFrame:
        job = ArrivalOrderJob(self.spark, f"{self.args.state}/by_{time_col}", time_col)
        self._start(job, file_stream)
        return job.ordered(file_stream, self.args.max_files)

    def _start(self, job: StreamJob, stream: DataFrame) -> None:
        if self.args.once:
            job.catch_up(stream)
        else:
            self._started.append(job.start(stream, processingTime=self.args.every))


def _run_edges(spark: SparkSession, args: Namespace) -> None:
    """Run the main job: compute weighted edges from location topics and publish them."""
    if args.cities:
        settings = read_parquet(spark, args.cities)
        report_invalid_cities(settings)
        cities = build_city_layouts(settings)
    else:
        cities = build_single_city_layout(spark, args.topic, args.grid)
    key_fn = driver_segment_key if args.key_with_driver else segment_key
    job = EdgeMessageJob(
        spark, args.state, cities, open_topics(args.sink, args), key_fn
    )
    _StreamRunner(spark, args).run(job, job.subscribe(open_topics(args.source, args)))


def _run_topic_job(
    job: type[StreamJob], reads_results: bool, spark: SparkSession, args: Namespace
) -> None:
    messages = open_topics(args.source, args).subscribe(spark, args.topics)
    if args.topics is None:
        messages = messages.filter(
            F.col("topic").endswith(RESULT_SUFFIX) == reads_results
        )
    _StreamRunner(spark, args).run(job(spark, args.state), messages)


def _run_grid_job(job: type[StreamJob], spark: SparkSession, args: Namespace) -> None:
    runner = _StreamRunner(spark, args)
    runner.run(job(spark, args.state, args.grid), runner.pings())


def _run_drop_resends(spark: SparkSession, args: Namespace) -> None:
    runner = _StreamRunner(spark, args)
    runner.run(DeduplicatePingsJob(spark, args.state), runner.pings())


def _run_slowdown_alerts(spark: SparkSession, args: Namespace) -> None:
    runner = _StreamRunner(spark, args)
    history = Tracks(read_parquet(spark, args.history), args.grid).hops()
    runner.run(SlowdownAlertJob(spark, args.state, history, args.grid), runner.pings())


def _run_request_traffic(spark: SparkSession, args: Namespace) -> None:
    runner = _StreamRunner(spark, args)
    merged_stream = merge_requests_and_pings(
        runner.requests(), runner.pings(), args.grid
    )
    runner.run(RequestTrafficJob(spark, args.state), merged_stream)


def _run_trip_estimates(spark: SparkSession, args: Namespace) -> None:
    runner = _StreamRunner(spark, args)
    job = TripEstimatesJob(spark, args.state, args.grid)
    runner.run(
        job, merge_trip_requests_and_pings(runner.requests(), runner.pings(), args.grid)
    )
    if args.finish:
        job.finish()


def _make_topic_command(
    name: str, job: type[StreamJob], reads_results: bool
) -> Command:
    return Command(
        name,
        partial(_run_topic_job, job, reads_results),
        f"{_CONSUMER_OPTIONS} --topics",
        job,
    )


def _make_grid_command(name: str, job: type[StreamJob]) -> Command:
    return Command(name, partial(_run_grid_job, job), f"{_PING_OPTIONS} --grid", job)


COMMANDS = (
    Command(
        "edges",
        _run_edges,
        f"{_CONSUMER_OPTIONS} --sink --topic --grid --cities --key-with-driver",
    ),
    _make_topic_command("archive", ArchiveJob, reads_results=False),
    _make_topic_command("positions", DriverPositionsJob, reads_results=False),
    _make_topic_command("edge-lookup", EdgeLookupJob, reads_results=True),
    _make_topic_command("edge-feed-average", EdgeAverageJob, reads_results=True),
    _make_grid_command("hourly-edges", HourlyEdgesJob),
    _make_grid_command("hourly-average", HourlyAverageJob),
    _make_grid_command("block-density", BlockDensityJob),
    _make_grid_command("trips", TripsJob),
    _make_grid_command("segment-times", SegmentTimesJob),
    Command("drop-resends", _run_drop_resends, _PING_OPTIONS, DeduplicatePingsJob),
    Command(
        "slowdown-alerts",
        _run_slowdown_alerts,
        f"{_PING_OPTIONS} --history --grid",
        SlowdownAlertJob,
    ),
    Command(
        "request-traffic",
        _run_request_traffic,
        f"{_PING_OPTIONS} --requests --grid",
        RequestTrafficJob,
    ),
    Command(
        "trip-estimates",
        _run_trip_estimates,
        f"{_PING_OPTIONS} --requests --grid --finish",
        TripEstimatesJob,
    ),
)
