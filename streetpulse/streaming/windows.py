"""Watermark-based streaming jobs: ping deduplication, windowed block density and trip sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetpulse.functions.clock import SECOND
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import (
    ALLOWED_DELAY,
    PING_ORDER,
    pings_in_cells,
    timely_pings,
)
from streetpulse.operators.tracks import TRIP_GAP_SECONDS, ordered_cell_struct
from streetpulse.sources.stored import StoredTable
from streetpulse.streaming.job import StateStoreJob

_DELAY_SECONDS = ALLOWED_DELAY // SECOND
_DEDUP_BUCKETS = 1024
_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class DeduplicatePingsJob(StateStoreJob):
    """Deduplicates on-time pings, evicting a ping's state once no on-time duplicate can arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, self.path("pings"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate on a salted key first, to spread a heavily duplicated ping across many tasks."""
        dedup_keys = ["driver_id", "event_time", "lat", "lng"]
        # Spark drops rows that fall exactly on the watermark, so add one second to the delay.
        return (
            timely_pings(stream)
            .select(
                *dedup_keys,
                F.pmod(F.hash("ping_id"), F.lit(_DEDUP_BUCKETS)).alias("lane"),
            )
            .withWatermark("event_time", f"{_DELAY_SECONDS + 1} seconds")
            .dropDuplicates([*dedup_keys, "lane"])
            .drop("lane")
            .dropDuplicates(dedup_keys)
        )


class BlockDensityJob(StateStoreJob):
    """Appends ping and distinct driver counts per block as each sliding window closes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = DEFAULT_GRID,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self.grid = grid
        self.length = length
        self.slide = slide
        self.table = StoredTable(spark, self.path("density"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Pre-aggregate by driver, so state holds one small row per driver instead of a set of drivers per block."""
        return (
            pings_in_cells(timely_pings(stream), self.grid)
            .withWatermark("event_time", f"{_DELAY_SECONDS} seconds")
            .groupBy(
                F.window("event_time", self.length, self.slide),
                self.grid.block().alias("block"),
                "driver_id",
            )
            .count()
            .groupBy("window", "block")
            .agg(F.sum("count").alias("pings"), F.count("*").alias("drivers"))
            .selectExpr("window.start AS window_start", "block", "pings", "drivers")
        )


class TripsJob(StateStoreJob):
    """Appends each trip once no on-time ping can extend it. Session state holds one small row per trip."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        super().__init__(spark, folder)
        self.grid = grid
        self.table = StoredTable(spark, self.path("trips"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Sessionize pings into trips, scaling event time so that each microsecond becomes a millisecond.

        Spark's watermark has millisecond precision, which would otherwise close some trips too early or too late.
        """
        scaled_time = F.timestamp_millis(F.unix_micros("event_time"))
        return (
            timely_pings(stream)
            .withColumns({"cell": self.grid.cell(), "clock": scaled_time})
            .withWatermark("clock", f"{ALLOWED_DELAY + 1} milliseconds")
            .groupBy(
                "driver_id",
                F.session_window("clock", f"{TRIP_GAP_SECONDS * SECOND} milliseconds"),
            )
            .agg(
                F.min(F.struct(*PING_ORDER)).alias("first"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("pings"),
                F.min(ordered_cell_struct()).alias("origin"),
                F.max(ordered_cell_struct()).alias("destination"),
            )
            .filter("ended_at > first.event_time")
            .selectExpr(
                "first.ping_id AS trip_id",
                "driver_id",
                "first.event_time AS started_at",
                "ended_at",
                "pings",
                "origin.cell AS origin_cell",
                "destination.cell AS destination_cell",
            )
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with map-side session merging, so that a driver with many pings shuffles few rows."""
        conf = stream.sparkSession.conf
        original_value = conf.get(_MERGE_SESSIONS_BEFORE_SHUFFLE)
        conf.set(_MERGE_SESSIONS_BEFORE_SHUFFLE, "true")
        try:
            return super().start(stream, **trigger)
        finally:
            conf.set(_MERGE_SESSIONS_BEFORE_SHUFFLE, original_value)
