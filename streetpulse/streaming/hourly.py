"""Edges per driver and hourly window. Unlike a recurring hour of the week, a window closes, so state stays bounded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOUR, period_start
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.edges import average_weights, add_edge_labels, weighted_edges
from streetpulse.operators.pings import PING_ORDER, snap_to_grid
from streetpulse.sources.stored import KeyedTable, StoredTable
from streetpulse.streaming.recent import MicroBatch, RecentRowsJob

HOURLY_GROUP_KEY = ["driver_id", "hour_start", "week_hour"]


class _OpenHoursJob(RecentRowsJob):
    """Keeps snapped pings in state until the watermark closes their hourly window."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid) -> None:
        super().__init__(spark, folder)
        self.grid = grid

    def take_in(self, pings: DataFrame) -> DataFrame:
        snapped = snap_to_grid(pings, self.grid).withColumn(
            "hour_start", period_start("event_time", HOUR)
        )
        return snapped.select(*HOURLY_GROUP_KEY, *PING_ORDER, "point")

    def retain(self, state: DataFrame, watermark: int) -> DataFrame:
        return state.filter(~_is_closed(watermark))


class HourlyEdgesJob(_OpenHoursJob):
    """Rewrites all edges for a driver and hour whenever that group receives on-time pings."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        super().__init__(spark, folder, grid)
        # New pings never shorten a group's edge list, so upserting by edge number replaces the whole list.
        self.table = KeyedTable(
            spark, self.path("edges"), ["driver_id", "hour_start", "edge_no"]
        )

    def publish(self, micro_batch: MicroBatch) -> None:
        edges = add_edge_labels(
            weighted_edges(
                micro_batch.with_new(micro_batch.touched(*HOURLY_GROUP_KEY)),
                HOURLY_GROUP_KEY,
                PING_ORDER,
            )
        )
        self.table.merge(
            edges.select(*self.table.keys, "day_hour", "p1", "p2", "edge"),
            micro_batch.batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyAverageJob(_OpenHoursJob):
    """Appends each hourly window's average edge weights once, in the batch that closes the window."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        super().__init__(spark, folder, grid)
        self.table = StoredTable(spark, self.path("averages"))

    def publish(self, micro_batch: MicroBatch) -> None:
        if micro_batch.ends_an_hour:
            closed_hour_pings = micro_batch.with_new(micro_batch.remembered).filter(
                _is_closed(micro_batch.horizon)
            )
            averages = average_weights(
                weighted_edges(closed_hour_pings, HOURLY_GROUP_KEY, PING_ORDER),
                ["hour_start", "week_hour"],
            )
            self.table.append(
                averages.select(
                    "hour_start", "p1", "p2", "edge_on_avg", "edges", "msg_key"
                ),
                micro_batch.batch,
            )

    def result(self) -> DataFrame:
        return self.table.read()


def _is_closed(watermark: int) -> Column:
    return F.unix_micros("hour_start") + HOUR <= watermark
