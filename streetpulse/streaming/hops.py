"""Live travel times: compute hops from the stream and output them as segment times or slowdown alerts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import MINUTE, SECOND, period_start
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import PING_ORDER
from streetpulse.operators.segments import usual_times
from streetpulse.operators.tracks import (
    MAX_STEP_SECONDS,
    SEGMENT,
    VISIT_START,
    Tracks,
    compute_incremental_hops,
    is_visit_start,
)
from streetpulse.plans.joins import prefilter_by_join_key
from streetpulse.plans.scratch import materialize
from streetpulse.sources.stored import RevisedTable
from streetpulse.streaming.recent import MicroBatch, RecentRowsJob, is_before

TIME_WINDOW = 15 * MINUTE
MIN_ALERT_SECONDS = 30
ALERT_SLOWDOWN_FACTOR = 3

_SEGMENT_WINDOW_KEY = ["window_start", *SEGMENT]


class LiveHopsJob(RecentRowsJob):
    """Recomputes the recent hops of drivers with new pings, since a late ping can change or remove them.

    Before the watermark, state holds only each driver's last ping and the start of its visit, so a car that is
    stationary for days needs just one row.
    """

    def __init__(self, spark: SparkSession, folder: str, grid: Grid) -> None:
        super().__init__(spark, folder)
        self.grid = grid

    def take_in(self, pings: DataFrame, *extra_columns: Column) -> DataFrame:
        null_visit_start = F.lit(None).cast(
            "struct<event_time: timestamp, ping_id: bigint>"
        )
        return pings.select(
            "driver_id",
            *PING_ORDER,
            "lat",
            "lng",
            null_visit_start.alias("visit_start"),
            *extra_columns
        )

    def retain(self, state: DataFrame, watermark: int) -> DataFrame:
        is_final = is_before("event_time", watermark)
        last_final_pings = (
            Tracks(state.filter(is_final), self.grid)
            .pings.groupBy("driver_id")
            .agg(
                F.max(F.struct(*PING_ORDER, "lat", "lng")).alias("last"),
                F.max(F.when(is_visit_start(), F.expr(VISIT_START))).alias(
                    "visit_start"
                ),
            )
            .select("driver_id", "last.*", "visit_start")
            .filter(~is_before("event_time", watermark - MAX_STEP_SECONDS * SECOND))
        )
        return state.filter(~is_final).unionByName(
            last_final_pings, allowMissingColumns=True
        )

    def revise(
        self,
        table: RevisedTable,
        transform: Callable[[DataFrame], DataFrame],
        micro_batch: MicroBatch,
    ) -> DataFrame:
        """Apply ``transform`` to the affected drivers' hops with and without the new pings, then write and return the diff."""
        previous_pings = micro_batch.touched("driver_id")
        outdated = (
            None
            if previous_pings is None
            else transform(compute_incremental_hops(previous_pings, self.grid))
        )
        return table.revise(
            transform(
                compute_incremental_hops(
                    micro_batch.with_new(previous_pings), self.grid
                )
            ),
            outdated,
            micro_batch.batch,
        )


class SegmentTimesJob(LiveHopsJob):
    """Maintains each segment's travel time per 15-minute window."""

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        super().__init__(spark, folder, grid)
        self.hops = RevisedTable(
            spark,
            self.path("hops"),
            [*_SEGMENT_WINDOW_KEY, "hop_id"],
            sort_by=["window_start"],
        )
        self.table = RevisedTable(
            spark,
            self.path("segment_times"),
            _SEGMENT_WINDOW_KEY,
            sort_by=["window_start"],
        )

    def publish(self, micro_batch: MicroBatch) -> None:
        """Update segment times. Individual hops are stored too, because a retracted hop may have been its segment's slowest."""
        key_columns = [
            period_start("entered_at", TIME_WINDOW).alias("window_start"),
            *SEGMENT,
        ]
        changes = self.revise(
            self.hops,
            lambda hops: hops.select(*key_columns, "hop_id", "micros"),
            micro_batch,
        )
        hops, outdated = self.hops.read(), None
        if micro_batch.remembered is not None:
            affected_keys = materialize(changes.select(*_SEGMENT_WINDOW_KEY).distinct())
            hops, outdated = (
                prefilter_by_join_key(df, affected_keys, "window_start").join(
                    affected_keys, _SEGMENT_WINDOW_KEY, "left_semi"
                )
                for df in (hops, self.table.read())
            )
        segment_times = hops.groupBy(*_SEGMENT_WINDOW_KEY).agg(
            F.count("*").alias("hops"),
            (F.sum("micros") / F.count("*") / SECOND).alias("mean_seconds"),
            (F.max("micros") / SECOND).alias("max_seconds"),
        )
        self.table.revise(segment_times, outdated, micro_batch.batch)

    def result(self) -> DataFrame:
        return self.table.read()


class SlowdownAlertJob(LiveHopsJob):
    """Raises an alert for each hop that takes far longer than its segment's baseline travel time in ``history``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        grid: Grid = DEFAULT_GRID,
    ) -> None:
        super().__init__(spark, folder, grid)
        self.table = RevisedTable(spark, self.path("alerts"), ["hop_id"])
        self.usual_times = materialize(
            usual_times(materialize(history.select(*SEGMENT, "hop_id", "micros")))
        )

    def publish(self, micro_batch: MicroBatch) -> None:
        self.revise(self.table, self._alerts, micro_batch)

    def _alerts(self, hops: DataFrame) -> DataFrame:
        return (
            hops.filter(F.col("seconds") >= MIN_ALERT_SECONDS)
            .join(self.usual_times, SEGMENT)
            .filter(F.col("micros") > ALERT_SLOWDOWN_FACTOR * F.col("usual_micros"))
            .withColumn("usual_seconds", F.col("usual_micros") / SECOND)
            .select(
                "hop_id",
                "driver_id",
                *SEGMENT,
                "entered_at",
                "seconds",
                "usual_seconds"
            )
        )

    def result(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self.table.read()
