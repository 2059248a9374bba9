"""Streaming trip estimates, computed from the travel graph as of each request's departure."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import period_index
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.travel import TRIP_STATUS_SQL, select_router
from streetpulse.operators.hop_history import (
    QUARTER,
    compute_hop_deltas,
    links_by_layer,
    next_quarter_hour,
    aggregate_deltas,
)
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize, passing_scratch
from streetpulse.sources.stored import StoredTable
from streetpulse.streaming.hops import LiveHopsJob
from streetpulse.streaming.recent import INITIAL_WATERMARK, MicroBatch


def merge_trip_requests_and_pings(
    requests: DataFrame, pings: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Union requests (in departure order) and pings (in arrival order) into the input of ``TripEstimatesJob``."""
    trip = F.struct(
        "request_id",
        period_index("depart_at", QUARTER).alias("quarter"),
        grid.cell("from_lat", "from_lng").alias("from_cell"),
        grid.cell("to_lat", "to_lng").alias("to_cell"),
    )
    trips = requests.dropna(subset="depart_at").select(trip.alias("trip"))
    return pings.select(F.struct("*").alias("ping")).unionByName(
        trips, allowMissingColumns=True
    )


class _StreamProgress(NamedTuple):
    """The latest quarter-hour index seen on each input stream."""

    pings: int = INITIAL_WATERMARK
    requests: int = INITIAL_WATERMARK

    @property
    def first_open(self) -> int:
        """The earliest quarter hour that can still have pending or future requests."""
        return min(self.pings + 1, self.requests)


class TripEstimatesJob(LiveHopsJob):
    """Maintains the travel graph and answers each trip request once, as of its departure quarter hour.

    Requests are buffered until the ping stream reaches their quarter, and the hop deltas in ``ledger`` are compacted
    only after the request stream has passed their quarter. Results therefore do not depend on which stream is ahead.
    Late requests, which arrive after those of a later quarter, are stored in ``overtaken_requests``.

    In ``answers`` and ``progress``, batch n is written as version 2n, reserving 2n + 1 for a subsequent ``finish``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid = DEFAULT_GRID
    ) -> None:
        super().__init__(spark, folder, grid)
        self.ledger = StoredTable(spark, self.path("ledger"))
        self.requests = StoredTable(spark, self.path("requests"), sort_by=["quarter"])
        self.overtaken_requests = StoredTable(spark, self.path("overtaken_requests"))
        self.answers = StoredTable(spark, self.path("answers"))
        self.progress = StoredTable(spark, self.path("progress"))
        self._before = _StreamProgress()

    def take_in(self, pings: DataFrame) -> DataFrame:
        return super().take_in(pings, next_quarter_hour("received_at").alias("known"))

    def retain(self, recent_pings: DataFrame, horizon: int) -> DataFrame:
        """Treat a driver's last ping before the horizon as known in every quarter that new pings can still affect."""
        return (
            super()
            .retain(recent_pings, horizon)
            .withColumn("known", F.coalesce("known", next_quarter_hour("event_time")))
        )

    def publish(self, micro_batch: MicroBatch) -> None:
        """Write the batch's hop deltas to the ledger. Once an hour, compact quarters that can no longer be queried."""
        previous_pings = micro_batch.touched("driver_id")
        deltas = compute_hop_deltas(micro_batch.with_new(previous_pings), self.grid)
        if previous_pings is not None:
            deltas = deltas.unionByName(
                compute_hop_deltas(previous_pings, self.grid, sign=-1)
            )
        if previous_pings is not None and micro_batch.ends_an_hour:
            all_deltas = deltas.unionByName(
                self.ledger.read(through=micro_batch.batch - 1)
            )
            quarter = F.greatest("quarter", F.lit(self._before.first_open))
            self.ledger.replace(
                aggregate_deltas(all_deltas.withColumn("quarter", quarter)),
                micro_batch.batch,
            )
        else:
            self.ledger.merge(aggregate_deltas(deltas), micro_batch.batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_progress = self._before = self._progress_after(2 * batch_id - 1)
        quarter_cols = (
            period_index("ping.received_at", QUARTER),
            F.col("trip.quarter"),
        )
        max_quarters = (
            F.greatest(F.max(col), F.lit(prev))
            for col, prev in zip(quarter_cols, prev_progress)
        )
        progress = _StreamProgress(*batch_df.agg(*max_quarters).first())
        super().process(batch_df.filter("ping IS NOT NULL").select("ping.*"), batch_id)
        pending = self._admit(
            batch_df.filter("trip IS NOT NULL").select("trip.*"),
            prev_progress,
            progress,
            batch_id,
        )
        self._answer(pending, progress, 2 * batch_id)

    def finish(self) -> Self:
        """Mark the ping stream as ended and answer all pending requests. The job must be stopped first."""
        progress = self._progress_after(self.progress.last_batch)
        if progress.requests > progress.pings:
            pending = self.requests.read().filter(F.col("quarter") > progress.pings)
            with passing_scratch(self.spark):
                self._answer(
                    pending,
                    progress._replace(pings=progress.requests),
                    self.progress.last_batch + 1,
                )
        return self

    def result(self) -> DataFrame:
        return self.answers.read()

    def _progress_after(self, version: int) -> _StreamProgress:
        return (
            _StreamProgress(*self.progress.read(through=version).first())
            if version >= 0
            else _StreamProgress()
        )

    def _admit(
        self,
        trips: DataFrame,
        prev_progress: _StreamProgress,
        progress: _StreamProgress,
        batch_id: int,
    ) -> DataFrame:
        """Deduplicate and store incoming requests, then return all pending requests."""
        in_order = F.col("quarter") >= prev_progress.requests
        if batch_id == 0 or not trips.filter(~in_order).isEmpty():
            self.overtaken_requests.merge(trips.filter(~in_order), batch_id)
        existing = (
            self.requests.read(through=batch_id - 1) if batch_id > 0 else trips.limit(0)
        )
        new_trips = (
            trips.filter(in_order).distinct().join(existing, "request_id", "left_anti")
        )
        pending = materialize(
            existing.filter(F.col("quarter") > prev_progress.pings).unionByName(
                new_trips
            )
        )
        if progress.first_open > prev_progress.first_open:
            self.requests.replace(
                existing.unionByName(new_trips).filter(
                    F.col("quarter") >= progress.first_open
                ),
                batch_id,
            )
        else:
            self.requests.merge(new_trips, batch_id)
        return pending

    def _answer(
        self, pending: DataFrame, progress: _StreamProgress, version: int
    ) -> None:
        ready = pending.filter(F.col("quarter") <= progress.pings)
        num_layers = ready.select("quarter").distinct().count()
        if num_layers or version == 0:
            self.answers.append(self._estimates(ready, num_layers), version)
        progress_cols = (
            F.lit(quarter).cast("long").alias(stream)
            for stream, quarter in progress._asdict().items()
        )
        self.progress.replace(
            self.spark.range(1, numPartitions=1).select(*progress_cols), version
        )

    def _estimates(self, trips: DataFrame, num_layers: int) -> DataFrame:
        """Estimate travel times, using a separate graph layer for each of the ``num_layers`` requested quarters."""
        ledger = self.ledger.read()
        # The unpartitioned window sees one row per open quarter, regardless of traffic volume.
        preceding_quarters = Window.orderBy("quarter").rowsBetween(
            Window.unboundedPreceding, -1
        )
        quarter_layers = materialize(
            ledger.selectExpr("quarter", "false AS is_asked")
            .union(trips.selectExpr("quarter", "true"))
            .groupBy("quarter")
            .agg(F.max("is_asked").alias("is_asked"))
            .select(
                "quarter",
                F.count_if("is_asked")
                .over(preceding_quarters)
                .cast("int")
                .alias("layer"),
            )
            .filter(F.col("layer") < num_layers)
        )
        links = links_by_layer(ledger.join(quarter_layers, "quarter"), num_layers)
        router = select_router(
            links,
            ledger.select(*SEGMENT).distinct().count(),
            self.grid,
            max(num_layers, 1),
        )
        trips = trips.join(quarter_layers, "quarter")
        join_keys = [*router.layer, *SEGMENT]
        durations = router.cheapest(
            trips.select(*join_keys).dropna().distinct()
        ).withColumnRenamed("cost", "seconds")
        return lookup_join(trips, durations, join_keys, "left").selectExpr(
            "request_id",
            f"timestamp_micros(quarter * {QUARTER}) AS as_of",
            TRIP_STATUS_SQL,
            "seconds",
        )
