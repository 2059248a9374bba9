"""Time-ordered pings per driver, and the movements derived from them.

* A *step* connects two consecutive pings. It is *linked* if its duration and speed are plausible for a car.
* A *visit* is a run of linked pings in one cell.
* A *hop* is a visit connected to the next visit by a linked step; its pair of cells is a *segment*.
* A *trip* is a run of pings with no long time gap, and a *stop* is a run of stationary steps.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND, hour_of_week, micros_between
from streetpulse.functions.geodesy import geodesic_m, short_range_m
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import PING_ORDER, valid_pings
from streetpulse.plans.timeline import Timeline, max_aggregate, min_aggregate, total

MAX_STEP_SECONDS = 60
MAX_SPEED_MPS = 50
TRIP_GAP_SECONDS = 300
STILL_SPEED_MPS = 1
MIN_STOP_SECONDS = 120

SEGMENT = ["from_cell", "to_cell"]

# Use the carried-over visit_start if the visit began earlier; otherwise the visit starts at this ping.
VISIT_START = "coalesce(visit_start, struct(event_time, ping_id))"

_STEP_ENDS = ("prev_lat", "prev_lng", "lat", "lng")


def ordered_cell_struct() -> Column:
    """Return a struct of a ping's sort keys and cell, so that min and max select the first and last non-null cell."""
    return F.when(F.col("cell").isNotNull(), F.struct(*PING_ORDER, "cell"))


def is_visit_start() -> Column:
    """Return a predicate on ``Tracks.pings`` that matches the first ping of a visit or off-grid run."""
    return F.expr("NOT (cell <=> prev_cell AND linked)")


class Tracks:
    """Views over a table's valid pings, ordered per driver. Each view shuffles the pings only once."""

    def __init__(self, pings: DataFrame, grid: Grid = DEFAULT_GRID) -> None:
        self.grid = grid
        self.timeline = Timeline(
            valid_pings(pings).withColumn("cell", grid.cell()),
            ["driver_id"],
            PING_ORDER,
        )

    @cached_property
    def pings(self) -> DataFrame:
        """Every ping with its ``cell`` and the ``seconds``, ``metres`` and ``linked`` flag of its incoming step.

        ``metres`` is accurate over the short distances of linked steps; ``steps`` also measures longer distances.
        """
        return (
            self.timeline.with_previous("ping_id", "event_time", "lat", "lng", "cell")
            .withColumns(
                {
                    "seconds": micros_between("prev_event_time", "event_time") / SECOND,
                    "metres": short_range_m(*_STEP_ENDS),
                }
            )
            .withColumn(
                "linked",
                F.expr(
                    f"coalesce(seconds <= {MAX_STEP_SECONDS} AND metres <= {MAX_SPEED_MPS} * seconds, false)"
                ),
            )
        )

    def steps(self) -> DataFrame:
        """Return one row per step, keyed by the ID of its later ping."""
        return self.pings.filter("prev_ping_id IS NOT NULL").select(
            "ping_id",
            "prev_ping_id",
            "driver_id",
            "seconds",
            geodesic_m(*_STEP_ENDS).alias("metres"),
            "linked",
        )

    def visits(self) -> DataFrame:
        """Return one row per visit, keyed by the ID of its first ping."""
        is_start = is_visit_start()
        visits = self.timeline.runs(
            self.pings.filter("cell IS NOT NULL"),
            is_start,
            visit_id=max_aggregate(F.when(is_start, F.col("ping_id"))),
            cell=max_aggregate("cell"),
            entered_at=min_aggregate("event_time"),
            last_seen_at=max_aggregate("event_time"),
            pings=total(F.lit(1)),
        )
        return visits.select(
            "visit_id",
            "driver_id",
            "cell",
            self.grid.block().alias("block"),
            "entered_at",
            "last_seen_at",
            "pings",
        )

    def arrivals(self) -> DataFrame:
        """Return the first ping of each visit or off-grid run, with ``visit_id`` and ``entered_at``."""
        return self.pings.filter(is_visit_start()).selectExpr(
            "*", "ping_id AS visit_id", "event_time AS entered_at"
        )

    def hops(self, arrivals: DataFrame | None = None) -> DataFrame:
        """Return one row per hop, timed from entering one cell to entering the next, in ``micros`` and ``seconds``.

        Pass adjusted ``arrivals`` to account for visits that started before these pings.
        """
        arrivals = self.arrivals() if arrivals is None else arrivals
        arrivals_with_next = self.timeline.look_around(
            arrivals.withColumn("driven_to", _linked_cell()),
            to_cell=("driven_to", 1),
            next_visit_id=("ping_id", 1),
            left_at=("event_time", 1),
        )
        duration_micros = micros_between("entered_at", "left_at")
        return arrivals_with_next.filter(
            "cell IS NOT NULL AND to_cell IS NOT NULL"
        ).select(
            F.col("visit_id").alias("hop_id"),
            "next_visit_id",
            "driver_id",
            F.col("cell").alias("from_cell"),
            "to_cell",
            "entered_at",
            "left_at",
            hour_of_week("entered_at").alias("week_hour"),
            duration_micros.alias("micros"),
            (duration_micros / SECOND).alias("seconds"),
        )

    def chains(self, num_hops: int) -> DataFrame:
        """Return each run of ``num_hops`` consecutive hops as ``cells`` and ``entered`` arrays, one entry per visit."""
        offsets = range(1, num_hops + 1)
        cells = {f"cell_{offset}": ("driven_to", offset) for offset in offsets}
        times = {f"time_{offset}": ("event_time", offset) for offset in offsets}
        return (
            self.timeline.look_around(
                self.arrivals().withColumn("driven_to", _linked_cell()),
                **cells,
                **times,
            )
            .dropna(subset=["cell", *cells])
            .select(
                "driver_id",
                F.array("cell", *cells).alias("cells"),
                F.array("event_time", *times).alias("entered"),
            )
        )

    def trips(self) -> DataFrame:
        """Return one row per trip with a positive duration, keyed by the ID of its first ping."""
        is_start = _is_trip_start()
        trips = self.timeline.runs(
            self.pings,
            is_start,
            trip_id=max_aggregate(F.when(is_start, F.col("ping_id"))),
            started_at=min_aggregate("event_time"),
            ended_at=max_aggregate("event_time"),
            pings=total(F.lit(1)),
            metres=total(F.expr("if(linked, metres, 0D)")),
            origin=min_aggregate(ordered_cell_struct()),
            destination=max_aggregate(ordered_cell_struct()),
        )
        return trips.filter("ended_at > started_at").select(
            "trip_id",
            "driver_id",
            "started_at",
            "ended_at",
            (micros_between("started_at", "ended_at") / SECOND).alias("seconds"),
            "pings",
            "metres",
            F.col("origin.cell").alias("origin_cell"),
            F.col("destination.cell").alias("destination_cell"),
        )

    def trip_pings(self) -> DataFrame:
        """Return ``pings`` with the ``trip_id`` and ``started_at`` of their run, including zero-duration runs."""
        latest_start = max_aggregate(F.when(_is_trip_start(), F.struct(*PING_ORDER)))
        return (
            self.timeline.running(self.pings, start=latest_start)
            .withColumns(
                {
                    "trip_id": F.col("start.ping_id"),
                    "started_at": F.col("start.event_time"),
                }
            )
            .drop("start")
        )

    def stops(self) -> DataFrame:
        """Return one row per stop, keyed by the ID of its first ping, with the mean coordinates of its pings."""
        pings = self.pings.withColumn(
            "moved", ~F.expr(f"linked AND metres <= {STILL_SPEED_MPS} * seconds")
        )
        has_moved = F.col("moved")
        # Most pings have movement both before and after. Drop them early, as a single-ping run is never a stop.
        is_in_transit = has_moved & F.lead("moved", default=False).over(
            self.timeline.slice_window()
        )
        runs = self.timeline.runs(
            pings.withColumn("passes", is_in_transit).filter("NOT passes"),
            has_moved,
            stop_id=max_aggregate(F.when(has_moved, F.col("ping_id"))),
            started_at=min_aggregate("event_time"),
            ended_at=max_aggregate("event_time"),
            pings=total(F.lit(1)),
            lat=total("lat"),
            lng=total("lng"),
        )
        return runs.filter(
            micros_between("started_at", "ended_at") >= MIN_STOP_SECONDS * SECOND
        ).selectExpr(
            "stop_id",
            "driver_id",
            "started_at",
            "ended_at",
            "pings",
            "lat / pings AS lat",
            "lng / pings AS lng",
        )


def compute_incremental_hops(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Compute hops for tracks that omit earlier pings. A driver's first ping may carry over its ``visit_start``."""
    tracks = Tracks(pings, grid)
    start = F.expr(VISIT_START)
    return tracks.hops(
        tracks.arrivals().withColumns(
            {"visit_id": start.ping_id, "entered_at": start.event_time}
        )
    )


def _is_trip_start() -> Column:
    return F.expr(f"coalesce(seconds > {TRIP_GAP_SECONDS}, true)")


def _linked_cell() -> Column:
    return F.expr("if(linked, cell, NULL)")
