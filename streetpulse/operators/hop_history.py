"""Point-in-time history of the travel graph, stored as deltas at the start of each quarter hour.

*Quarters* are numbered from the Unix epoch, and a ping's ``known`` quarter is the first to start after its arrival.
Nearly all pings arrive in order per driver, so their hops are computed once. Only pings that arrive ahead of a
delayed ping are reprocessed, once for each quarter in which it is still missing (at most eight).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_index,
)
from streetpulse.functions.grid import Grid
from streetpulse.operators.pings import PING_ORDER
from streetpulse.operators.tracks import (
    SEGMENT,
    VISIT_START,
    Tracks,
    compute_incremental_hops,
    is_visit_start,
)
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_by_keys
from streetpulse.plans.timeline import max_aggregate

QUARTER = 15 * MINUTE
FRESHNESS_WINDOW = HOUR
MIN_FRESH_HOPS = 3

_SUM_COLUMNS = ["hops", "micros", "fresh_hops", "fresh_micros"]
_POSITION_COLUMNS = [*PING_ORDER, "lat", "lng"]


def next_quarter_hour(time_col: str) -> Column:
    return period_index(time_col, QUARTER) + 1


def compute_hop_deltas(pings: DataFrame, grid: Grid, sign: int = 1) -> DataFrame:
    """Compute deltas to each segment's hop count and travel time, total and fresh, at the start of each ``quarter``.

    ``pings`` must be timely and have a ``known`` quarter, plus a ``visit_start`` as for ``compute_incremental_hops``.
    A ``sign`` of -1 produces the corresponding retractions.
    """
    tracks = Tracks(pings, grid)
    # ``complete`` is the first quarter in which a ping and all its predecessors are known.
    aggs = {
        "complete": max_aggregate("known"),
        "visit": max_aggregate(F.when(is_visit_start(), F.expr(VISIT_START))),
    }
    steps = tracks.timeline.look_around(
        tracks.timeline.running(tracks.pings, **aggs),
        prev_complete=("complete", -1),
        prev_visit=("visit", -1),
    )
    is_first_missing = F.expr("missed < known AND prev_visit IS NOT NULL")
    steps = materialize(
        steps.withColumn(
            "missed", F.greatest("prev_complete", next_quarter_hour("event_time"))
        )
        .selectExpr(
            "*",
            "linked AND cell != prev_cell AS is_hop",
            "known < complete AS is_ahead",
        )
        .select(
            F.when(F.col("is_hop"), _finalized_hop()).alias("hop"),
            F.when(
                F.col("is_ahead"),
                _provisional_ping("", "visit_start", "known", "complete"),
            )
            .when(
                is_first_missing,
                _provisional_ping("prev_", "prev_visit", "missed", "known"),
            )
            .alias("sighting"),
        )
        .dropna(how="all")
    )
    finalized = steps.filter("hop IS NOT NULL").selectExpr("hop.*", f"{sign} AS sign")
    provisional = _provisional_hops(
        steps.filter("sighting IS NOT NULL").select("sighting.*"), grid, sign
    )
    return _hops_to_deltas(finalized.unionByName(provisional))


def aggregate_deltas(deltas: DataFrame, period_col: str = "quarter") -> DataFrame:
    """Sum deltas per segment and period, dropping rows with no net change."""
    totals = deltas.groupBy(*SEGMENT, period_col).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))


def links_by_layer(deltas: DataFrame, num_layers: int) -> DataFrame:
    """Build the links of each zero-based ``layer`` from deltas tagged with the first layer they apply to.

    A link's ``cost`` is the mean duration in seconds of its fresh hops, falling back to all hops if too few are fresh.
    """
    segment_window = Window.partitionBy(*SEGMENT).orderBy("layer")
    running_totals = {name: F.sum(name).over(segment_window) for name in _SUM_COLUMNS}
    return (
        repartition_by_keys(aggregate_deltas(deltas, "layer"), *SEGMENT)
        .withColumns(
            {
                **running_totals,
                "until": F.lead("layer", default=num_layers).over(segment_window),
            }
        )
        .filter("hops > 0")
        .selectExpr(
            *SEGMENT,
            "explode(sequence(layer, until - 1)) AS layer",
            f"if(fresh_hops >= {MIN_FRESH_HOPS}, fresh_micros / fresh_hops, micros / hops) / {SECOND} AS cost",
        )
    )


def _finalized_hop() -> Column:
    return F.struct(
        F.col("prev_cell").alias("from_cell"),
        F.col("cell").alias("to_cell"),
        F.col("prev_visit.event_time").alias("entered_at"),
        micros_between("prev_visit.event_time", "event_time").alias("micros"),
        F.col("complete").alias("quarter"),
    )


def _provisional_ping(
    prefix: str, visit_start_col: str, start_quarter_col: str, end_quarter_col: str
) -> Column:
    """Build a struct for a ping that follows or directly precedes a missing ping, with the affected quarters."""
    return F.struct(
        "driver_id",
        *(F.col(prefix + name).alias(name) for name in _POSITION_COLUMNS),
        F.col(visit_start_col).alias("visit_start"),
        F.expr(f"sequence({start_quarter_col}, {end_quarter_col} - 1)").alias(
            "quarters"
        ),
    )


def _provisional_hops(provisional_pings: DataFrame, grid: Grid, sign: int) -> DataFrame:
    """Compute hops valid for a single quarter, treating each (driver, quarter) snapshot as a separate driver."""
    snapshots = provisional_pings.withColumn("quarter", F.explode("quarters"))
    hops = compute_incremental_hops(
        snapshots.withColumn("driver_id", F.struct("driver_id", "quarter")), grid
    )
    add_and_retract_sql = f"stack(2, driver_id.quarter, {sign}, driver_id.quarter + 1, {-sign}) AS (quarter, sign)"
    return hops.selectExpr(*SEGMENT, "entered_at", "micros", add_and_retract_sql)


def _hops_to_deltas(hops: DataFrame) -> DataFrame:
    """Emit a delta for each signed hop, plus an expiry delta for the quarter in which a fresh hop becomes stale."""
    add_and_expire_sql = "stack(2, quarter, sign, fresh, stale, 0, -fresh) AS (quarter, hops, fresh_hops)"
    return (
        hops.withColumn(
            "stale", next_quarter_hour("entered_at") + FRESHNESS_WINDOW // QUARTER
        )
        .withColumn("fresh", F.expr("if(quarter < stale, sign, 0)"))
        .selectExpr(*SEGMENT, "micros", add_and_expire_sql)
        .withColumns(
            {
                "micros": F.expr("hops * micros"),
                "fresh_micros": F.expr("fresh_hops * micros"),
            }
        )
    )
