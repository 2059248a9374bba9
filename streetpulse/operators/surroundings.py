"""Traffic counts for a request's block in the lookback window before departure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import MINUTE
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline, max_aggregate, total

LOOKBACK_WINDOW = 10 * MINUTE

# Events with equal timestamps sort as ping entry, request, ping expiry, so both window bounds are inclusive.
_ENTERS, _LOOKS, _LEAVES = range(3)


def traffic_at_departure(requests: DataFrame, pings: DataFrame) -> DataFrame:
    """Add ``pings``, distinct ``drivers`` and ``last_seen_at`` to each request without a range join.

    Both DataFrames have ``id``, ``block`` and ``time`` in microseconds; pings also have ``driver_id``. Each ping
    emits +1 at its timestamp and -1 ten minutes later. Driver counts work the same way, but with +1 only for the
    first ping of a session and -1 only for the last, where a session has no gap longer than ten minutes.
    Each request takes the running totals for its block.
    """
    driver_timeline = Timeline(pings, ["block", "driver_id"], ["time", "id"])
    deltas = driver_timeline.look_around(
        pings, before=("time", -1), after=("time", 1)
    ).selectExpr(
        "block",
        "id",
        f"""stack(2,
            time, {_ENTERS}, 1, if(time - before <= {LOOKBACK_WINDOW}, 0, 1),
            time + {LOOKBACK_WINDOW}, {_LEAVES}, -1, if(after - time <= {LOOKBACK_WINDOW}, 0, -1)
        ) AS (time, kind, ping_change, driver_change)""",
    )
    probes = requests.selectExpr(
        "block",
        "id",
        "time",
        f"{_LOOKS} AS kind",
        "0 AS ping_change",
        "0 AS driver_change",
    )
    events = materialize(deltas.unionByName(probes))
    running_totals = Timeline(events, ["block"], ["time", "kind", "id"]).running(
        events,
        pings=total("ping_change"),
        drivers=total("driver_change"),
        last_seen=max_aggregate(F.expr(f"if(kind = {_ENTERS}, time, NULL)")),
    )
    return running_totals.filter(F.col("kind") == _LOOKS).selectExpr(
        "id",
        "block",
        "time",
        "pings",
        "drivers",
        "if(pings > 0, timestamp_micros(last_seen), NULL) AS last_seen_at",
    )
