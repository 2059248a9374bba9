"""Track cleaning: deduplication, GPS outlier removal and resampling to a fixed interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND, micros_between
from streetpulse.functions.geodesy import short_range_m
from streetpulse.operators.pings import (
    PING_INTERVAL_SECONDS,
    PING_ORDER,
    is_valid,
    valid_pings,
)
from streetpulse.operators.tracks import MAX_SPEED_MPS, MAX_STEP_SECONDS
from streetpulse.plans.timeline import Timeline

_GPS_FIX_COLUMNS = ("event_time", "lat", "lng")
_NEIGHBOUR_COLUMNS = {
    f"{side}_{name}": (name, offset)
    for side, offset in (("prev", -1), ("next", 1))
    for name in _GPS_FIX_COLUMNS
}
_MAX_STEP = MAX_STEP_SECONDS * SECOND


def classify_pings(pings: DataFrame) -> DataFrame:
    """Label every ping with a ``verdict``: 'invalid', 'repeat', 'spike' or 'kept'.

    A repeat duplicates the driver and timestamp of a ping with a lower ID. A spike is a single outlier: the implied
    speeds to and from it both exceed the maximum, while the speed between its two neighbours does not.
    """
    classified = _classify_without_margins(pings).select(*pings.columns, "verdict")
    return classified.unionByName(
        pings.filter(~is_valid()).withColumn("verdict", F.lit("invalid"))
    )


def clean_pings(pings: DataFrame) -> DataFrame:
    """Return the pings classified as 'kept', at most one per driver and timestamp."""
    return (
        _classify_without_margins(pings)
        .filter("verdict = 'kept'")
        .select(*pings.columns)
    )


def clean_pings_with_neighbours(pings: DataFrame) -> tuple[DataFrame, Timeline]:
    """Return the cleaned pings and their timeline. ``prev_`` and ``next_`` columns hold the neighbouring GPS fixes.

    ``is_inner`` is false at the endpoints of a track. A gap longer than ``MAX_STEP_SECONDS`` starts a new track.
    """
    timeline = _driver_timeline(pings)
    cleaned = (
        _classify_valid_pings(timeline)
        .filter("verdict = 'kept'")
        .drop(*_NEIGHBOUR_COLUMNS)
    )
    is_inner = (_elapsed_seconds("prev_", "") <= MAX_STEP_SECONDS) & (
        _elapsed_seconds("", "next_") <= MAX_STEP_SECONDS
    )
    return (
        timeline.look_around(cleaned, **_NEIGHBOUR_COLUMNS).withColumn(
            "is_inner", is_inner.eqNullSafe(True)
        ),
        timeline,
    )


def resample_tracks(
    pings: DataFrame, interval_seconds: int = PING_INTERVAL_SECONDS
) -> DataFrame:
    """Interpolate each driver's position from cleaned pings at every multiple of the interval, skipping long gaps."""
    # Use a two-step margin: interpolation looks up to one step ahead, and classifying that ping needs one more.
    timeline = _driver_timeline(pings).with_margins(2 * _MAX_STEP)
    cleaned = (
        _classify_valid_pings(timeline)
        .filter("verdict = 'kept'")
        .drop(*(f"next_{name}" for name in _GPS_FIX_COLUMNS))
    )
    interval_micros = interval_seconds * SECOND
    return (
        timeline.look_around(
            cleaned, **{f"next_{name}": (name, 1) for name in _GPS_FIX_COLUMNS}
        )
        .withColumns(
            {
                "start": F.unix_micros("event_time"),
                "end": F.unix_micros("next_event_time"),
            }
        )
        .withColumn("first_tick", F.expr(f"start + pmod(-start, {interval_micros})"))
        .filter(f"NOT in_margin AND end - start <= {_MAX_STEP} AND first_tick < end")
        .withColumn(
            "tick",
            F.expr(f"explode(sequence(first_tick, end - 1, {interval_micros}L))"),
        )
        .selectExpr(
            "driver_id",
            "timestamp_micros(tick) AS tick",
            "lat + (next_lat - lat) * ((tick - start) / (end - start)) AS lat",
            "lng + (next_lng - lng) * ((tick - start) / (end - start)) AS lng",
        )
    )


def _driver_timeline(pings: DataFrame) -> Timeline:
    return Timeline(valid_pings(pings), ["driver_id"], PING_ORDER)


def _classify_without_margins(pings: DataFrame) -> DataFrame:
    return _classify_valid_pings(
        _driver_timeline(pings).with_margins(_MAX_STEP)
    ).filter("NOT in_margin")


def _classify_valid_pings(timeline: Timeline) -> DataFrame:
    flagged = timeline.with_previous("event_time").withColumn(
        "is_repeat", F.expr("event_time <=> prev_event_time")
    )
    with_neighbours = timeline.also_keyed_by("is_repeat").look_around(
        flagged.drop("prev_event_time"), **_NEIGHBOUR_COLUMNS
    )
    is_spike = (
        (_elapsed_seconds("prev_", "") <= MAX_STEP_SECONDS)
        & (_elapsed_seconds("", "next_") <= MAX_STEP_SECONDS)
        & _exceeds_max_speed("prev_", "")
        & _exceeds_max_speed("", "next_")
        & ~_exceeds_max_speed("prev_", "next_")
    )
    return with_neighbours.withColumn(
        "verdict",
        F.when(F.col("is_repeat"), "repeat").when(is_spike, "spike").otherwise("kept"),
    )


def _elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds between two pings in a row, identified by the column prefixes ``start`` and ``end``."""
    return micros_between(f"{start}event_time", f"{end}event_time") / SECOND


def _exceeds_max_speed(start: str, end: str) -> Column:
    return short_range_m(
        f"{start}lat", f"{start}lng", f"{end}lat", f"{end}lng"
    ) > MAX_SPEED_MPS * _elapsed_seconds(start, end)
