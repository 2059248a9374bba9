"""Validate pings and assign them to grid locations and hours of the week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOUR, day_hour, hour_of_week, micros_between
from streetpulse.functions.geodesy import is_valid_coordinate
from streetpulse.functions.grid import (
    DEFAULT_GRID,
    Grid,
    distance_to_point,
    nearest_point,
    point_label,
)

PING_INTERVAL_SECONDS = 5
ALLOWED_DELAY = 2 * HOUR

# Sort key for a driver's pings.
PING_ORDER = ["event_time", "ping_id"]


def is_valid() -> Column:
    """Check that a ping has a driver ID, an event time and valid coordinates."""
    return (
        F.expr("driver_id IS NOT NULL AND event_time IS NOT NULL")
        & is_valid_coordinate()
    )


def arrival_delay() -> Column:
    """Return the delay in microseconds between a ping's device-reported event time and its arrival."""
    return micros_between("event_time", "received_at")


def untimely_reason() -> Column:
    """Return 'invalid', 'future_dated' or 'late' for pings that bounded-state jobs cannot use, otherwise null."""
    return (
        F.when(~is_valid() | F.col("received_at").isNull(), "invalid")
        .when(arrival_delay() < 0, "future_dated")
        .when(arrival_delay() > ALLOWED_DELAY, "late")
    )


def valid_pings(pings: DataFrame) -> DataFrame:
    return pings.filter(is_valid())


def timely_pings(pings: DataFrame) -> DataFrame:
    """Return valid pings that arrived within the allowed delay and are not future-dated."""
    return pings.filter(untimely_reason().isNull())


def pings_in_cells(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return valid pings within the grid bounds, with their ``cell``."""
    return valid_pings(pings).withColumn("cell", grid.cell()).filter("cell IS NOT NULL")


def snap_to_grid(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add the index of the nearest grid ``point`` and the ``week_hour`` to valid pings."""
    return snap_to_per_row_grid(pings.withColumn("grid", grid.layout()))


def snap_to_per_row_grid(pings: DataFrame) -> DataFrame:
    """Snap pings as in ``snap_to_grid``, reading the layout from each row's ``grid`` column."""
    return pings.withColumns(
        {"point": nearest_point(), "week_hour": hour_of_week("event_time")}
    )


def assign_points(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return each valid ping's nearest grid point, snap distance in metres and hour of the week."""
    return snap_to_grid(valid_pings(pings), grid).select(
        "ping_id",
        point_label("point").alias("point"),
        distance_to_point().alias("snap_m"),
        day_hour(),
    )
