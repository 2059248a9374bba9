"""Destination prediction from a trip's prefix, its first few minutes."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import MINUTE, micros_between
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.tracks import Tracks, ordered_cell_struct
from streetpulse.plans.scratch import materialize

TRIP_PREFIX_DURATION = 3 * MINUTE

# With no history, a car's position is extrapolated by this fraction of its displacement so far.
_EXTRAPOLATION_FACTOR = 0.7

# Prior standard deviation of destination positions.
_PRIOR_SPREAD_M = 2500

_HEADING_SQL = "pmod(round(atan2(y - start_y, x - start_x) / radians(90)), 4)"

# Grouping keys for pooling destinations: by driver and origin, and by current area across all drivers.
_CONTEXTS = (
    f"driver_id, floor(start_x / 850), floor(start_y / 850), {_HEADING_SQL}",
    f"floor(x / 1800), floor(y / 1800), {_HEADING_SQL}",
    f"floor(x / 4000 + 0.5), floor(y / 3000 + 0.5), {_HEADING_SQL}",
)


def extract_trip_prefixes(tracks: Tracks) -> DataFrame:
    """Return the first and last prefix cells and the ``destination_cell`` of each trip longer than the prefix."""
    prefix_cell = F.when(
        micros_between("started_at", "event_time") <= TRIP_PREFIX_DURATION,
        ordered_cell_struct(),
    )
    return (
        tracks.trip_pings()
        .groupBy("driver_id", "trip_id", "started_at")
        .agg(
            F.min(prefix_cell)["cell"].alias("first_cell"),
            F.max(prefix_cell)["cell"].alias("reached_cell"),
            F.max(ordered_cell_struct())["cell"].alias("destination_cell"),
            F.max("event_time").alias("ended_at"),
        )
        .filter(
            F.col("first_cell").isNotNull()
            & (micros_between("started_at", "ended_at") > TRIP_PREFIX_DURATION)
        )
        .drop("ended_at")
    )


@dataclass(frozen=True)
class DestinationModel:
    """Predicts destinations from the median destination of each trip context.

    A prediction is a weighted average of the car's extrapolated position and the medians of the trip's contexts.
    Contexts with more trips and lower destination variance get more weight.
    """

    medians: DataFrame
    grid: Grid = DEFAULT_GRID

    @classmethod
    def fit(cls, prefixes: DataFrame, grid: Grid = DEFAULT_GRID) -> Self:
        variance = f"(count(*) * (var_pop(end_x) + var_pop(end_y)) / pow({_PRIOR_SPREAD_M}, 2) + 1) / (count(*) + 1)"
        medians = (
            _explode_contexts(prefixes, grid)
            .withColumns(_project_cell("destination_cell", "end_", grid))
            .groupBy("kind")
            .agg(
                F.percentile_approx("end_x", 0.5).alias("end_x"),
                F.percentile_approx("end_y", 0.5).alias("end_y"),
                F.expr(f"count(*) / (count(*) + 1) / pow({variance}, 2) AS weight"),
            )
        )
        return cls(materialize(medians), grid)

    def predict(self, prefixes: DataFrame) -> DataFrame:
        """Return the ``predicted_cell`` for each ``trip_id``."""
        grid = self.grid

        def weighted_average(axis: str) -> Column:
            prior = (
                f"first({axis} + {_EXTRAPOLATION_FACTOR}D * ({axis} - start_{axis}))"
            )
            return F.expr(
                f"({prior} + coalesce(sum(weight * end_{axis}), 0)) / (1 + coalesce(sum(weight), 0)) {axis}"
            )

        def clamp(degrees: Column, low: float, high: float) -> Column:
            return F.least(F.greatest(degrees, F.lit(low)), F.lit(high))

        return (
            _explode_contexts(prefixes, grid)
            .join(self.medians, "kind", "left")
            .groupBy("trip_id")
            .agg(weighted_average("x"), weighted_average("y"))
            .withColumn("lat", clamp(grid.plane.lat_at("y"), grid.south, grid.north))
            .withColumn("lng", clamp(grid.plane.lng_at("x"), grid.west, grid.east))
            .select("trip_id", grid.cell().alias("predicted_cell"))
        )


def _explode_contexts(prefixes: DataFrame, grid: Grid) -> DataFrame:
    context_keys = ", ".join(
        f"xxhash64({index}, {context})" for index, context in enumerate(_CONTEXTS)
    )
    positions = _project_cell("first_cell", "start_", grid) | _project_cell(
        "reached_cell", "", grid
    )
    return prefixes.withColumns(positions).withColumn(
        "kind", F.expr(f"explode(array({context_keys}))")
    )


def _project_cell(cell: str, prefix: str, grid: Grid) -> dict[str, Column]:
    lat, lng = grid.centre(cell)
    return {f"{prefix}x": grid.plane.x(lng), f"{prefix}y": grid.plane.y(lat)}
