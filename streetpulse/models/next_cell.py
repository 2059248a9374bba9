"""Next-cell prediction for moving cars."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import MINUTE, micros_between
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline

# Each feature encodes a car's offset from an earlier cell. Values are (lag in hops, maximum row and column offset).
_APPROACH_FEATURES = {"last": (1, 2), "recent": (2, 3), "course": (5, 1)}
_MAX_LOOKBACK = 10 * MINUTE

# Grouping keys for counting moves, each with a smoothing pseudocount (in hops) that discounts small samples.
_CONTEXTS = (
    (("driver_id", "from_cell", "last"), 1.0),
    (("from_cell", "last", "recent"), 0.5),
    (("from_cell", "last"), 0.5),
    (("from_cell", "course"), 1.0),
    (("last", "recent"), 10.0),
)


def with_approach(hops: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add features describing how the car approached ``from_cell``, using only the driver's earlier hops."""
    hops = materialize(hops.select("hop_id", "driver_id", "entered_at", *SEGMENT))
    lag_columns = {
        f"{name}_{column}": (column, -lag)
        for name, (lag, _) in _APPROACH_FEATURES.items()
        for column in ("from_cell", "entered_at")
    }

    def encode_offset(name: str, limit: int) -> Column:
        offsets = (
            axis("from_cell") - axis(f"{name}_from_cell")
            for axis in (grid.row, grid.col)
        )
        rows, cols = (
            F.greatest(F.least(offset, F.lit(limit)), F.lit(-limit)) + limit
            for offset in offsets
        )
        is_recent = micros_between(f"{name}_entered_at", "entered_at") <= _MAX_LOOKBACK
        return F.when(is_recent, rows * (2 * limit + 1) + cols).otherwise(-1)

    return (
        Timeline(hops, ["driver_id"], ["entered_at", "hop_id"])
        .look_around(hops, **lag_columns)
        .select(
            *hops.columns,
            *(
                encode_offset(name, limit).alias(name)
                for name, (_, limit) in _APPROACH_FEATURES.items()
            ),
        )
    )


@dataclass(frozen=True)
class NextCellModel:
    """Predicts the next cell from the most frequent move in each context.

    Contexts range from one driver at one cell to any car with the same approach. The most confident one is used.
    """

    favourites: DataFrame
    grid: Grid = DEFAULT_GRID

    @classmethod
    def fit(cls, hops: DataFrame, grid: Grid = DEFAULT_GRID) -> Self:
        """Find the most frequent move per context. ``hops`` must be the output of ``with_approach``."""
        top_moves = (
            hops.select(_explode_contexts(), F.expr("to_cell - from_cell AS move"))
            .groupBy("situation", "doubt", "move")
            .count()
            .groupBy("situation", "doubt")
            .agg(
                F.expr("max_by(move, struct(count, -move)) AS move"),
                F.expr("max(count) / (sum(count) + doubt) sure"),
            )
        )
        return cls(materialize(top_moves.drop("doubt")), grid)

    def predict(self, hops: DataFrame) -> DataFrame:
        """Return each hop's ``predicted_cell``, falling back to the east or west neighbour if no context applies."""
        fallback_sql = f"from_cell + if(from_cell % {self.grid.cols} = 0, 1, -1)"
        best_cell_sql = f"""max_by(from_cell + move, struct(sure, -move))
            FILTER (WHERE from_cell + move >= 0 AND from_cell + move < {self.grid.size})"""
        return (
            hops.select("hop_id", *SEGMENT, _explode_contexts())
            .join(self.favourites, "situation", "left")
            .groupBy("hop_id", *SEGMENT)
            .agg(F.expr(f"coalesce({best_cell_sql}, {fallback_sql}) AS predicted_cell"))
        )


def _explode_contexts() -> Column:
    """Explode a hop into one row per context, with its hashed key (``situation``) and pseudocount (``doubt``)."""
    context_structs = (
        f"struct(xxhash64({index}, {', '.join(columns)}) AS situation, {pseudocount}D AS doubt)"
        for index, (columns, pseudocount) in enumerate(_CONTEXTS)
    )
    return F.expr(f"inline(array({', '.join(context_structs)}))")
