"""Travel time forecasts for any segment and hour of the week, including those unseen in training."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import HOURS_PER_WEEK, day_hour
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.scratch import materialize

_TYPICAL_HOP_SECONDS = 10.0

# Effect levels from general to specific, each with the hop count at which its estimate is shrunk by half.
_SHRINKAGE_COUNTS = {
    "move": 5,
    "hour": 20,
    "week_hour": 50,
    "from_cell": 5,
    "segment": 2,
}


@dataclass(frozen=True)
class SegmentForecast:
    """Multiplicative model of hop duration, with factors for move shape, hour, cell and segment.

    Each factor is fitted to the residuals of the more general ones and is shrunk towards 1 where data is
    sparse. ``effects`` holds the log factors by ``level`` and ``key``; unseen keys have no effect.
    """

    effects: DataFrame
    grid: Grid = DEFAULT_GRID

    @classmethod
    def fit(cls, hops: DataFrame, grid: Grid = DEFAULT_GRID) -> Self:
        """Fit the effects in one scan of ``hops``. Later passes read one row per segment and hour of the week."""
        segment_hours = materialize(
            hops.groupBy(*SEGMENT, "week_hour").agg(
                F.count("*").alias("hops"),
                F.avg(F.log(F.col("seconds") / _TYPICAL_HOP_SECONDS)).alias("observed"),
            )
        ).withColumn("explained", F.lit(0.0))
        effects = []
        for level, key in _build_level_keys(grid).items():
            effect = F.expr(
                f"sum(hops * (observed - explained)) / (sum(hops) + {_SHRINKAGE_COUNTS[level]}) AS effect"
            )
            effects.append(
                materialize(
                    segment_hours.groupBy(
                        F.lit(level).alias("level"), key.alias("key")
                    ).agg(effect)
                )
            )
            segment_hours = _add_effect(segment_hours, key, effects[-1])
        return cls(reduce(DataFrame.unionByName, effects), grid)

    @classmethod
    def load(cls, spark: SparkSession, path: str, grid: Grid = DEFAULT_GRID) -> Self:
        return cls(spark.read.parquet(path), grid)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.effects.write.parquet(path)

    def predict(self, segment_hours: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with ``from_cell``, ``to_cell`` and ``week_hour``."""
        scored = segment_hours.withColumn("explained", F.lit(0.0))
        for level, key in _build_level_keys(self.grid).items():
            scored = _add_effect(
                scored, key, self.effects.filter(F.col("level") == level)
            )
        return scored.selectExpr(
            *segment_hours.columns,
            f"{_TYPICAL_HOP_SECONDS}D * exp(explained) AS predicted_seconds",
        )

    def whole_week(self) -> DataFrame:
        """Return ``predicted_seconds`` for every segment seen in training, in each hour of the week."""
        segment_hours = self.effects.filter("level = 'segment'").selectExpr(
            f"int(key div {self.grid.size}) AS from_cell",
            f"int(key % {self.grid.size}) AS to_cell",
            f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS week_hour",
        )
        return self.predict(segment_hours).select(
            day_hour(), *SEGMENT, "predicted_seconds"
        )


def _build_level_keys(grid: Grid) -> dict[str, Column]:
    row_distance = F.abs(grid.row("to_cell") - grid.row("from_cell"))
    col_distance = F.abs(grid.col("to_cell") - grid.col("from_cell"))
    keys = {
        "move": F.least(row_distance, F.lit(3)) * 4 + F.least(col_distance, F.lit(3)),
        "hour": F.expr("week_hour % 24"),
        "week_hour": F.col("week_hour"),
        "from_cell": F.col("from_cell"),
        "segment": F.expr(f"from_cell * {grid.size}L + to_cell"),
    }
    return {level: key.cast("long") for level, key in keys.items()}


def _add_effect(
    segment_hours: DataFrame, join_key: Column, effects: DataFrame
) -> DataFrame:
    return (
        segment_hours.withColumn("key", join_key)
        .join(effects.select("key", "effect"), "key", "left")
        .withColumn("explained", F.expr("explained + coalesce(effect, 0D)"))
        .drop("key", "effect")
    )
