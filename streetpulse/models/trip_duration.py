"""Trip duration prediction from origin, destination, departure time and measured traffic."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.functions.clock import hour_of_week
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.travel import TravelGraph
from streetpulse.operators.requests import IS_LABELLED, assign_request_cells
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.scratch import materialize

# The baseline that the regression corrects: a fixed overhead plus the Manhattan distance at constant speed.
_START_OVERHEAD_SECONDS = 30
_TOWN_SPEED_MPS = 9

# The hours covered by the interaction terms between day of the week and peak time.
_PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)

_MAX_LOG_CORRECTION = 2.0
_RIDGE_PENALTY = 0.002


@dataclass(frozen=True)
class TripDurationModel:
    """Ridge regression for the log ratio of a trip's duration to a baseline estimate.

    Its features are the trip's length, direction and location, its hour and weekday, and its fastest time through
    the travel graph. The normal equation solver fits in a single pass, regardless of the number of requests.
    """

    graph: TravelGraph
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, requests: DataFrame, graph: TravelGraph) -> Self:
        """Train on the requests with a plausible duration. If there are none, the baseline is left uncorrected."""
        label = f"ln((actual_seconds + {_START_OVERHEAD_SECONDS}) / guess) AS label"
        train_df = _with_features(requests.filter(IS_LABELLED), graph).selectExpr(
            "features", label
        )
        zeros = array_to_vector(F.array_repeat(F.lit(0.0), len(_feature_sql())))
        zero_row = requests.sparkSession.range(1, numPartitions=1).select(
            zeros.alias("features"), F.expr("0D AS label")
        )
        return cls(
            graph,
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
                train_df.unionByName(zero_row)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, grid: Grid = DEFAULT_GRID) -> Self:
        graph = TravelGraph(spark.read.parquet(f"{path}/links"), grid)
        return cls(graph, LinearRegressionModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.graph.links.write.parquet(f"{path}/links")
        self.regression.save(f"{path}/regression")

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return ``predicted_seconds`` per distinct request with a departure time and both endpoints on the grid."""
        correction = f"exp(least(greatest(prediction, -{_MAX_LOG_CORRECTION}D), {_MAX_LOG_CORRECTION}D))"
        return self.regression.transform(
            _with_features(requests.drop("actual_seconds"), self.graph)
        ).selectExpr(
            "request_id",
            f"greatest(guess * {correction} - {_START_OVERHEAD_SECONDS}, 0D) AS predicted_seconds",
        )


def _with_features(requests: DataFrame, graph: TravelGraph) -> DataFrame:
    plane = graph.grid.plane
    trips = materialize(
        assign_request_cells(requests, graph.grid).dropna(
            subset=[*SEGMENT, "depart_at"]
        )
    )
    return (
        graph.with_fastest(trips)
        .withColumns(
            {
                "east_m": F.abs(plane.x("to_lng") - plane.x("from_lng")),
                "north_m": F.abs(plane.y("to_lat") - plane.y("from_lat")),
                "mid_x_km": plane.x("(from_lng + to_lng) / 2") / 1000,
                "mid_y_km": plane.y("(from_lat + to_lat) / 2") / 1000,
                "week_hour": hour_of_week("depart_at"),
            }
        )
        .withColumn(
            "guess",
            F.expr(
                f"{_START_OVERHEAD_SECONDS} + (east_m + north_m) / {_TOWN_SPEED_MPS}"
            ),
        )
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(_feature_sql())})"))
        )
    )


def _feature_sql() -> list[str]:
    """Return the SQL expressions for the features, scaled so that all are near 0 for a typical trip."""
    log_length = "ln(guess / 500)"
    graph_log_ratio = f"coalesce(ln((seconds + {_START_OVERHEAD_SECONDS}) / guess), 0D)"
    return [
        log_length,
        f"pow({log_length}, 2)",
        f"ln(({_START_OVERHEAD_SECONDS} + hypot(east_m, north_m) / {_TOWN_SPEED_MPS}) / guess)",
        f"(north_m - east_m) / {_TOWN_SPEED_MPS} / guess",
        *(f"pow(mid_{axis}_km, {power})" for axis in "xy" for power in (1, 2)),
        graph_log_ratio,
        f"least(greatest({graph_log_ratio}, -0.5D), 0.3D)",
        "double(seconds IS NULL)",
        *(f"double(week_hour % 24 = {hour})" for hour in range(24)),
        *(f"double(week_hour div 24 = {day})" for day in range(7)),
        *(
            f"double(week_hour div 24 = {day} AND week_hour % 24 IN {_PEAK_HOURS})"
            for day in range(7)
        ),
    ]
