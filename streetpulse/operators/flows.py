"""Traffic flow metrics: volumes, speeds, turns, corridors and trips between blocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import (
    SECOND,
    day_hour,
    hour_of_day,
    hour_of_week,
    micros_between,
)
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import pings_in_cells
from streetpulse.operators.tracks import Tracks
from streetpulse.plans.quantiles import median, rank_by
from streetpulse.plans.scratch import materialize

KMH_PER_MPS = 3.6
ALL_CELLS = -1
ALL_HOURS = "all"


def traffic_heatmap(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Count pings and distinct drivers per cell and hour of the week, with subtotals for each and a grand total."""
    counts = (
        pings_in_cells(pings, grid)
        .groupBy("cell", hour_of_week("event_time").alias("week_hour"), "driver_id")
        .agg(F.count("*").alias("pings"))
    )
    cube_rows = counts.withColumn(
        "cell", F.expr("explode(array(cell, NULL))")
    ).withColumn("week_hour", F.expr("explode(array(week_hour, NULL))"))
    zero_total_row = pings.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS pings"
    )
    return (
        cube_rows.unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("cell", "week_hour")
        .agg(
            F.sum("pings").alias("pings"),
            F.count_distinct("driver_id").alias("drivers"),
        )
        .select("cell", day_hour(), "pings", "drivers")
        .fillna({"cell": ALL_CELLS, "day_hour": ALL_HOURS})
    )


def block_movement(tracks: Tracks) -> DataFrame:
    """Count linked ``steps`` and sum their ``metres`` and ``seconds`` per ``block`` and ``week_hour``."""
    return (
        tracks.pings.filter("linked AND seconds > 0 AND cell IS NOT NULL")
        .groupBy(
            tracks.grid.block().alias("block"),
            hour_of_week("event_time").alias("week_hour"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.sum("metres").alias("metres"),
            F.sum("seconds").alias("seconds"),
        )
    )


def speed_profile(tracks: Tracks) -> DataFrame:
    """Compute distance driven and mean speed per block and hour of the week, including stationary vehicles."""
    speed = KMH_PER_MPS * F.col("metres") / F.col("seconds")
    return block_movement(tracks).select(
        "block", day_hour(), "steps", "metres", "seconds", speed.alias("speed_kmh")
    )


def turn_shares(tracks: Tracks) -> DataFrame:
    """Compute the turn share and mean travel time to each next cell, per ``(from_cell, via_cell)`` approach."""
    approach_window = Window.partitionBy("from_cell", "via_cell")
    return (
        tracks.chains(2)
        .groupBy(
            F.expr("cells[0] AS from_cell"),
            F.expr("cells[1] AS via_cell"),
            F.expr("cells[2] AS to_cell"),
        )
        .agg(
            F.count("*").alias("turns"),
            F.avg(micros_between("entered[1]", "entered[2]")).alias("micros"),
        )
        .withColumns(
            {
                "share": F.col("turns") / F.sum("turns").over(approach_window),
                "mean_seconds": F.col("micros") / SECOND,
            }
        )
        .drop("micros")
    )


def frequent_corridors(
    tracks: Tracks, num_cells: int = 8, top_n: int = 100
) -> DataFrame:
    """Return the top corridors of ``num_cells`` distinct cells by driver count, with their mean travel time."""
    rank_order = [F.desc("drivers"), F.desc("passes"), "corridor"]
    return (
        tracks.chains(num_cells - 1)
        .filter(F.size(F.array_distinct("cells")) == num_cells)
        .groupBy(
            F.array_join(F.col("cells").cast("array<string>"), ">").alias("corridor")
        )
        .agg(
            F.count_distinct("driver_id").alias("drivers"),
            F.count("*").alias("passes"),
            (
                F.avg(micros_between("entered[0]", f"entered[{num_cells - 1}]"))
                / SECOND
            ).alias("mean_seconds"),
        )
        .orderBy(*rank_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*rank_order)).alias("corridor_rank"), "*"
        )
    )


def origin_destination_matrix(tracks: Tracks) -> DataFrame:
    """Aggregate trip count, duration and distance per origin block, destination block and hour of the day."""
    keys = ["start_hour", "from_block", "to_block"]
    trips = tracks.trips().filter("origin_cell IS NOT NULL")
    trips = trips.select(
        hour_of_day("started_at").alias("start_hour"),
        tracks.grid.block("origin_cell").alias("from_block"),
        tracks.grid.block("destination_cell").alias("to_block"),
        "trip_id",
        "seconds",
        "metres",
    )
    return (
        rank_by(materialize(trips), keys, "seconds", "trip_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trips"),
            F.avg("seconds").alias("mean_seconds"),
            median("seconds").alias("median_seconds"),
            F.avg("metres").alias("mean_metres"),
        )
    )
