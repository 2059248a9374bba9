"""Data quality reports for the ping feed: device anomalies, late arrivals and grid resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import MINUTE, utc_date
from streetpulse.functions.geodesy import short_range_m
from streetpulse.operators.pings import (
    ALLOWED_DELAY,
    arrival_delay,
    is_valid,
    valid_pings,
)
from streetpulse.operators.tracks import MAX_STEP_SECONDS, Tracks
from streetpulse.plans.quantiles import median, rank_by
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline

GRID_SIZES = (25, 50, 100, 200, 400)
MAX_ON_TIME_DELAY = MINUTE


def driver_feed_quality(pings: DataFrame) -> DataFrame:
    """Report invalid pings, duplicates, time gaps, position jumps and the median ping interval per driver."""
    dedup_key = F.when(is_valid(), F.struct("event_time", "lat", "lng"))
    counts = (
        pings.filter("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("pings"),
            F.count_if(~is_valid()).alias("invalid"),
            (F.count_if(is_valid()) - F.count_distinct(dedup_key)).alias("resends"),
        )
    )
    steps = materialize(
        Tracks(pings).steps().select("driver_id", "ping_id", "seconds", "linked")
    )
    is_gap = F.col("seconds") > MAX_STEP_SECONDS
    anomalies = (
        steps.filter("NOT linked")
        .groupBy("driver_id")
        .agg(F.count_if(is_gap).alias("gaps"), F.count_if(~is_gap).alias("jumps"))
    )
    intervals = (
        rank_by(
            steps.filter("linked AND seconds > 0"), ["driver_id"], "seconds", "ping_id"
        )
        .groupBy("driver_id")
        .agg(median("seconds").alias("median_interval"))
    )
    return (
        counts.join(anomalies, "driver_id", "left")
        .fillna(0, ["gaps", "jumps"])
        .join(intervals, "driver_id", "left")
    )


def arrival_delays(pings: DataFrame) -> DataFrame:
    """Count early, on-time, delayed, late and out-of-order pings per arrival date."""
    delay = arrival_delay()
    return (
        Timeline(valid_pings(pings), ["driver_id"], ["received_at", "ping_id"])
        .with_previous("event_time")
        .groupBy(utc_date("received_at").alias("arrival_date"))
        .agg(
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay.between(0, MAX_ON_TIME_DELAY)).alias("prompt"),
            F.count_if((delay > MAX_ON_TIME_DELAY) & (delay <= ALLOWED_DELAY)).alias(
                "delayed"
            ),
            F.count_if(delay > ALLOWED_DELAY).alias("late"),
            F.count_if(F.col("event_time") < F.col("prev_event_time")).alias(
                "out_of_order"
            ),
        )
    )


def grid_resolution_sweep(
    tracks: Tracks, sizes: Sequence[int] = GRID_SIZES
) -> DataFrame:
    """Compare snapping error and segment sparsity across square grids of different sizes over the same area."""
    area = tracks.grid
    lat_step = f"({area.north - area.south}D / (grid_size - 1))"
    lng_step = f"({area.east - area.west}D / (grid_size - 1))"

    def is_in_bounds(lat: str, lng: str) -> Column:
        return F.col(lat).between(area.south, area.north) & F.col(lng).between(
            area.west, area.east
        )

    def row(lat: str) -> str:
        return f"floor(({lat} - {area.south}D) / {lat_step} + 0.5D)"

    def col(lng: str) -> str:
        return f"floor(({lng} - {area.west}D) / {lng_step} + 0.5D)"

    def to_point_index(lat: str, lng: str) -> Column:
        return F.expr(f"{row(lat)} * grid_size + {col(lng)}")

    point = to_point_index("lat", "lng")
    prev_point = to_point_index("prev_lat", "prev_lng")
    is_move = (
        F.col("linked") & is_in_bounds("prev_lat", "prev_lng") & (prev_point != point)
    )
    snap_m = short_range_m(
        "lat",
        "lng",
        f"({area.south}D + {row('lat')} * {lat_step})",
        f"({area.west}D + {col('lng')} * {lng_step})",
    )
    grid_size = F.explode(F.lit(list(sizes))).alias("grid_size")
    metrics = (
        tracks.pings.filter(is_in_bounds("lat", "lng"))
        .select("*", grid_size)
        .groupBy(
            "grid_size",
            point.alias("point"),
            F.when(is_move, prev_point).alias("came_from"),
        )
        .agg(F.count("*").alias("pings"), F.sum(snap_m).alias("snap_m"))
        .groupBy("grid_size")
        .agg(
            F.count_distinct("point").alias("points_used"),
            F.expr("sum(snap_m) / sum(pings) AS mean_snap_m"),
            F.expr("sum(if(came_from IS NULL, 0, pings)) AS moves"),
            F.count("came_from").alias("segments"),
            F.expr("count_if(came_from IS NOT NULL AND pings = 1) AS single_segments"),
        )
    )
    grids = metrics.sparkSession.range(1, numPartitions=1).select(grid_size)
    return grids.join(metrics, "grid_size", "left").fillna(
        0, ["points_used", "moves", "segments", "single_segments"]
    )
