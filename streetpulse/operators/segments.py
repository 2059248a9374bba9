"""Segment travel time, congestion and incident metrics, all derived from ``Tracks.hops``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import (
    HOUR,
    SECOND,
    day_hour,
    hour_of_day,
    week_start,
    period_start,
    utc_date,
)
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.tracks import SEGMENT
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.quantiles import lower_median, median, quantile, rank_by
from streetpulse.plans.scratch import materialize

FREE_FLOW_QUANTILE = 0.15
MIN_FREE_FLOW_HOPS = 3
MIN_INCIDENT_SECONDS = 30
INCIDENT_SLOWDOWN = 2


def travel_times(hops: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile travel time per segment and hour of the week."""
    keys = ["week_hour", *SEGMENT]
    return (
        rank_by(
            materialize(hops.select(*keys, "hop_id", "driver_id", "seconds")),
            keys,
            "seconds",
            "hop_id",
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("hops"),
            F.count_distinct("driver_id").alias("drivers"),
            F.avg("seconds").alias("mean_seconds"),
            median("seconds").alias("median_seconds"),
            quantile("seconds", 0.9).alias("p90_seconds"),
        )
        .select(day_hour(), "*")
        .drop("week_hour")
    )


def usual_times(hops: DataFrame) -> DataFrame:
    """Compute each segment's baseline ``usual_micros``, its lower median hop time. Reads ``hops`` more than once."""
    ranked = rank_by(hops, SEGMENT, "micros", "hop_id")
    return ranked.groupBy(*SEGMENT).agg(lower_median("micros").alias("usual_micros"))


def congestion_index(hops: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Compute the ratio of actual to free-flow travel time per block and hour of the week."""
    hops = materialize(hops.select(*SEGMENT, "hop_id", "week_hour", "seconds"))
    free_flow = (
        rank_by(hops, SEGMENT, "seconds", "hop_id")
        .filter(F.col("size") >= MIN_FREE_FLOW_HOPS)
        .groupBy(*SEGMENT)
        .agg(quantile("seconds", FREE_FLOW_QUANTILE).alias("free"))
    )
    return (
        hops.groupBy(*SEGMENT, "week_hour")
        .agg(F.count("*").alias("hops"), F.sum("seconds").alias("seconds"))
        .join(free_flow, SEGMENT)
        .groupBy(grid.block("from_cell").alias("block"), day_hour())
        .agg(
            F.sum("hops").alias("hops"),
            F.sum("seconds").alias("seconds"),
            F.expr("sum(hops * free) AS free_seconds"),
        )
        .withColumn("congestion", F.expr("seconds / free_seconds"))
    )


def worst_bottlenecks(hops: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` segments per hour of the week by total delay relative to their baseline."""
    hops = materialize(hops.select(*SEGMENT, "hop_id", "week_hour", "micros"))
    rank_window = Window.partitionBy("week_hour").orderBy(F.desc("delay"), *SEGMENT)
    return (
        lookup_join(hops, usual_times(hops), SEGMENT)
        .groupBy("week_hour", *SEGMENT)
        .agg(
            F.count("*").alias("hops"),
            F.expr("sum(greatest(micros - usual_micros, 0)) AS delay"),
        )
        .filter("delay > 0")
        .withColumn("delay_rank", F.row_number().over(rank_window))
        .filter(F.col("delay_rank") <= top_n)
        .select(
            day_hour(),
            "delay_rank",
            *SEGMENT,
            "hops",
            (F.col("delay") / SECOND).alias("delay_seconds"),
        )
    )


def weekly_trend(hops: DataFrame) -> DataFrame:
    """Compare each segment's weekly volume and mean travel time with the previous calendar week."""
    prev_week_window = (
        Window.partitionBy(*SEGMENT)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        hops.groupBy(*SEGMENT, week_start(utc_date("entered_at")).alias("week_start"))
        .agg(F.count("*").alias("hops"), F.avg("seconds").alias("mean_seconds"))
        .withColumns(
            {
                "prev_hops": F.coalesce(F.max("hops").over(prev_week_window), F.lit(0)),
                "prev_mean_seconds": F.max("mean_seconds").over(prev_week_window),
            }
        )
        .withColumn("time_ratio", F.expr("mean_seconds / prev_mean_seconds"))
    )


def incidents(hops: DataFrame) -> DataFrame:
    """Find clock hours when a segment's mean time is at least ``MIN_INCIDENT_SECONDS`` and over twice its baseline."""
    hops = materialize(
        hops.select(*SEGMENT, "hop_id", "driver_id", "entered_at", "micros")
    )
    return (
        hops.groupBy(period_start("entered_at", HOUR).alias("hour_start"), *SEGMENT)
        .agg(
            F.count("*").alias("hops"),
            F.count_distinct("driver_id").alias("drivers"),
            F.avg("micros").alias("mean"),
        )
        .filter(F.col("mean") >= MIN_INCIDENT_SECONDS * SECOND)
        .join(usual_times(hops), SEGMENT)
        .filter(F.col("mean") > INCIDENT_SLOWDOWN * F.col("usual_micros"))
        .selectExpr(
            "hour_start",
            *SEGMENT,
            "hops",
            "drivers",
            f"mean / {SECOND} AS mean_seconds",
            f"usual_micros / {SECOND} AS usual_seconds",
            "mean / usual_micros AS slowdown",
        )
    )


def driver_pace(hops: DataFrame) -> DataFrame:
    """Compute the ratio of each driver's travel time to other drivers' on the same segments and hours of the day."""
    keys = [*SEGMENT, "hour"]
    driver_totals = materialize(
        hops.groupBy(
            "driver_id", *SEGMENT, hour_of_day("entered_at").alias("hour")
        ).agg(F.count("*").alias("hops"), F.sum("micros").alias("micros"))
    )
    totals = driver_totals.groupBy(*keys).agg(
        F.sum("hops").alias("all_hops"), F.sum("micros").alias("all_micros")
    )
    return (
        lookup_join(driver_totals, totals, keys)
        .withColumn(
            "peer_micros", F.expr("try_divide(all_micros - micros, all_hops - hops)")
        )
        .groupBy("driver_id")
        .agg(
            F.sum("hops").alias("hops"),
            F.expr("sum(if(peer_micros IS NULL, 0, hops)) AS compared_hops"),
            F.expr(
                "sum(if(peer_micros IS NULL, NULL, micros)) / sum(hops * peer_micros) AS pace"
            ),
        )
    )
