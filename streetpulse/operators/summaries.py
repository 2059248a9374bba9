"""Approximate aggregates using bounded-size sketches, and deterministic driver sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import hour_of_day, week_start, utc_date
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.pings import pings_in_cells, valid_pings
from streetpulse.operators.tracks import SEGMENT

ALL_TIME = "all"
SAMPLE_SEED = 20240226

# 2^13 registers: at most 8 KB per sketch and a standard error of 1.2%.
_DRIVER_SKETCH_BITS = 13
# Limits the rank error to 0.1%.
_QUANTILE_ACCURACY = 1000


def daily_driver_sketches(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the ping count and a HyperLogLog sketch of driver IDs per cell and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("driver_id"), _DRIVER_SKETCH_BITS)
    return (
        pings_in_cells(pings, grid)
        .groupBy("cell", utc_date("event_time").alias("day"))
        .agg(F.count("*").alias("pings"), sketch.alias("sketch"))
    )


def drivers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Return ping counts and approximate distinct driver counts per cell, for each week and for all time."""
    periods = F.array(week_start(F.col("day")).cast("string"), F.lit(ALL_TIME))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("cell", "period")
        .agg(
            F.sum("pings").alias("pings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("drivers"),
        )
    )


def time_quantiles(hops: DataFrame) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of each segment's travel time."""
    percentiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        hops.groupBy(*SEGMENT)
        .agg(F.count("*").alias("hops"), percentiles.alias("q"))
        .selectExpr(
            *SEGMENT,
            "hops",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )


def busiest_segments(hops: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy-hitter segments for each hour of the day.

    Includes every segment with at least ``min_share`` of the hour's hops, and none with less than half that share.
    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. The sketch is sized for
    an error below a quarter of ``min_share``, so three quarters of ``min_share`` is a safe threshold.
    """
    top_k = round(2 / min_share)
    num_counters = round(20 / min_share)
    return (
        hops.groupBy(hour_of_day("entered_at").alias("hour_of_day"))
        .agg(
            F.count("*").alias("total_hops"),
            F.expr(
                f"approx_top_k(shiftleft(bigint(from_cell), 32) + to_cell, {top_k}, {num_counters}) AS top"
            ),
        )
        .selectExpr("hour_of_day", "total_hops", "inline(top)")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_hops"))
        .selectExpr(
            "hour_of_day",
            "int(shiftright(item, 32)) AS from_cell",
            "int(item % shiftleft(1L, 32)) AS to_cell",
            "count AS hops",
            "total_hops",
        )
    )


def is_sampled(num_buckets: int = 10, seed: int = SAMPLE_SEED) -> Column:
    """Return a predicate that selects about one in ``num_buckets`` drivers, based only on the driver ID and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), "driver_id"), num_buckets) == 0


def sampled_pings(
    pings: DataFrame, num_buckets: int = 10, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all valid pings for the sampled drivers."""
    return valid_pings(pings).filter(is_sampled(num_buckets, seed))


def sample_report(
    pings: DataFrame, num_buckets: int = 10, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return each driver's valid ping count, with a ``chosen`` flag marking the sampled drivers."""
    counts = valid_pings(pings).groupBy("driver_id").agg(F.count("*").alias("pings"))
    return counts.withColumn("chosen", is_sampled(num_buckets, seed))
