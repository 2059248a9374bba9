"""Estimate travel times for planned routes, given as arrays of grid point labels. Each cell transition is a *leg*."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    SECOND,
    hour_of_week,
    micros_between,
)
from streetpulse.functions.expressions import once
from streetpulse.functions.grid import DEFAULT_GRID, LABEL_PREFIX, Grid
from streetpulse.operators.time_table import entry_sql, segment_profiles
from streetpulse.plans.joins import as_of_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_by_keys

FRESHNESS_WINDOW = HOUR


def route_legs(routes: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Deduplicate routes and add ``moves``, the ordered ``segment`` IDs of their legs (null for invalid routes)."""
    label_pattern = rf"\A{LABEL_PREFIX}(0|[1-9]\d*)\z"
    cells = F.transform(
        "point_labels",
        lambda label: F.regexp_extract(label, label_pattern, 1).try_cast("int"),
    )
    is_valid = f"depart_at IS NOT NULL AND size(cells) > 0 AND forall(cells, cell -> cell < {grid.size})"
    move_sql = f"if(from_cell = to_cell, NULL, {_segment_sql(grid)})"
    moves_sql = f"array_compact(zip_with(cells, slice(cells, 2, size(cells)), (from_cell, to_cell) -> {move_sql}))"
    return (
        repartition_by_keys(routes.distinct(), "route_id")
        .withColumn("cells", cells)
        .select(
            "route_id",
            "depart_at",
            once(F.expr(f"if({is_valid}, {moves_sql}, NULL)")).alias("moves"),
        )
        .withColumn("legs", F.array_size("moves"))
    )


def route_eta(
    routes: DataFrame, hops: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Estimate each route's duration from the weekly travel time table, using the hour in which each leg starts.

    A leg's start hour depends on all preceding legs. Travel times for each distinct segment are therefore looked up
    for every hour the route could span (typically two), and a single pass over the route selects among them.
    """
    slowest = "array_max(concat(map_values(by_bucket), map_values(by_hour), array(overall)).seconds) AS slowest"
    profiles = materialize(
        segment_profiles(hops).selectExpr(
            "*", f"{_segment_sql(grid)} AS segment", slowest
        )
    )
    mean = profiles.selectExpr(
        "coalesce(sum(overall.seconds * overall.hops) / sum(overall.hops), 0D)"
    ).first()[0]

    def hour_offset_sql(seconds: str) -> str:
        return f"floor((pmod(unix_micros(depart_at), {HOUR}) + {seconds} * {SECOND}) / {HOUR})"

    max_duration = (F.col("legs") + 1) * F.greatest(
        F.max("slowest").over(Window.partitionBy("route_id")), F.lit(mean)
    )
    hours_sql = f"sequence(week_hour, week_hour + int(least({hour_offset_sql('at_most')}, {HOURS_PER_WEEK - 1})))"
    times_sql = f"transform({hours_sql}, later -> {entry_sql(f'later % {HOURS_PER_WEEK}')}.seconds)"
    eta_sql = f"""aggregate(moves, 0D, (elapsed, segment) ->
        elapsed + coalesce(times[segment][int({hour_offset_sql("elapsed")} % {HOURS_PER_WEEK})], {mean}D))"""
    return (
        route_legs(routes, grid)
        .selectExpr("*", "posexplode_outer(array_distinct(moves)) AS (nth, segment)")
        .withColumns(
            {
                "moves": F.expr("if(nth > 0, NULL, moves)"),
                "week_hour": hour_of_week("depart_at"),
            }
        )
        .join(profiles.select("segment", "slowest"), "segment", "left")
        .withColumn("at_most", max_duration)
        .join(profiles.drop("slowest"), "segment", "left")
        .groupBy("route_id", "depart_at", "legs")
        .agg(
            F.max("moves").alias("moves"),
            F.expr(
                f"map_from_entries(collect_list(if(overall IS NULL, NULL, struct(segment, {times_sql})))) AS times"
            ),
        )
        .selectExpr(
            "route_id",
            "legs IS NOT NULL AS usable",
            "legs",
            "array_size(filter(moves, segment -> times[segment] IS NULL)) AS unknown_legs",
            f"{eta_sql} AS eta_seconds",
        )
    )


def route_eta_as_of(
    routes: DataFrame, hops: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Estimate each valid route's duration from the latest hop completed on each leg as of the departure time."""
    legs = materialize(
        route_legs(routes, grid)
        .filter("legs IS NOT NULL")
        .selectExpr(
            "route_id", "depart_at AS at", "legs", "explode_outer(moves) AS segment"
        )
        .groupBy("route_id", "at", "legs", "segment")
        .agg(F.count("segment").alias("times"))
    )
    hop_times = hops.selectExpr(
        f"{_segment_sql(grid)} AS segment",
        "left_at AS at",
        "hop_id",
        "left_at",
        "micros",
    )
    return (
        as_of_join(
            legs.filter("times > 0"),
            materialize(hop_times),
            ["segment"],
            "at",
            "hop_id",
        )
        .unionByName(legs.filter("times = 0"), allowMissingColumns=True)
        .withColumn("is_fresh", micros_between("left_at", "at") <= FRESHNESS_WINDOW)
        .groupBy("route_id", "legs")
        .agg(
            F.expr("int(sum(if(hop_id IS NULL, 0, times))) AS measured_legs"),
            F.expr("int(sum(if(is_fresh, times, 0))) AS fresh_legs"),
            F.expr(f"coalesce(sum(times * micros), 0) / {SECOND} AS measured_seconds"),
        )
    )


def _segment_sql(grid: Grid) -> str:
    return f"from_cell * {grid.size}L + to_cell"
