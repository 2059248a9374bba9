"""Core transform from grid-snapped pings to weighted edges between grid points.

A *group* is usually one driver in one hour of the week. Its *path* is the sequence of its pings' grid points in
time order. Each transition between points is an *edge*, weighted by the group's ping count at the source point.
With a ping every five seconds, this weight measures dwell time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import day_hour
from streetpulse.functions.grid import DEFAULT_GRID, Grid, point_label
from streetpulse.operators.messages import segment_key
from streetpulse.operators.pings import (
    PING_INTERVAL_SECONDS,
    PING_ORDER,
    snap_to_grid,
    valid_pings,
)
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline, total

WEEKLY_GROUP = ["driver_id", "week_hour"]
EDGE_COLUMNS = ["driver_id", "day_hour", "edge_no", "p1", "p2", "edge"]


def weighted_edges(
    points: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return ``edge_no``, ``point``, ``next_point`` and the weight ``edge`` for each point transition in a group.

    Paths are never collected into arrays, and the pings are shuffled once. If the timeline splits a skewed group,
    the much smaller stays table is materialized and used to compute its edge numbers and weights across slices.
    """
    timeline = Timeline(
        points.select(*group_cols, *order_cols, "point"), group_cols, order_cols
    )
    is_move = "point != next_point"
    move_count = total(F.expr(f"int({is_move})"))
    point_window = Window.partitionBy(*timeline.slice_keys, "point")
    stays = timeline.running_per_slice(timeline.stays("point"), edge_no=move_count)
    stays = stays.withColumn("edge", F.sum("length").over(point_window))
    if timeline.is_cut:
        stays = materialize(stays.drop(*order_cols))
        weights = (
            timeline.heavy(stays)
            .groupBy(*group_cols, "point")
            .agg(F.sum("length").alias("in_all_slices"))
        )
        stays = lookup_join(
            timeline.carry_over(stays, edge_no=move_count),
            weights,
            [*group_cols, "point"],
            "left",
        )
        stays = stays.withColumn("edge", F.coalesce("in_all_slices", "edge"))
    return stays.filter(is_move).selectExpr(
        *group_cols, "int(edge_no) edge_no", "point", "next_point", "int(edge) edge"
    )


def weekly_edges(
    pings: DataFrame,
    grid: Grid = DEFAULT_GRID,
    order: Sequence[str] = tuple(PING_ORDER),
) -> DataFrame:
    """Compute ``weighted_edges`` from valid pings per driver and hour of the week, across all weeks."""
    return weighted_edges(snap_to_grid(valid_pings(pings), grid), WEEKLY_GROUP, order)


def add_edge_labels(edges: DataFrame) -> DataFrame:
    """Add the output labels ``day_hour``, ``p1`` and ``p2``. Upstream shuffles use the much smaller numeric IDs."""
    return edges.withColumns(
        {
            "day_hour": day_hour(),
            "p1": point_label("point"),
            "p2": point_label("next_point"),
        }
    )


def driver_edges(
    pings: DataFrame,
    grid: Grid = DEFAULT_GRID,
    order: Sequence[str] = tuple(PING_ORDER),
) -> DataFrame:
    """Return ``weekly_edges`` in the output schema. The ``order`` columns must uniquely identify a ping."""
    return add_edge_labels(weekly_edges(pings, grid, order)).select(*EDGE_COLUMNS)


def path_edges(paths: DataFrame, id_col: str, labels_col: str) -> DataFrame:
    """Compute weighted edges from paths stored as label arrays, one per ``id_col`` value. Null labels are skipped."""
    points = paths.selectExpr(
        id_col, f"posexplode(array_compact({labels_col})) AS (position, point)"
    )
    return weighted_edges(points, [id_col], ["position"]).withColumnsRenamed(
        {"point": "p1", "next_point": "p2"}
    )


def edge_average(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Build the traffic graph: the mean edge weight across drivers per hour of the week and point pair."""
    graph = average_weights(weekly_edges(pings, grid), ["week_hour"])
    return graph.select(
        "day_hour", "p1", "p2", "edge_on_avg", "edges", "drivers", "msg_key"
    )


def average_weights(edges: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Average edge weights across drivers per point pair and ``period_cols``, which must include ``week_hour``."""
    averages = edges.groupBy(*period_cols, "point", "next_point").agg(
        F.avg("edge").alias("edge_on_avg"),
        F.count("*").alias("edges"),
        F.count_distinct("driver_id").alias("drivers"),
    )
    return add_edge_labels(averages).withColumn("msg_key", segment_key())


def point_weights(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Compute the ping count and dwell time in seconds per driver, grid point and hour of the week."""
    counts = (
        snap_to_grid(valid_pings(pings), grid)
        .groupBy(*WEEKLY_GROUP, "point")
        .agg(F.count("*").alias("weight"))
    )
    return counts.select(
        "driver_id",
        day_hour(),
        point_label("point").alias("point"),
        "weight",
        (F.col("weight") * PING_INTERVAL_SECONDS).alias("dwell_seconds"),
    )


def driver_paths(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return each driver's path per hour of the week, as point labels joined by '>'.

    Skewed groups are sorted and converted to strings per slice; only those partial paths are merged into one row.
    """
    points = snap_to_grid(valid_pings(pings), grid).select(
        *WEEKLY_GROUP, *PING_ORDER, "point"
    )
    timeline = Timeline(points, WEEKLY_GROUP, PING_ORDER)
    paths = (
        timeline.sliced(points)
        .repartition(*timeline.slice_keys)
        .groupBy(*timeline.slice_keys)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(*PING_ORDER, point_label("point").alias("label"))
                )
            ).alias("seen")
        )
        .selectExpr(
            *WEEKLY_GROUP,
            "element_at(seen, -1) AS last",
            "array_join(seen.label, '>') AS path",
            "bigint(size(seen)) AS pings",
            "array_distinct(seen.label) AS labels",
        )
    )
    if timeline.is_cut:
        paths = paths.groupBy(*WEEKLY_GROUP).agg(
            F.max("last").alias("last"),
            F.expr(
                "array_join(sort_array(collect_list(struct(last, path))).path, '>') AS path"
            ),
            F.sum("pings").alias("pings"),
            F.expr("array_distinct(flatten(collect_list(labels))) AS labels"),
        )
    return paths.select(
        "driver_id",
        day_hour(),
        "path",
        "pings",
        F.size("labels").alias("points"),
        F.col("last.event_time").alias("last_time"),
    )
