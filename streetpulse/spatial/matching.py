"""Map matching: infer each trip's most likely contiguous path of cells from noisy, incomplete pings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND, micros_between
from streetpulse.functions.geodesy import short_range_m
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.graph.travel import select_router
from streetpulse.operators.cleaning import clean_pings
from streetpulse.operators.pings import PING_ORDER
from streetpulse.operators.tracks import MAX_SPEED_MPS, SEGMENT, Tracks
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.timeline import Timeline, total

# A ping within this distance of a cell border may belong to the adjacent cell.
NOISE_M = 10.0

# Runs with fewer pings than this between two impossible jumps are treated as outliers.
MIN_RUN_PINGS = 3

# Additive smoothing, so that unobserved transitions between adjacent cells have a non-zero probability.
_UNSEEN_HOP_PSEUDOCOUNT = 0.05


def match_tracks(pings: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the matched path, one row per ``step_no``, of each trip in ``Tracks.trips`` with pings on the grid.

    Cleaned pings well inside a cell are marked ``observed``, as are the path's endpoints. Gaps between them, including
    outliers and off-grid sections, are filled with the most likely path under a Markov chain of adjacent-cell
    transitions fitted to all hops, and ``passed_at`` is interpolated. Consecutive cells are adjacent unless ``part_no``
    increases, which marks a jump too fast for one car and so a driver id shared by several cars.
    """
    plausible_pings = materialize(_filter_plausible_pings(Tracks(pings, grid)))
    tracks = Tracks(plausible_pings, grid)
    anchors = materialize(_select_anchor_pings(plausible_pings, grid))
    router = select_router(
        materialize(_compute_transition_costs(tracks.hops(), grid)), 8 * grid.size, grid
    )
    gap_paths = router.cheapest(
        anchors.filter(~_cells_are_adjacent(grid)).select(*SEGMENT).distinct(),
        with_path=True,
    )
    legs = lookup_join(anchors, gap_paths, SEGMENT, "left").withColumn(
        "cells", F.expr("coalesce(slice(path, 1, size(path) - 1), array(from_cell))")
    )
    return (
        Timeline(anchors, ["trip_id"], PING_ORDER)
        .running(legs, steps=total(F.size("cells")))
        .selectExpr("*", "posexplode(cells) AS (index, cell)")
        .selectExpr(
            "trip_id",
            "driver_id",
            "steps - size(cells) + index + 1 AS step_no",
            "cell",
            "index = 0 AS observed",
            """if(index = 0, event_time, timestamp_micros(unix_micros(last_seen_at)
                + (unix_micros(arrives_at) - unix_micros(last_seen_at)) * index div size(cells))) AS passed_at""",
            "int(part_no) AS part_no",
        )
    )


def _filter_plausible_pings(tracks: Tracks) -> DataFrame:
    """Return cleaned, on-grid trip pings, dropping short runs between jumps. A trip's longest run is always kept."""
    ping_cols = ["trip_id", "driver_id", *PING_ORDER, "lat", "lng", "cell"]
    pings = materialize(
        tracks.trip_pings().selectExpr(
            *ping_cols, "event_time > started_at AS is_later"
        )
    )
    nonzero_duration_trips = pings.filter("is_later").select("trip_id").distinct()
    cleaned_pings = lookup_join(
        clean_pings(pings), nonzero_duration_trips, ["trip_id"], "left_semi"
    )
    runs = materialize(
        _assign_run_numbers(materialize(cleaned_pings.filter("cell IS NOT NULL")))[
            0
        ].select(*ping_cols, "part_no")
    )
    run_sizes = runs.groupBy("trip_id", "part_no").count()
    longest_runs = run_sizes.groupBy("trip_id").agg(
        F.expr("max_by(part_no, struct(count, -part_no)) AS part_no")
    )
    valid_runs = (
        run_sizes.filter(F.col("count") >= MIN_RUN_PINGS)
        .drop("count")
        .union(longest_runs)
    )
    return lookup_join(runs, valid_runs, ["trip_id", "part_no"], "left_semi").select(
        *ping_cols
    )


def _assign_run_numbers(pings: DataFrame) -> tuple[DataFrame, Timeline]:
    """Add ``part_no``, which starts at 1 and increments at each impossible jump within a trip.

    Returns the numbered pings and a timeline keyed by trip and run.
    """
    timeline = Timeline(pings, ["trip_id"], PING_ORDER)
    max_distance_m = (
        MAX_SPEED_MPS * micros_between("prev_event_time", "event_time") / SECOND
    )
    run_start_flag = F.when(
        short_range_m("prev_lat", "prev_lng", "lat", "lng") <= max_distance_m, 0
    ).otherwise(1)
    numbered_pings = timeline.running(
        timeline.with_previous("event_time", "lat", "lng"),
        part_no=total(run_start_flag),
    )
    return numbered_pings, timeline.also_keyed_by("part_no")


def _select_anchor_pings(pings: DataFrame, grid: Grid) -> DataFrame:
    """Return the first reliable ping of each cell visit, with the next reliable cell and the time gap before it."""
    pings, timeline = _assign_run_numbers(pings)
    reliable_pings = timeline.look_around(
        pings, leader=("ping_id", -1), follower=("ping_id", 1)
    ).filter(F.expr("leader IS NULL OR follower IS NULL") | _is_clear_of_borders(grid))
    cell_entries = timeline.look_around(
        reliable_pings, cell_before=("cell", -1), time_before=("event_time", -1)
    ).filter("NOT cell <=> cell_before")
    legs = timeline.look_around(
        cell_entries,
        to_cell=("cell", 1),
        last_seen_at=("time_before", 1),
        arrives_at=("event_time", 1),
    )
    return legs.selectExpr(
        "trip_id",
        "part_no",
        "driver_id",
        *PING_ORDER,
        "cell AS from_cell",
        "to_cell",
        "last_seen_at",
        "arrives_at",
    )


def _is_clear_of_borders(grid: Grid) -> Column:
    centre_lat, centre_lng = grid.centre("cell")
    return F.expr(
        f"""
        abs(lat - {centre_lat}) <= {grid.lat_step / 2 - NOISE_M / grid.plane.metres_per_lat}D
        AND abs(lng - {centre_lng}) <= {grid.lng_step / 2 - NOISE_M / grid.plane.metres_per_lng}D"""
    )


def _cells_are_adjacent(grid: Grid) -> Column:
    row_distance = F.abs(grid.row("from_cell") - grid.row("to_cell"))
    return (row_distance <= 1) & (
        F.abs(grid.col("from_cell") - grid.col("to_cell")) <= 1
    )


def _compute_transition_costs(hops: DataFrame, grid: Grid) -> DataFrame:
    """Return every transition between adjacent cells, with its negative log probability as the ``cost``."""
    offsets = [
        row_offset * grid.cols + col_offset
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    ]
    candidate_transitions = (
        hops.sparkSession.range(grid.size)
        .select(
            F.col("id").cast("int").alias("from_cell"),
            F.explode(F.lit(offsets)).alias("offset"),
        )
        .selectExpr("from_cell", "from_cell + offset AS to_cell", "0 AS seen")
        .filter(f"to_cell != from_cell AND to_cell >= 0 AND to_cell < {grid.size}")
    )
    return (
        candidate_transitions.unionByName(hops.selectExpr(*SEGMENT, "1 AS seen"))
        .filter(_cells_are_adjacent(grid))
        .groupBy(*SEGMENT)
        .agg((F.sum("seen") + _UNSEEN_HOP_PSEUDOCOUNT).alias("hops"))
        .select(
            *SEGMENT,
            F.log(
                F.sum("hops").over(Window.partitionBy("from_cell")) / F.col("hops")
            ).alias("cost"),
        )
    )
