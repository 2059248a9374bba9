"""Map trip requests to grid cells and estimate their travel times from historical trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.clock import SECOND
from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.operators.tracks import SEGMENT, Tracks
from streetpulse.plans.joins import as_of_join, lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_by_keys
from streetpulse.plans.timeline import Timeline, total

# Reported durations outside this range are invalid.
IS_LABELLED = "actual_seconds BETWEEN 1 AND 3600"

_ORIGINS_PER_ROW = 128
_WORD_BITS = 64
_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def assign_request_cells(requests: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Deduplicate requests and add ``from_cell`` and ``to_cell``, which are null for endpoints outside the grid."""
    cells = {
        "from_cell": grid.cell("from_lat", "from_lng"),
        "to_cell": grid.cell("to_lat", "to_lng"),
    }
    return requests.withColumns(cells).dropDuplicates(["request_id"])


def trip_time_from_history(requests: DataFrame, tracks: Tracks) -> DataFrame:
    """Count trips through each request's origin and then its destination, with their minimum and median time."""
    requests = materialize(
        assign_request_cells(requests, tracks.grid).select("request_id", *SEGMENT)
    )
    durations = _cell_pair_durations(tracks, requests.filter("from_cell != to_cell"))
    counts = materialize(durations.groupBy(*SEGMENT, "seconds").count())
    totals = counts.groupBy(*SEGMENT).agg(F.sum("count").alias("trips"))
    cumulative_counts = Timeline(counts, SEGMENT, ["seconds"]).running(
        counts, through=total("count")
    )
    lower, upper = (
        f"min(if(2 * through {op} trips, seconds, NULL))" for op in (">=", ">")
    )
    duration_stats = (
        lookup_join(cumulative_counts, totals, SEGMENT)
        .groupBy(*SEGMENT, "trips")
        .agg(
            F.min("seconds").alias("min_seconds"),
            F.expr(f"({lower} + {upper}) / 2 AS median_seconds"),
        )
    )
    return (
        lookup_join(requests, duration_stats, SEGMENT, "left")
        .fillna(0, ["trips"])
        .drop(*SEGMENT)
    )


def _cell_pair_durations(tracks: Tracks, requested_pairs: DataFrame) -> DataFrame:
    """Compute each trip's travel time in ``seconds`` for every requested cell pair it covers.

    Each trip is reduced to its first and last timestamp per cell, so the array is bounded by the grid's cell count.
    Only requested destinations are emitted for each origin. If a trip visited the destination before reaching
    the origin, an as-of join finds its next visit to the destination.
    """
    trip_pings = materialize(
        tracks.trip_pings()
        .filter("cell IS NOT NULL")
        .selectExpr("trip_id", "cell", "ping_id", "unix_micros(event_time) AS time")
    )
    origins = explode_trip_origins(trip_pings)
    is_requested = f"getbit(destinations[int(stay.cell div {_WORD_BITS})], stay.cell % {_WORD_BITS}) = 1"
    bitmaps = materialize(_destination_bitmaps(requested_pairs, tracks.grid))
    if tracks.grid.size**2 // 8 <= _MAX_BROADCAST_BYTES:
        bitmaps = F.broadcast(bitmaps)
    matches = materialize(
        origins.join(bitmaps, "from_cell").selectExpr(
            "trip_id",
            "from_cell",
            "start",
            f"inline(filter(stays, stay -> stay.last > start AND {is_requested})) AS (to_cell, time, last)",
        )
    )
    # Negate timestamps to make the as-of join search forward.
    revisits = as_of_join(
        matches.filter("time <= start").selectExpr(
            "trip_id", *SEGMENT, "start", "-(start + 1) AS at"
        ),
        trip_pings.selectExpr(
            "trip_id", "cell AS to_cell", "ping_id", "time", "-time AS at"
        ),
        ["trip_id", "to_cell"],
        "at",
        "ping_id",
    )
    output_exprs = [*SEGMENT, f"(time - start) / {SECOND} AS seconds"]
    return (
        matches.filter("time > start")
        .selectExpr(*output_exprs)
        .unionByName(revisits.selectExpr(*output_exprs))
    )


def explode_trip_origins(trip_pings: DataFrame) -> DataFrame:
    """Return one row per trip and ``from_cell`` with all the trip's ``stays``, spreading long trips across tasks."""
    chunks = (
        trip_pings.groupBy("trip_id", "cell")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .groupBy("trip_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "first", "last"))).alias(
                "stays"
            )
        )
        .withColumn(
            "share", F.expr(f"explode(sequence(1, size(stays), {_ORIGINS_PER_ROW}))")
        )
    )
    return repartition_by_keys(chunks, "trip_id", "share").selectExpr(
        "trip_id",
        "stays",
        f"inline(slice(stays, share, {_ORIGINS_PER_ROW})) AS (from_cell, start, last_at_origin)",
    )


def _destination_bitmaps(pairs: DataFrame, grid: Grid) -> DataFrame:
    """Build a destination bitmap per ``from_cell``, with one bit per grid cell (12.5 MB total for 10,000 cells)."""
    dense_bitmap_sql = f"transform(sequence(0, {grid.size // _WORD_BITS}), word -> coalesce(words[word], 0L))"
    return (
        pairs.groupBy("from_cell", F.expr(f"int(to_cell div {_WORD_BITS}) AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, to_cell % {_WORD_BITS})) AS bits"))
        .groupBy("from_cell")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr("from_cell", f"{dense_bitmap_sql} AS destinations")
    )
