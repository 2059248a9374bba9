"""Street map inference from pings alone: centre lines, junctions and one-way restrictions.

The steps of moving cars are rasterized onto small square tiles, which is the only stage that scales with traffic
volume. Each tile's mean position lies on the centre line. Tiles whose means nearly coincide, such as when a street
runs along a tile boundary, are merged into one node, and nodes are connected where cars pass between them.
Segments are filtered by their own driver count and local traffic only, so a busy street cannot suppress a distant one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.geodesy import LocalProjection
from streetpulse.graph.components import connected_components
from streetpulse.operators.tracks import Tracks
from streetpulse.plans.scratch import IterationCheckpointer, materialize

TILE_M = 50.0

# Minimum support for a segment. With too few distinct drivers, it also needs a minimum share of the traffic on the
# busiest nearby segment; otherwise a few outliers would create false segments beside every main street.
MIN_PASSES = 2
MIN_CONFIRMING_DRIVERS = 5
MIN_TRAFFIC_SHARE = 0.015

# Maximum number of segments added from either side to extend a street or close a gap between connected components.
MAX_GAP_HOPS = 4

# A segment with less than this share of the busiest segment's traffic at both endpoints is a corner shortcut.
MIN_SHARE = 0.15

# A segment is one-way if it has at least this many passes and almost none in the opposite direction.
MIN_ONE_WAY_PASSES = 12
MAX_WRONG_WAY_SHARE = 0.02

# Slower steps are mostly noise. Steps above the short-step duration cut corners and are down-weighted by duration.
_TRACEABLE_STEP_FILTER = "linked AND seconds >= 1 AND metres >= 3 * seconds"
_MAX_SHORT_STEP_SECONDS = 7.5
_DISTRICT_TILES = 12
_TRACE_SPACING_M = 12.5
_MERGE_RADIUS_M = 0.55 * TILE_M
_TILES_PER_ROW = 2**24
_NEIGHBOUR_OFFSETS = [
    row_offset * _TILES_PER_ROW + col_offset
    for row_offset in (-1, 0, 1)
    for col_offset in (-1, 0, 1)
]


def infer_street_map(tracks: Tracks) -> DataFrame:
    """Return one row per straight street segment between two nodes, oriented in its busier direction."""
    projection = tracks.grid.plane
    traces = materialize(
        _sample_traces(tracks.pings.filter(_TRACEABLE_STEP_FILTER), projection)
    )
    tiles = materialize(_with_nodes(_compute_mean_positions(traces, "tile")))
    all_segments = materialize(
        traces.join(tiles.selectExpr("tile", "node AS start"), "tile")
        .join(tiles.selectExpr("tile AS next_tile", "node AS end"), "next_tile")
        .filter("start != end")
        .groupBy(
            F.least("start", "end").alias("a"), F.greatest("start", "end").alias("b")
        )
        .agg(
            F.sum("passes").alias("passes"),
            F.expr("sum(if(start < end, passes, 0)) AS ascending"),
            F.round(F.sum("weight"), 6).alias("weight"),
            F.bit_count(F.bit_or("drivers")).alias("drivers"),
        )
    )
    segments = materialize(
        _drop_corner_shortcuts(
            _add_continuations(_filter_supported_segments(all_segments), all_segments)
        )
    )
    segments = materialize(
        _drop_stubs(materialize(_close_gaps(segments, all_segments)))
    )
    nodes = _compute_mean_positions(tiles, "node").join(
        _compute_node_degrees(segments), "node"
    )
    nodes = materialize(
        nodes.select(
            "node", projection.lat_at("y"), projection.lng_at("x"), F.col("count") >= 3
        ).toDF(*_endpoint_columns(""))
    )
    return (
        segments.selectExpr(
            "if(2 * ascending >= passes, a, b) AS from_node",
            "if(2 * ascending >= passes, b, a) AS to_node",
            "greatest(ascending, passes - ascending) AS forward_passes",
            "least(ascending, passes - ascending) AS backward_passes",
            f"""passes >= {MIN_ONE_WAY_PASSES}
                AND least(ascending, passes - ascending) <= {MAX_WRONG_WAY_SHARE} * passes AS one_way""",
        )
        .join(nodes.toDF(*_endpoint_columns("from_")), "from_node")
        .join(nodes.toDF(*_endpoint_columns("to_")), "to_node")
        .select(
            *_endpoint_columns("from_"),
            *_endpoint_columns("to_"),
            "forward_passes",
            "backward_passes",
            "one_way",
        )
    )


def _endpoint_columns(prefix: str) -> list[str]:
    return [prefix + name for name in ("node", "lat", "lng", "junction")]


def _sample_traces(steps: DataFrame, projection: LocalProjection) -> DataFrame:
    """Sample each step at even intervals and aggregate count, weight and mean position by ``tile`` and ``next_tile``.

    ``drivers`` is a 64-bit bitmap of hashed driver ids, which is enough to distinguish a few drivers from many.
    """

    def interpolate(axis: str, sample: str) -> str:
        return f"if({sample} = parts, {axis}1, {axis}0 + ({axis}1 - {axis}0) * ({sample}) / parts)"

    def get_tile_id(sample: str) -> Column:
        row, col = (
            F.expr(f"floor({interpolate(axis, sample)} / {TILE_M})") for axis in "yx"
        )
        return row * _TILES_PER_ROW + col

    endpoints = {
        "x0": projection.x("prev_lng"),
        "y0": projection.y("prev_lat"),
        "x1": projection.x(),
        "y1": projection.y(),
    }
    return (
        steps.withColumns(
            endpoints | {"parts": F.ceil(F.col("metres") / _TRACE_SPACING_M)}
        )
        .withColumn(
            "weight", F.expr(f"pow(least(1, {_MAX_SHORT_STEP_SECONDS} / seconds), 2)")
        )
        .withColumn("driver", F.expr("shiftleft(1L, hash(driver_id))"))
        .selectExpr(
            *endpoints,
            "parts",
            "weight",
            "driver",
            "explode(sequence(0, parts - 1)) AS sample",
        )
        .groupBy(
            get_tile_id("sample").alias("tile"),
            get_tile_id("sample + 1").alias("next_tile"),
        )
        .agg(
            F.count("*").alias("passes"),
            F.sum("weight").alias("weight"),
            F.bit_or("driver").alias("drivers"),
            *(
                F.expr(
                    f"sum({interpolate(axis, 'sample')} * weight) / sum(weight) AS {axis}"
                )
                for axis in "xy"
            ),
        )
    )


def _compute_mean_positions(df: DataFrame, key: str) -> DataFrame:
    weighted_means = (
        F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}") for axis in "xy"
    )
    return df.groupBy(key).agg(
        F.round(F.sum("weight"), 6).alias("weight"), *weighted_means
    )


def _with_nodes(tiles: DataFrame) -> DataFrame:
    """Assign each tile a ``node``: the highest-weight tile, itself included, whose mean is within the merge radius."""
    return (
        tiles.withColumn("offset", F.explode(F.lit(_NEIGHBOUR_OFFSETS)))
        .withColumn("other", F.col("tile") + F.col("offset"))
        .join(tiles.toDF("other", "other_weight", "other_x", "other_y"), "other")
        .filter(f"hypot(x - other_x, y - other_y) <= {_MERGE_RADIUS_M}")
        .groupBy(*tiles.columns)
        .agg(F.expr("max_by(other, struct(other_weight, other)) AS node"))
    )


def _filter_supported_segments(segments: DataFrame) -> DataFrame:
    """Keep segments with enough drivers or a sufficient share of local traffic, unless they come mainly from long steps."""
    half_row = _TILES_PER_ROW // 2
    row = f"floor((a + {half_row}) / {_TILES_PER_ROW})"
    col = f"pmod(a + {half_row}, {_TILES_PER_ROW})"
    district = f"floor({row} / {_DISTRICT_TILES}) * {_TILES_PER_ROW} + {col} DIV {_DISTRICT_TILES}"
    with_district = segments.withColumn("district", F.expr(district))
    neighbourhood_stats = (
        with_district.withColumn("offset", F.explode(F.lit(_NEIGHBOUR_OFFSETS)))
        .groupBy(F.expr("district + offset AS district"))
        .agg(
            F.max("weight").alias("busiest"),
            (F.sum("weight") / F.sum("passes")).alias("usual_weight"),
        )
    )
    return (
        with_district.join(neighbourhood_stats, "district")
        .filter(
            f"passes >= {MIN_PASSES} AND (drivers >= {MIN_CONFIRMING_DRIVERS} OR weight >= {MIN_TRAFFIC_SHARE} * busiest)"
        )
        .filter(f"weight >= least(passes * usual_weight / 2, {MIN_SHARE} * busiest)")
        .select(*segments.columns)
    )


def _add_continuations(segments: DataFrame, all_segments: DataFrame) -> DataFrame:
    """Add segments with at least half the traffic of a retained neighbour, so quiet streets stay intact near busy ones."""
    checkpointer = IterationCheckpointer()
    candidates = all_segments.filter(F.col("passes") >= MIN_PASSES).selectExpr(
        "*", "explode(array(a, b)) AS node"
    )
    segments = checkpointer.materialize(segments)
    for _ in range(MAX_GAP_HOPS):
        min_weights = (
            _to_bidirectional(segments)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("strength.weight").alias("quietest"))
        )
        continuations = (
            candidates.join(min_weights, "node")
            .filter("2 * weight >= quietest")
            .select(*segments.columns)
        )
        segments = checkpointer.materialize(segments.union(continuations).distinct())
    return segments


def _close_gaps(segments: DataFrame, all_segments: DataFrame) -> DataFrame:
    """Expand connected components along ``all_segments`` and link each pair that meets by its lowest-cost path.

    A segment's cost is the inverse of its traffic weight.
    """
    edges = all_segments.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)",
        "1 / weight AS step",
        "struct(a, b) AS piece",
    )
    empty_path = F.array().cast("array<struct<a: bigint, b: bigint>>").alias("way")
    best_paths = connected_components(segments.select("a", "b")).select(
        "*", F.lit(0.0).alias("cost"), empty_path
    )
    checkpointer = IterationCheckpointer()

    def extend_paths(paths: DataFrame) -> DataFrame:
        steps = paths.join(edges, "node")
        return steps.selectExpr(
            "other AS node",
            "component",
            "cost + step AS cost",
            "array_append(way, piece) AS way",
        )

    for _ in range(MAX_GAP_HOPS):
        candidates = best_paths.unionByName(extend_paths(best_paths)).groupBy("node")
        cheapest = candidates.agg(
            F.min(F.struct("cost", "component", "way")).alias("best")
        )
        best_paths = checkpointer.materialize(cheapest.select("node", "best.*"))
    gap_segments = (
        extend_paths(best_paths)
        .join(best_paths.selectExpr("node", "struct(*) AS met"), "node")
        .filter("component < met.component")
        .groupBy("component", "met.component")
        .agg(
            F.expr(
                "min(struct(cost + met.cost AS cost, concat(way, met.way) AS way)).way AS way"
            )
        )
        .selectExpr("inline(way)")
    )
    return all_segments.join(
        segments.select("a", "b").union(gap_segments), ["a", "b"], "left_semi"
    )


def _to_bidirectional(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)",
        "struct(weight, a AS low, b AS high) AS strength",
    )


def _compute_node_degrees(segments: DataFrame) -> DataFrame:
    return _to_bidirectional(segments).groupBy(F.col("a").alias("node")).count()


def _drop_stubs(segments: DataFrame) -> DataFrame:
    """Drop single-segment dead ends. They come from noise and would create false junctions."""
    degrees = _compute_node_degrees(segments)
    return (
        segments.join(degrees.toDF("a", "degree_a"), "a")
        .join(degrees.toDF("b", "degree_b"), "b")
        .filter("least(degree_a, degree_b) > 1 OR greatest(degree_a, degree_b) = 2")
        .select(*segments.columns)
    )


def _drop_corner_shortcuts(segments: DataFrame) -> DataFrame:
    """Drop the lowest-weight edge of every triangle, and segments with a low share of the traffic at both endpoints.

    Each node connects only to its few spatial neighbours, so triangle enumeration is linear.
    """
    edges = _to_bidirectional(segments)
    triangle_shortcuts = (
        edges.filter("a < b")
        .join(edges.toDF("a", "via", "first"), "a")
        .join(edges.toDF("via", "b", "second"), ["via", "b"])
        .filter("strength < least(first, second)")
    )
    max_weights = edges.groupBy("a").agg(F.max("strength.weight"))
    return (
        segments.join(triangle_shortcuts, ["a", "b"], "left_anti")
        .join(max_weights.toDF("a", "busiest_a"), "a")
        .join(max_weights.toDF("b", "busiest_b"), "b")
        .filter(f"weight >= {MIN_SHARE} * least(busiest_a, busiest_b)")
        .select(*segments.columns)
    )
