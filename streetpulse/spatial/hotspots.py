"""Exact density-based clustering (DBSCAN) of stops, without all-pairs comparisons in dense areas.

Space is partitioned into cubes small enough that any two stops in a cube are neighbours (Gunawan, 2013). All stops
in a dense cube are therefore core points of the same cluster, so only the cubes need to be connected.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.geodesy import to_ecef
from streetpulse.graph.components import connected_components
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import IterationCheckpointer, materialize

NEIGHBOUR_RADIUS_M = 100.0
MIN_CORE_STOPS = 4

_AXES = ("x", "y", "z")
_SIDE_PER_RADIUS = 0.57
_SEARCH_RADIUS_CUBES = 2
_REFINEMENT = 4


def stop_hotspots(
    stops: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_stops: int = MIN_CORE_STOPS,
) -> DataFrame:
    """Cluster stops with DBSCAN and return each stop's ``role`` ('core', 'border' or 'noise') and ``hotspot_id``.

    A hotspot's id is the lowest id among its core stops.
    """
    cube_size = radius_m * _SIDE_PER_RADIUS
    position = F.struct(*(value.alias(axis) for axis, value in to_ecef().items()))
    stops = materialize(
        stops.select("stop_id", position.alias("at")).withColumn(
            "cube", _cube_index(cube_size)
        )
    )
    cube_density = stops.groupBy("cube").agg(
        (F.count("*") >= min_stops).alias("crowded")
    )
    stops = lookup_join(stops, cube_density, ["cube"])

    # Sparse cubes hold fewer than min_stops stops each, which bounds the join fan-out per stop.
    neighbour_pairs = materialize(
        stops.filter("NOT crowded")
        .select("stop_id", "at", _neighbouring_cubes("cube").alias("cube"))
        .join(stops.selectExpr("cube", "stop_id AS other_id", "at AS other_at"), "cube")
        .filter(_euclidean_distance("at", "other_at") <= radius_m)
        .select("stop_id", "other_id")
    )
    core_flags = neighbour_pairs.groupBy("stop_id").agg(
        (F.count("*") >= min_stops).alias("surrounded")
    )
    core_stops = (
        stops.join(core_flags, "stop_id", "left")
        .filter("crowded OR surrounded")
        .select("stop_id", "at", "cube")
    )
    core_stops = materialize(core_stops)
    core_stops = lookup_join(
        core_stops,
        core_stops.groupBy("cube").agg(F.min("stop_id").alias("node")),
        ["cube"],
    )

    hotspots = connected_components(_cube_links(core_stops, cube_size, radius_m))
    core_labels = lookup_join(core_stops, hotspots, ["node"]).selectExpr(
        "stop_id", "component AS own"
    )
    core_neighbours = neighbour_pairs.join(
        core_labels.toDF("other_id", "other"), "other_id"
    )
    neighbour_labels = core_neighbours.groupBy("stop_id").agg(
        F.min("other").alias("near")
    )
    return (
        stops.join(core_labels, "stop_id", "left")
        .join(neighbour_labels, "stop_id", "left")
        .selectExpr(
            "stop_id",
            "CASE WHEN own IS NOT NULL THEN 'core' WHEN near IS NOT NULL THEN 'border' ELSE 'noise' END AS role",
            "coalesce(own, near) AS hotspot_id",
        )
    )


def _cube_links(core_stops: DataFrame, cube_size: float, radius_m: float) -> DataFrame:
    """Return the edges, as ``node`` pairs, between cubes that hold neighbouring core stops. Includes self-loops.

    A pair of bounding boxes is resolved if their sample stops are within ``radius_m`` or their bounds are further
    apart than that. The few unresolved pairs are subdivided, down to single positions if necessary. Their stops are
    checkpointed after each split, so a task holds only one join however many splits dense areas require.
    """
    edge_cols = ["node_a", "node_b"]
    boxes = materialize(_bounding_boxes(core_stops, cube_size))
    pairs = (
        boxes.select(
            F.col("node").alias("node_a"),
            F.col("box").alias("a"),
            _neighbouring_cubes("box.cube").alias("cube"),
        )
        .join(
            boxes.selectExpr("node AS node_b", "box AS b", "box.cube AS cube"), "cube"
        )
        .filter("node_a <= node_b")
    )
    squared_gap_sql = " + ".join(
        f"pow(greatest(a.low.{x} - b.high.{x}, b.low.{x} - a.high.{x}, 0D), 2)"
        for x in _AXES
    )
    edges = None
    checkpointer = IterationCheckpointer()
    while True:
        pairs = materialize(
            pairs.filter(F.expr(f"sqrt({squared_gap_sql})") <= radius_m).select(
                *edge_cols,
                F.col("a.cube").alias("parent_a"),
                F.col("b.cube").alias("parent_b"),
                (_euclidean_distance("a.sample", "b.sample") <= radius_m).alias(
                    "linked"
                ),
            )
        )
        new_edges = pairs.filter("linked").select(*edge_cols).distinct()
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        unresolved_pairs = materialize(
            pairs.join(new_edges, edge_cols, "left_anti").select("parent_a", "parent_b")
        )
        if unresolved_pairs.isEmpty():
            return edges
        cubes_to_split = unresolved_pairs.selectExpr(
            "explode(array(parent_a, parent_b)) AS parent"
        )
        core_stops = checkpointer.materialize(
            core_stops.withColumn("parent", _cube_index(cube_size)).join(
                cubes_to_split, "parent", "left_semi"
            )
        )
        cube_size /= _REFINEMENT
        boxes = materialize(_bounding_boxes(core_stops, cube_size, "parent"))
        pairs = unresolved_pairs.join(
            boxes.toDF("parent_a", "node_a", "a"), "parent_a"
        ).join(boxes.toDF("parent_b", "node_b", "b"), "parent_b")


def _bounding_boxes(
    core_stops: DataFrame, cube_size: float, *extra_keys: str
) -> DataFrame:
    """Aggregate each cube's stops into a ``box`` struct holding their bounds and one sample position."""
    box = F.struct(
        "cube",
        F.struct(*(F.min(f"at.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"at.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        F.min("at").alias("sample"),
    )
    return (
        core_stops.withColumn("cube", _cube_index(cube_size))
        .groupBy(*extra_keys, "node", "cube")
        .agg(box.alias("box"))
        .drop("cube")
    )


def _cube_index(cube_size: float) -> Column:
    return F.struct(
        *(F.floor(F.col(f"at.{axis}") / cube_size).alias(axis) for axis in _AXES)
    )


def _neighbouring_cubes(cube_col: str) -> Column:
    """Explode a cube into itself and every cube that could contain a neighbour of one of its stops."""
    offset_range = range(-_SEARCH_RADIUS_CUBES, _SEARCH_RADIUS_CUBES + 1)
    offsets = ", ".join(
        f"array{offset}"
        for offset in itertools.product(offset_range, repeat=len(_AXES))
    )
    shifted_fields = ", ".join(
        f"{cube_col}.{axis} + offset[{index}] AS {axis}"
        for index, axis in enumerate(_AXES)
    )
    return F.explode(
        F.expr(f"transform(array({offsets}), offset -> struct({shifted_fields}))")
    )


def _euclidean_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance, which at 100 metres is a nanometre shorter than the geodesic."""
    return F.expr(
        "sqrt(" + " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in _AXES) + ")"
    )
