"""Trajectory simplification: keep the pings needed to interpolate every position, at its timestamp, within a tolerance.

Every solution retains track endpoints and sharp turns, so the *stretches* between these anchors can be simplified
independently at no loss. This also splits up a driver id shared by several cars, where nearly every ping is a sharp turn.
Within a stretch, the solution is a shortest path over valid shortcuts (Imai and Iri, 1988).
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.geodesy import ECCENTRICITY2, EQUATOR_RADIUS, short_range_m
from streetpulse.operators.cleaning import clean_pings_with_neighbours
from streetpulse.plans.arrays import Arrays, apply_to_batches
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import IterationCheckpointer, materialize
from streetpulse.plans.sizes import repartition_by_keys
from streetpulse.plans.timeline import total

TOLERANCE_M = 25.0

# Maximum stretch size for a single task: four months of pings with no gap or sharp turn.
MAX_STRETCH_PINGS = 2_000_000

# The tolerance circle is approximated by an inscribed polygon with this many pairs of sides, at most 0.5% tighter.
_NUM_DIRECTIONS = 16

# Larger search frontiers are pruned to about this many pings: the latest ones plus an evenly spaced sample.
_BEAM_WIDTH = 64
_PAIRS_PER_BATCH = 2**16


def simplify_tracks(
    pings: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    max_stretch_pings: int = MAX_STRETCH_PINGS,
) -> DataFrame:
    """Return the cleaned pings to retain. The result is independent of partitioning, batching and key splitting."""
    cleaned, timeline = clean_pings_with_neighbours(pings)
    time_columns = {
        f"{prefix}time": F.unix_micros(f"{prefix}event_time")
        for prefix in ("prev_", "", "next_")
    }
    # A ping over twice the tolerance from the line between its neighbours is an anchor: no line can fit all three.
    is_anchor = F.when(
        F.col("is_inner"), _interpolation_error_m("prev_", "next_") > 2 * tolerance_m
    ).otherwise(True)
    flagged = cleaned.withColumns(time_columns).withColumn("is_fixed", is_anchor)
    # An anchor ends one stretch and, unless it is the driver's last ping, starts the next.
    stretch_numbers = (
        "sequence(number - int(is_fixed), number - int(next_time IS NULL))"
    )
    stretches = (
        timeline.running(flagged, number=total(F.expr("int(is_fixed)")))
        .withColumn("number", F.explode(F.expr(stretch_numbers)))
        .select(
            "ping_id",
            "driver_id",
            "time",
            "lat",
            "lng",
            F.xxhash64("driver_id", "number").alias("stretch"),
        )
    )
    partitioned = repartition_by_keys(
        _limit_stretch_size(stretches, tolerance_m, max_stretch_pings), "stretch"
    )
    retained = apply_to_batches(
        partitioned.sortWithinPartitions("stretch", "time"),
        partial(_simplify_stretches, tolerance_m),
        "ping_id bigint, driver_id string, time bigint, lat double, lng double",
        key="stretch",
    )
    return retained.selectExpr(
        "ping_id", "driver_id", "timestamp_micros(time) AS event_time", "lat", "lng"
    )


def _interpolation_error_m(start: str, end: str) -> Column:
    """Return a ping's distance from its position interpolated between two others, given by their column prefixes."""
    fraction = f"((time - {start}time) / ({end}time - {start}time))"
    interpolated = (
        f"({start}{axis} + ({end}{axis} - {start}{axis}) * {fraction})"
        for axis in ("lat", "lng")
    )
    return short_range_m("lat", "lng", *interpolated)


def _limit_stretch_size(
    pings: DataFrame, tolerance_m: float, max_pings: int
) -> DataFrame:
    """Reduce each oversized stretch to its endpoints if that meets the tolerance.

    Otherwise, split it at the ping with the largest error, preferring pings that are not close to either end.
    """
    checkpointer = IterationCheckpointer()
    while True:
        pings = checkpointer.materialize(pings)
        oversized = materialize(
            pings.groupBy("stretch")
            .count()
            .filter(F.col("count") > max_pings)
            .drop("count")
        )
        if oversized.isEmpty():
            return pings
        point = F.struct("time", "lat", "lng")
        oversized_pings = pings.join(oversized, "stretch")
        endpoints = oversized_pings.groupBy("stretch").agg(
            F.min(point).alias("first"), F.max(point).alias("last")
        )
        oversized_pings = lookup_join(
            oversized_pings, endpoints, ["stretch"]
        ).withColumn("metres", _interpolation_error_m("first.", "last."))
        is_interior = (
            "16 * least(time - first.time, last.time - time) >= last.time - first.time"
        )
        split_time = F.expr(
            f"if(max(metres) > {tolerance_m}, max_by(time, struct({is_interior}, metres, time)), NULL) AS cut"
        )
        split_pings = (
            lookup_join(
                oversized_pings,
                oversized_pings.groupBy("stretch").agg(split_time),
                ["stretch"],
            )
            .filter("cut IS NOT NULL OR time IN (first.time, last.time)")
            .withColumn(
                "side",
                F.expr(
                    "explode(if(time <=> cut, array(false, true), array(time > cut)))"
                ),
            )
            .withColumn("stretch", F.xxhash64("stretch", "side"))
        )
        pings = pings.join(oversized, "stretch", "left_anti").unionByName(
            split_pings.select(*pings.columns)
        )


def _simplify_stretches(tolerance_m: float, pings: Arrays) -> Mapping:
    """Simplify all stretches with one breadth-first search. A stretch's first ping is emitted by the preceding stretch."""
    starts = np.flatnonzero(
        np.append(True, pings["stretch"][1:] != pings["stretch"][:-1])
    )
    ends = np.append(starts[1:], len(pings["stretch"])) - 1
    stretch_end = np.repeat(ends, ends - starts + 1)
    predecessors = np.full(len(stretch_end), -1)
    predecessors[starts] = starts
    frontier = starts
    while (
        frontier := _prune_frontier(
            frontier[predecessors[stretch_end[frontier]] < 0], stretch_end
        )
    ).size:
        frontier = _follow_shortcuts(
            pings, frontier, stretch_end, predecessors, tolerance_m
        )

    is_retained = np.zeros(len(stretch_end), bool)
    current = ends
    while current.size:
        is_retained[current] = True
        current = predecessors[current]
        current = current[predecessors[current] != current]
    return {name: values[is_retained] for name, values in pings.items()}


def _prune_frontier(frontier: np.ndarray, stretch_end: np.ndarray) -> np.ndarray:
    start, stop = (
        np.searchsorted(stretch_end[frontier], stretch_end[frontier], side)
        for side in ("left", "right")
    )
    reverse_rank = stop - 1 - np.arange(len(frontier))
    return frontier[
        (reverse_rank < _BEAM_WIDTH // 2)
        | (reverse_rank % np.maximum((stop - start) // (_BEAM_WIDTH // 2), 1) == 0)
    ]


def _follow_shortcuts(
    pings: Arrays,
    sources: np.ndarray,
    stretch_end: np.ndarray,
    predecessors: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return the unvisited pings reachable from any source by a valid shortcut, updating ``predecessors`` in place.

    Each intermediate ping constrains the velocity to a polygon. A shortcut is valid if its velocity lies in all of them.
    Running minima and maxima along each direction check this without testing every ping against every shortcut.
    """
    time = pings["time"]
    lat = pings["lat"]
    lng = pings["lng"]
    angles = np.arange(_NUM_DIRECTIONS) * np.pi / _NUM_DIRECTIONS
    low, high = (
        np.full((len(sources), _NUM_DIRECTIONS), bound) for bound in (-np.inf, np.inf)
    )
    shortcuts, offset = [], 0
    while sources.size:
        num_steps = max(1, min(offset + 4, _PAIRS_PER_BATCH // len(sources)))
        unclipped = sources + np.arange(offset + 1, offset + num_steps + 1)[:, None]
        candidates = np.minimum(unclipped, stretch_end[sources])
        elapsed = time[candidates] - time[sources]
        scale = _metres_per_degree(lat[sources][None])
        north, east = (
            np.stack([lat[candidates] - lat[sources], lng[candidates] - lng[sources]])
            * scale
            / elapsed
        )
        velocity = north[..., None] * np.cos(angles) + east[..., None] * np.sin(angles)
        # Where a degree is longer than at the source, the tolerance shrinks in the source's local projection.
        radius = (
            tolerance_m
            * np.cos(angles[1] / 2)
            * (scale / _metres_per_degree(lat[candidates])).min(axis=0)
            / elapsed
        )
        lower_bounds = np.maximum(
            np.maximum.accumulate(velocity - radius[..., None]), low
        )
        upper_bounds = np.minimum(
            np.minimum.accumulate(velocity + radius[..., None]), high
        )
        is_valid = ((lower_bounds <= velocity) & (velocity <= upper_bounds)).all(axis=2)
        is_new = is_valid & (candidates == unclipped) & (predecessors[candidates] < 0)
        # In this order, a ping's first occurrence comes from its nearest source, so duplicates can be dropped.
        targets, first_indices = np.unique(candidates[is_new], return_index=True)
        shortcuts.append(
            (targets, np.broadcast_to(sources, candidates.shape)[is_new][first_indices])
        )
        is_active = (lower_bounds[-1] <= upper_bounds[-1]).all(axis=1) & (
            candidates[-1] < stretch_end[sources]
        )
        sources, low, high, offset = (
            sources[is_active],
            lower_bounds[-1, is_active],
            upper_bounds[-1, is_active],
            offset + num_steps,
        )
    targets, origins = map(np.concatenate, zip(*shortcuts))
    np.maximum.at(predecessors, targets, origins)
    return np.unique(targets)


def _metres_per_degree(lat: np.ndarray) -> np.ndarray:
    """Return the metres per degree of latitude and of longitude, stacked in that order."""
    ellipsoid_factor = 1 - ECCENTRICITY2 * np.sin(np.radians(lat)) ** 2
    prime_vertical_scale = np.radians(EQUATOR_RADIUS) / np.sqrt(ellipsoid_factor)
    return prime_vertical_scale * np.stack(
        [(1 - ECCENTRICITY2) / ellipsoid_factor, np.cos(np.radians(lat))]
    )
