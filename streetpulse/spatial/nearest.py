"""Exact nearest-neighbour search over an irregular set of places, at any distance and without a cross join."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.expressions import once
from streetpulse.functions.geodesy import is_valid_coordinate
from streetpulse.plans.arrays import Arrays, apply_to_cogroups
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_if_small
from streetpulse.settings import MAX_BROADCAST_PLACES
from streetpulse.spatial.ball_tree import TOLERANCE_M, BallTree

_MATCH_SCHEMA = "place_id bigint, metres double"

_PLACES_PER_TILE = 5_000
_MAX_TILES = 1_000_000
_POINTS_PER_GROUP = 50_000


def find_nearest_place(
    pings: DataFrame, places: DataFrame, tie_m: float = 1.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each ``ping_id`` and its ``keep`` columns with the nearest ``place_id`` and geodesic distance ``metres``.

    Distances are compared in whole multiples of ``tie_m``, with ties broken by the lowest id. Both columns are null
    if no place has valid coordinates. A small set of places is broadcast; a large one is partitioned into tiles.
    """
    pings = repartition_if_small(pings.select("ping_id", *keep, "lat", "lng"))
    places = materialize(
        places.filter(is_valid_coordinate())
        .groupBy("lat", "lng")
        .agg(F.min("place_id").alias("place_id"))
    )
    num_places = places.count()
    if num_places == 0:
        return pings.selectExpr(
            "ping_id", *keep, "bigint(NULL) AS place_id", "double(NULL) AS metres"
        )
    broadcast_limit = MAX_BROADCAST_PLACES.get(pings.sparkSession)
    if num_places <= broadcast_limit:
        return pings.withColumn(
            "match", once(_query_nearest_place(_build_ball_tree(places), tie_m))
        ).select("ping_id", *keep, "match.*")
    num_tiles = min(
        num_places // min(broadcast_limit, _PLACES_PER_TILE) + 1, _MAX_TILES
    )
    matches = _find_nearest_by_tiles(pings.drop(*keep), places, num_tiles, tie_m)
    return pings.select("ping_id", *keep).join(matches, "ping_id") if keep else matches


def _find_nearest_by_tiles(
    pings: DataFrame, places: DataFrame, num_tiles: int, tie_m: float
) -> DataFrame:
    """Find nearest places using tiles around uniformly sampled pivots, so tiles are smaller where places are dense.

    Only the pivots and tile radii are broadcast. Each ping is first matched within its nearest pivot's tile. The few
    pings closer to the tile border than to that match are then checked against all tiles within the search radius.
    """
    place_hash = F.xxhash64("place_id")
    pivots = (
        places.groupBy(F.pmod(place_hash, num_tiles))
        .agg(F.min_by(F.struct("*"), place_hash).alias("pivot"))
        .select("pivot.*")
    )
    pivots = materialize(pivots)
    tiled_places = places.withColumn(
        "pivot", _query_nearest_place(_build_ball_tree(pivots), tie_m=1e-6)
    )
    tiled_places = materialize(
        tiled_places.selectExpr(
            *places.columns, "pivot.place_id AS tile", "pivot.metres AS from_pivot"
        )
    )
    radii = tiled_places.groupBy(F.col("tile").alias("place_id")).agg(
        F.max("from_pivot").alias("extent")
    )
    candidate_tiles = _candidate_tiles(
        _build_ball_tree(pivots.join(radii, "place_id")), tie_m
    )

    tiled_pings = pings.withColumn("tiles", candidate_tiles).selectExpr(
        *pings.columns,
        "tiles[0].tile AS tile",
        "coalesce(get(tiles, 1).at_least, double('inf')) AS to_border",
    )
    initial_matches = materialize(
        _search_tiles(tiled_pings, tiled_places, tie_m).drop("tile")
    )
    search_radius = F.col("metres") + tie_m + TOLERANCE_M
    is_resolved = F.col("to_border") > search_radius
    visits = (
        initial_matches.filter(~is_resolved)
        .select("*", F.inline(candidate_tiles))
        .filter(F.col("at_least") <= search_radius)
    )
    refined_matches = (
        _search_tiles(visits.select(*pings.columns, "tile"), tiled_places, tie_m)
        .groupBy("ping_id")
        .agg(
            F.min(
                F.struct(F.floor(F.col("metres") / tie_m), "place_id", "metres")
            ).alias("best")
        )
        .select("ping_id", "best.place_id", "best.metres")
    )
    return (
        initial_matches.filter(is_resolved)
        .select(*refined_matches.columns)
        .unionByName(refined_matches)
    )


def _candidate_tiles(pivot_tree: BallTree, tie_m: float) -> Column:
    """Return the tiles that may contain a position's nearest place, starting with the position's own tile.

    ``at_least`` is a lower bound on the distance to a tile's places. A place is closer to its own pivot than to the
    position's pivot, so by the triangle inequality its distance is at least half the difference between the
    position's distances to the two pivots.
    """

    def find_candidates(lat: np.ndarray, lng: np.ndarray) -> pa.Array:
        query_idx, tile_ids, distances = pivot_tree.contenders(lat, lng, tie_m)
        order = np.lexsort((distances, query_idx))
        offsets = np.searchsorted(query_idx, np.arange(len(lat) + 1))
        lower_bounds = (distances[order] - distances[order][offsets[query_idx]]) / 2
        entries = pa.StructArray.from_arrays(
            [tile_ids[order], lower_bounds], ["tile", "at_least"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    return _apply_position_udf(
        find_candidates, "array<struct<tile: bigint, at_least: double>>"
    )


def _search_tiles(
    visits: DataFrame, tiled_places: DataFrame, tie_m: float
) -> DataFrame:
    """Add the nearest place in the tile to each (ping, tile) row of ``visits``. Hot tiles are salted to limit skew."""

    def search_tile(group: Arrays, tile: Arrays) -> Mapping:
        ids, distances = BallTree(tile["place_id"], tile["lat"], tile["lng"]).nearest(
            group["lat"], group["lng"], tie_m
        )
        return {**group, "place_id": ids, "metres": distances}

    visits = materialize(visits)
    salt_counts = materialize(
        visits.groupBy("tile").agg(
            F.ceil(F.count("*") / _POINTS_PER_GROUP).alias("salts")
        )
    )
    return apply_to_cogroups(
        visits.join(salt_counts, "tile").selectExpr(
            *visits.columns, "pmod(xxhash64(ping_id), salts) AS salt"
        ),
        tiled_places.join(salt_counts, "tile").selectExpr(
            "tile", "place_id", "lat", "lng", "explode(sequence(0L, salts - 1)) salt"
        ),
        ["tile", "salt"],
        search_tile,
        f"{visits.schema.toDDL()}, {_MATCH_SCHEMA}",
    )


def _build_ball_tree(places: DataFrame) -> BallTree:
    """Collect ``places`` to the driver and build a ball tree. The caller must ensure the row count is bounded."""
    table = places.toArrow()
    columns = [
        name for name in ("place_id", "lat", "lng", "extent") if name in places.columns
    ]
    return BallTree(*(table[name].to_numpy() for name in columns))


def _query_nearest_place(tree: BallTree, tie_m: float) -> Column:
    def find_nearest(lat: np.ndarray, lng: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            tree.nearest(lat, lng, tie_m), ["place_id", "metres"]
        )

    return _apply_position_udf(find_nearest, _MATCH_SCHEMA)


def _apply_position_udf(
    func: Callable[[np.ndarray, np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of positions as an Arrow UDF. PySpark broadcasts it with the tree in its closure."""

    def apply(lat: pa.Array, lng: pa.Array) -> pa.Array:
        return func(lat.to_numpy(), lng.to_numpy())

    return F.arrow_udf(apply, return_type)("lat", "lng")
