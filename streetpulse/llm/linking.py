"""Find connected components of similar nodes, comparing only within groups and without materializing all pairs.

Each task processes whole *tiles* of bounded size, skips pairs it has already connected, and emits a spanning forest.
A small group is a single tile. An oversized group is split into blocks with its most central member replicated to
each, which links a cluster of near-duplicates in linear time. Only nodes still outside the group's largest component
are then compared with the other blocks, tile by tile. No link is missed, regardless of group size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.graph.components import connected_components
from streetpulse.llm.documents import prepare_join_side
from streetpulse.llm.words import lengths_to_offsets
from streetpulse.plans.arrays import align_batches_to_groups
from streetpulse.plans.sizes import repartition_by_keys

# Takes node payloads and returns a vectorized match predicate over pairs, given as two arrays of payload indices.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_BYTES_PER_SWEEP = 4 * 1024 * 1024


def link_within_groups(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each ``node`` that has a match in any group, with the lowest connected node id as its ``component``.

    ``members`` has integer ``group`` and ``node`` columns, a ``rank`` that is lowest for central nodes, the node's
    ``load`` as a fraction of one block, and its ``payload``. It is scanned several times, so should be cheap to read.
    """
    oversized_groups = prepare_join_side(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("load")).alias("blocks"),
            F.min_by("node", "rank").alias("centre"),
        )
        .filter("blocks > 1")
    )
    block_ids_expr = "if(node = centre, sequence(0, blocks - 1), array(pmod(xxhash64(node), coalesce(blocks, 1))))"
    tiles = (
        members.join(oversized_groups, "group", "left")
        .withColumn("block", F.explode(F.expr(block_ids_expr)))
        .withColumns(
            {
                "tile": F.xxhash64("group", "block"),
                "part": F.col("node"),
                "side": F.lit(0),
            }
        )
    )
    components = connected_components(_find_spanning_links(tiles, matcher))
    if oversized_groups.isEmpty():
        return components

    def get_member_components(groups: DataFrame) -> DataFrame:
        rows = members.join(groups, "group").join(components, "node", "left")
        return rows.withColumn("part", F.coalesce("component", "node"))

    disconnected_groups = prepare_join_side(
        get_member_components(oversized_groups)
        .groupBy("group", "part")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(F.struct("load", "part")).alias("largest"),
            F.sum("load").alias("total"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "group",
            "largest.part core",
            "ceil(total - largest.load) n_rest",
            "ceil(largest.load) n_core",
        )
    )
    if disconnected_groups.isEmpty():
        return components
    block_expr = "if(part = core, n_rest + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_rest))"
    tiles = (
        repartition_by_keys(get_member_components(disconnected_groups), "group", "node")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.explode(
                F.expr("sequence(0, if(part = core, n_rest, n_rest + n_core) - 1)")
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "group", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .withColumn("side", F.expr("int(sign(block - partner))"))
    )
    return connected_components(components.union(_find_spanning_links(tiles, matcher)))


def _find_spanning_links(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges connecting the components (``part``) that have matching rows in the same ``tile``.

    Two rows are compared only if their ``side`` values sum to 0.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            starts = _run_starts(batch["tile"].to_numpy())
            splits = starts[
                _run_starts(
                    lengths_to_offsets(batch["bytes"].to_numpy())[starts]
                    // _BYTES_PER_SWEEP
                )
            ].tolist()
            for start, end in zip(splits, [*splits[1:], len(batch)]):
                yield _match_within_tiles(batch[start:end], matcher)

    rows = tiles.select(
        "tile",
        "rank",
        "node",
        "part",
        "side",
        "payload",
        F.octet_length("payload").alias("bytes"),
    )
    return (
        repartition_by_keys(rows, "tile")
        .sortWithinPartitions("tile", "rank", "node")
        .mapInArrow(link_partition, "a bigint, b bigint")
    )


def _match_within_tiles(tiles: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Build a spanning forest of matches, vectorized across tiles.

    Each iteration compares a tile's first row (the pivot) with its other rows, then drops the pivot. A tile is
    finished once its remaining rows are all connected.
    """
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    _, first_rows, node_idx = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    part_ids, part_idx = np.unique(tiles["part"].to_numpy(), return_inverse=True)
    is_match = matcher(tiles["payload"].take(first_rows))
    roots = np.arange(len(part_ids))
    rows = np.arange(len(tiles))
    while rows.size:
        starts = _run_starts(tile[rows])
        sizes = np.diff(starts, append=len(rows))
        pivots = np.repeat(rows[starts], sizes)
        is_disconnected = roots[part_idx[pivots]] != roots[part_idx[rows]]
        candidates = np.flatnonzero(is_disconnected & (side[pivots] + side[rows] == 0))
        matched = candidates[
            is_match(node_idx[pivots[candidates]], node_idx[rows[candidates]])
        ]
        roots = _union_components(
            roots, part_idx[pivots[matched]], part_idx[rows[matched]]
        )
        rows = rows[
            np.repeat(np.logical_or.reduceat(is_disconnected, starts), sizes)
            & (rows != pivots)
        ]
    is_merged = part_ids[roots] != part_ids
    return pa.record_batch({"a": part_ids[roots][is_merged], "b": part_ids[is_merged]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disconnected := roots[a] != roots[b]).any():
        a = roots[a[is_disconnected]]
        b = roots[b[is_disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
