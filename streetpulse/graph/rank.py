"""Weighted PageRank of grid cells, using alternating domain decomposition (Schwarz, 1870)."""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.grid import DEFAULT_GRID, Grid
from streetpulse.plans.arrays import Arrays, apply_to_cogroups
from streetpulse.plans.scratch import IterationCheckpointer, materialize

DAMPING = 0.85

# Tile side length and the tile shift between passes, both in cells.
_TILE_SIDE = 48
_TILE_SHIFT = 16

# After this many iterations, damping has reduced the remaining rank mass to the level of rounding error.
_MAX_ITERATIONS = math.ceil(math.log(1e-15, DAMPING))


def compute_cell_pagerank(
    links: DataFrame, grid: Grid = DEFAULT_GRID, tolerance: float = 1e-8
) -> DataFrame:
    """Return each cell's inbound and outbound hop counts and its hop-weighted PageRank score.

    Teleportation is uniform, including from dangling nodes, so scores are proportional to the expected visits of
    random walks that start once in each cell and end on teleporting. Each pass propagates residual rank within every
    tile until it decays or crosses the tile boundary. The tiles then shift so that the previous boundaries fall well
    inside them. This takes a few shuffles, versus 150 with one join per step. ``tolerance`` bounds the relative error.
    """
    cells = materialize(
        links.selectExpr(
            "stack(2, from_cell, 0L, hops, to_cell, hops, 0L) AS (cell, hops_in, hops_out)"
        )
        .groupBy("cell")
        .agg(F.sum("hops_in").alias("hops_in"), F.sum("hops_out").alias("hops_out"))
    )
    moves = links.selectExpr("from_cell AS cell", "to_cell", "hops")
    ranks, shift = cells.selectExpr("cell", "0D AS visits", "1D AS waiting"), 0
    checkpointer = IterationCheckpointer()
    while True:
        tiled_dfs = (
            df.withColumn("square", grid.square("cell", _TILE_SIDE, shift))
            for df in (ranks, moves)
        )
        tile_ranks = apply_to_cogroups(
            *tiled_dfs,
            ["square"],
            _propagate_rank,
            "cell int, visits double, waiting double"
        )
        ranks = checkpointer.materialize(
            tile_ranks.groupBy("cell")
            .sum("visits", "waiting")
            .toDF(*tile_ranks.columns)
        )
        total_visits, total_residual = ranks.agg(
            F.sum("visits"), F.sum("waiting")
        ).first()
        if (total_residual or 0) <= tolerance * (1 - DAMPING):
            return cells.join(
                ranks.select("cell", (F.col("visits") / total_visits).alias("score")),
                "cell",
            )
        shift = (shift + _TILE_SHIFT) % _TILE_SIDE


def _propagate_rank(ranks: Arrays, moves: Arrays) -> Mapping:
    """Propagate residual rank (``waiting``) within one tile. Rank that leaves it becomes its target cell's residual."""
    cells = np.union1d(ranks["cell"], moves["to_cell"])
    local_idx, tail, head = (
        np.searchsorted(cells, ids)
        for ids in (ranks["cell"], moves["cell"], moves["to_cell"])
    )
    transition_prob = DAMPING * moves["hops"] / np.bincount(tail, moves["hops"])[tail]
    mass = initial_mass = np.bincount(local_idx, ranks["waiting"], len(cells))
    for _ in range(_MAX_ITERATIONS):
        mass = initial_mass + np.bincount(
            head, mass[tail] * transition_prob, len(cells)
        )
    visits = np.bincount(local_idx, ranks["visits"] + mass[local_idx], len(cells))
    mass[local_idx] = 0
    return {"cell": cells, "visits": visits, "waiting": mass}
