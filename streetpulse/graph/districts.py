"""Traffic district (community) detection by greedy modularity maximization (Clauset, Newman and Moore, 2004)."""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.grid import BLOCK_SIDE, DEFAULT_GRID, Grid
from streetpulse.plans.arrays import Arrays, apply_to_groups
from streetpulse.plans.scratch import materialize

_TILE_GROWTH_FACTOR = 10


def detect_traffic_districts(links: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Assign each ``cell`` in ``links`` to a ``district``, identified by its lowest cell ID.

    Cells are first merged within each block, in parallel. The few remaining districts per block are then merged
    within tiles that grow ten times wider each pass, until one tile covers the grid. Only adjacent districts are
    merged, and only if modularity increases, so every district is connected and the result is no worse than
    partitioning by block.
    """
    links = links.selectExpr("from_cell AS a", "to_cell AS b", "hops")
    total_degree = 2 * (links.agg(F.sum("hops")).first()[0] or 0)
    districts = (
        links.selectExpr("explode(array(a, b)) AS cell")
        .distinct()
        .selectExpr("cell", "cell AS district")
    )
    district_links, tile_side = links, BLOCK_SIDE
    while True:
        merges = _merge_within_tiles(district_links, tile_side, total_degree, grid)
        districts = districts.join(merges, "district", "left").selectExpr(
            "cell", "coalesce(joins, district) district"
        )
        if tile_side >= max(grid.rows, grid.cols):
            return districts
        districts = materialize(districts)
        district_links = (
            links.join(districts.toDF("a", "district_a"), "a")
            .join(districts.toDF("b", "district_b"), "b")
            .selectExpr("district_a AS a", "district_b AS b", "hops")
        )
        tile_side *= _TILE_GROWTH_FACTOR


def _merge_within_tiles(
    links: DataFrame, tile_side: int, total_degree: int, grid: Grid
) -> DataFrame:
    degrees = (
        links.selectExpr("explode(array(a, b)) AS node", "hops")
        .groupBy("node")
        .agg(F.sum("hops"))
    )
    candidates = (
        links.filter(
            F.expr("a != b")
            & (grid.square("a", tile_side) == grid.square("b", tile_side))
        )
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("hops").alias("hops"))
        .join(degrees.toDF("a", "degree_a"), "a")
        .join(degrees.toDF("b", "degree_b"), "b")
        .withColumn("square", grid.square("a", tile_side))
    )
    return apply_to_groups(
        candidates,
        ["square"],
        partial(_merge_greedily, total_degree),
        "district int, joins int",
    )


def _merge_greedily(total_degree: int, links: Arrays) -> Mapping:
    """Repeatedly merge the pair with the largest modularity gain until no gain is positive.

    The higher district ID is merged into the lower. Integer arithmetic keeps the sums exact.
    """
    degree = {}
    adjacency = defaultdict(dict)
    merged_into = {}
    columns = (
        links[name].tolist() for name in ("a", "b", "hops", "degree_a", "degree_b")
    )
    for a, b, hops, degree_a, degree_b in zip(*columns):
        adjacency[a][b] = adjacency[b][a] = hops
        degree[a], degree[b] = degree_a, degree_b

    def make_heap_entry(a: int, b: int) -> tuple[int, int, int]:
        return (
            degree[a] * degree[b] - total_degree * adjacency[a][b],
            min(a, b),
            max(a, b),
        )

    heap = sorted(
        make_heap_entry(a, b) for a in adjacency for b in adjacency[a] if a < b
    )
    while heap and heap[0][0] < 0:
        best = _, low, high = heapq.heappop(heap)
        if (
            low in merged_into
            or high in merged_into
            or best != make_heap_entry(low, high)
        ):
            continue
        merged_into[high] = low
        degree[low] += degree[high]
        for neighbour, hops in adjacency.pop(high).items():
            del adjacency[neighbour][high]
            if neighbour != low:
                adjacency[low][neighbour] = adjacency[neighbour][low] = (
                    adjacency[low].get(neighbour, 0) + hops
                )
        for neighbour in adjacency[low]:
            heapq.heappush(heap, make_heap_entry(low, neighbour))
    for district in sorted(merged_into):
        merged_into[district] = merged_into.get(
            merged_into[district], merged_into[district]
        )
    return {"district": list(merged_into), "joins": list(merged_into.values())}
