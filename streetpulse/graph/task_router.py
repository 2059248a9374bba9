"""In-memory routing for graphs that fit in one task: partition the searches and broadcast the size-checked links."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.graph.adjacency import Adjacency
from streetpulse.graph.router import Router
from streetpulse.plans.arrays import Arrays, apply_to_cogroups, apply_to_groups
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sharing import broadcast_object

_GraphTask = Callable[[Adjacency, Arrays], Mapping]

_PAIR_SCHEMA = "from_cell int, to_cell int"

# Each task initializes its own copy of the graph, so beyond this limit the overhead outweighs the added parallelism.
_MAX_TASKS = 512


class TaskRouter(Router):
    """In-memory router that runs each query in a single stage. Cell IDs range from 0 to ``size - 1``."""

    def __init__(self, links: DataFrame, size: int, num_layers: int = 1) -> None:
        super().__init__(links, num_layers)
        self.size = size

    def cheapest(self, pairs: DataFrame, with_path: bool = False) -> DataFrame:
        fields = [
            *(f"{name} int" for name in self.layer),
            _PAIR_SCHEMA,
            "cost double",
            *["path array<int>"] * with_path,
        ]
        pairs = pairs.select(*self.layer, "from_cell", "to_cell")
        return self._search(
            pairs, partial(_find_shortest_paths, with_path), ", ".join(fields)
        ).filter(F.col("cost") < np.inf)

    def nearest_source(self, sources: DataFrame) -> DataFrame:
        """Run one multi-source search in a single task; there is at most one source per cell."""
        return self._search(
            sources,
            _find_nearest_source,
            "cell int, cost double, source_id bigint",
            max_tasks=1,
        )

    def reach(self, limits: Mapping[str, float]) -> DataFrame:
        schema = ", ".join(f"{name} int" for name in ("cell", *limits))
        return self._search(
            self.cells().toDF("from_cell"),
            partial(_count_reachable, dict(limits)),
            schema,
        )

    def loads(self, demand: DataFrame) -> DataFrame:
        partial_loads = self._search(
            demand, _compute_link_loads, f"{_PAIR_SCHEMA}, load double"
        )
        return partial_loads.groupBy("from_cell", "to_cell").agg(
            F.sum("load").alias("load")
        )

    def detours(self) -> DataFrame:
        detour_costs = self._search(
            self.cells().toDF("from_cell"),
            _compute_detour_costs,
            f"{_PAIR_SCHEMA}, cost double",
        )
        return detour_costs.filter(F.col("cost") < np.inf)

    def strong_components(self) -> DataFrame:
        """Find the giant component in a single task, then the remaining components in parallel.

        Road graphs typically consist of one giant component and many small ones.
        """
        cells = self.cells().toDF("from_cell")
        schema = "cell int, component int"
        giant_component = materialize(
            self._search(cells, _find_giant_component, schema, max_tasks=1)
        )
        remaining_cells = cells.join(
            giant_component.toDF("from_cell", "component"), "from_cell", "left_anti"
        )
        return giant_component.union(
            self._search(remaining_cells, _find_strong_components, schema)
        )

    @cached_property
    def _graph(self) -> Broadcast:
        links = self.links.select("tail", "head", "step").toArrow()
        graph = Adjacency(*(column.to_numpy() for column in links.columns), self.size)
        return broadcast_object(self.links.sparkSession, graph)

    def _search(
        self,
        searches: DataFrame,
        task_fn: _GraphTask,
        schema: str,
        max_tasks: int = _MAX_TASKS,
    ) -> DataFrame:
        """Partition ``searches`` by ``from_cell`` and apply ``task_fn``, so rows with the same source share one search.

        A multi-layer graph may not fit in one task, so each layer is shuffled only to the tasks that search it.
        """
        size = self.size
        num_tasks = min(
            searches.sparkSession.sparkContext.defaultParallelism, max_tasks
        )
        shards_per_layer = -(-num_tasks // self.layers)
        offset_sql = f"layer * {shards_per_layer}" if self.layer else "0"
        searches = searches.selectExpr(
            "*", f"{offset_sql} + pmod(hash(from_cell), {shards_per_layer}) AS share"
        )
        searches = searches.repartitionById(num_tasks, "share")
        if not self.layer:
            graph = self._graph
            return apply_to_groups(
                searches, ["share"], lambda rows: task_fn(graph.value, rows), schema
            )
        replicated_links = self.links.selectExpr(
            "tail",
            "head",
            "step",
            f"explode(sequence({offset_sql}, {offset_sql} + {shards_per_layer - 1})) AS share",
        )
        return apply_to_cogroups(
            searches,
            replicated_links.repartitionById(num_tasks, "share"),
            ["share"],
            lambda rows, links: task_fn(
                Adjacency(links["tail"], links["head"], links["step"], size), rows
            ),
            schema,
        )


def _find_shortest_paths(with_path: bool, graph: Adjacency, pairs: Arrays) -> Mapping:
    cost = np.empty(len(pairs["from_cell"]))
    path_rows = [np.empty(0, int)]
    path_cells = [np.empty(0, np.int32)]
    for sources, rows, search_idx in graph.bundles(pairs["from_cell"]):
        offset = search_idx * graph.cells
        cell = pairs["to_cell"][rows]
        min_cost, predecessors = graph.search(sources, goals=offset + cell)
        cost[rows] = min_cost[offset + cell]
        is_active = np.isfinite(cost[rows]) & with_path
        while is_active.any():
            rows = rows[is_active]
            offset = offset[is_active]
            cell = cell[is_active]
            path_rows.append(rows)
            path_cells.append(cell)
            is_active = min_cost[offset + cell] > 0
            cell = predecessors[offset + cell]
    row_idx = np.concatenate(path_rows[::-1])
    cells = np.concatenate(path_cells[::-1])
    order = np.argsort(row_idx, kind="stable")
    paths = pa.ListArray.from_arrays(
        np.searchsorted(row_idx[order], np.arange(len(cost) + 1)), cells[order]
    )
    return {**pairs, "cost": cost, "path": paths}


def _find_nearest_source(graph: Adjacency, sources: Arrays) -> Mapping:
    """Find each cell's nearest source by searching from a super-source with a zero-cost link to every source.

    The lowest source IDs are then propagated along the shortest paths.
    """
    cells = sources["from_cell"]
    super_source = graph.cells
    tail = np.append(graph.tail, np.full(len(cells), super_source))
    head = np.append(graph.head, cells)
    cost = Adjacency(
        tail, head, np.append(graph.cost, np.zeros(len(cells))), super_source + 1
    ).search(np.array([super_source]))[0]
    on_shortest_path = cost[graph.tail] + graph.cost == cost[graph.head]
    tail = graph.tail[on_shortest_path]
    head = graph.head[on_shortest_path]
    source_id = np.full(graph.cells, np.iinfo(np.int64).max)
    np.minimum.at(source_id, cells, sources["source_id"])
    while (has_lower_id := source_id[tail] < source_id[head]).any():
        np.minimum.at(source_id, head[has_lower_id], source_id[tail[has_lower_id]])
    reached = np.flatnonzero(np.isfinite(cost[:super_source]))
    return {"cell": reached, "cost": cost[reached], "source_id": source_id[reached]}


def _count_reachable(
    limits: Mapping[str, float], graph: Adjacency, cells: Arrays
) -> Mapping:
    counts = {name: np.empty(len(cells["from_cell"]), np.int32) for name in limits}
    for sources, rows, _ in graph.bundles(cells["from_cell"]):
        min_cost = graph.search(sources, limit=max(limits.values()))[0].reshape(
            len(rows), graph.cells
        )
        for name, limit in limits.items():
            counts[name][rows] = np.count_nonzero(min_cost <= limit, axis=1) - 1
    return {"cell": cells["from_cell"], **counts}


def _compute_link_loads(graph: Adjacency, demand: Arrays) -> Mapping:
    load = np.zeros(len(graph.cost))
    for sources, rows, search_idx in graph.bundles(demand["from_cell"]):
        load += graph.loads(
            sources,
            search_idx * graph.cells + demand["to_cell"][rows],
            demand["units"][rows],
        )
    is_used = load > 0
    return {
        "from_cell": graph.tail[is_used],
        "to_cell": graph.head[is_used],
        "load": load[is_used],
    }


def _compute_detour_costs(graph: Adjacency, cells: Arrays) -> Mapping:
    outgoing_links = np.flatnonzero(np.isin(graph.tail, cells["from_cell"]))
    cost = np.empty(len(outgoing_links))
    for links, rows, search_idx in graph.bundles(outgoing_links):
        goals = search_idx * graph.cells + graph.head[links]
        cost[rows] = graph.search(graph.tail[links], goals, closed=links)[0][goals]
    return {
        "from_cell": graph.tail[outgoing_links],
        "to_cell": graph.head[outgoing_links],
        "cost": cost,
    }


def _find_giant_component(graph: Adjacency, _cells: Arrays) -> Mapping:
    """Return the strongly connected component of the cell with the highest out-degree, nearly always the largest."""
    members = np.flatnonzero(
        _make_mutual_reachability_fn(graph)(
            np.diff(graph.first_link).argmax(keepdims=True)
        )
    )
    return {"cell": members, "component": np.full(len(members), members[0])}


def _make_mutual_reachability_fn(
    graph: Adjacency,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns a boolean mask of the mutually reachable cells for each input cell."""
    zero_cost = np.zeros(len(graph.cost))
    forward = Adjacency(graph.tail, graph.head, zero_cost, graph.cells)
    backward = Adjacency(graph.head, graph.tail, zero_cost, graph.cells)
    return lambda cells: np.isfinite(
        forward.search(cells)[0] + backward.search(cells)[0]
    ).reshape(len(cells), -1)


def _find_strong_components(graph: Adjacency, cells: Arrays) -> Mapping:
    """Run forward-backward searches from small batches of unlabelled cells; each search labels a whole component."""
    find_mutually_reachable = _make_mutual_reachability_fn(graph)
    component = np.full(graph.cells, -1)
    pending = cells["from_cell"]
    while pending.size:
        is_member = find_mutually_reachable(pending[: min(graph.bundle_size, 32)])
        search_idx, member = np.nonzero(is_member)
        component[member] = is_member.argmax(axis=1)[search_idx]
        pending = pending[component[pending] < 0]
    return {"cell": cells["from_cell"], "component": component[cells["from_cell"]]}
