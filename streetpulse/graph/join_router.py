"""Distributed Bellman-Ford routing for graphs too large for one task, propagating labels with one join per step."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.graph.router import Router
from streetpulse.plans.scratch import IterationCheckpointer, materialize


class JoinRouter(Router):
    """Join-based router that needs no in-memory graph, at the cost of one Spark job per link of the longest path."""

    def cheapest(self, pairs: DataFrame, with_path: bool = False) -> DataFrame:
        search_keys = [*self.layer, "from_cell"]
        seeds = pairs.selectExpr(
            *search_keys, "from_cell AS cell", "0D AS cost", "array(from_cell) AS tag"
        ).distinct()
        tag = "array_append(tag, head)" if with_path else "tag"
        labels = _relax_until_converged(
            seeds, self.links, search_keys, tag=tag, also_on=self.layer
        )
        routes = labels.selectExpr(
            *search_keys, "cell AS to_cell", "cost", *["tag AS path"] * with_path
        )
        return routes.join(pairs, [*search_keys, "to_cell"], "left_semi")

    def nearest_source(self, sources: DataFrame) -> DataFrame:
        seeds = sources.selectExpr(
            "from_cell AS cell", "0D AS cost", "source_id AS tag"
        )
        return _relax_until_converged(seeds, self.links, []).withColumnRenamed(
            "tag", "source_id"
        )

    def reach(self, limits: Mapping[str, float]) -> DataFrame:
        seeds = self.cells().selectExpr(
            "cell AS from_cell", "cell", "0D AS cost", "0 AS tag"
        )
        labels = _relax_until_converged(
            seeds,
            self.links,
            ["from_cell"],
            allowed=f"cost + step <= {max(limits.values())}",
        )
        counts = (
            F.expr(f"int(count_if(cost <= {limit}) - 1)").alias(name)
            for name, limit in limits.items()
        )
        return labels.groupBy(F.col("from_cell").alias("cell")).agg(*counts)

    def loads(self, demand: DataFrame) -> DataFrame:
        sources = demand.selectExpr("from_cell", "from_cell AS cell").distinct()
        labels = _relax_until_converged(
            sources.selectExpr("*", "0D AS cost", "0 AS tag"), self.links, ["from_cell"]
        )
        dag_links = materialize(
            labels.selectExpr("from_cell", "cell AS tail", "cost")
            .join(self.links, "tail")
            .selectExpr("from_cell", "tail", "head", "cost + step AS cost")
            .join(
                labels.selectExpr("from_cell", "cell AS head", "cost"),
                ["from_cell", "head", "cost"],
                "left_semi",
            )
            .drop("cost")
        )
        path_counts = _sum_over_paths(
            sources.selectExpr("*", "1D AS amount"), dag_links
        )
        targets = demand.selectExpr("from_cell", "to_cell AS cell", "units").join(
            path_counts, ["from_cell", "cell"]
        )
        path_load = _sum_over_paths(
            targets.selectExpr("from_cell", "cell", "units / amount AS amount"),
            dag_links.selectExpr("from_cell", "head AS tail", "tail AS head"),
        )
        return (
            dag_links.join(
                path_counts.selectExpr("from_cell", "cell AS tail", "amount AS paths"),
                ["from_cell", "tail"],
            )
            .join(
                path_load.selectExpr("from_cell", "cell AS head", "amount"),
                ["from_cell", "head"],
            )
            .groupBy("tail", "head")
            .agg(F.expr("sum(paths * amount)"))
            .toDF("from_cell", "to_cell", "load")
        )

    def detours(self) -> DataFrame:
        search_keys = ["from_cell", "to_cell"]
        seeds = self.links.selectExpr(
            "tail AS from_cell",
            "head AS to_cell",
            "tail AS cell",
            "0D AS cost",
            "0 AS tag",
        )
        labels = _relax_until_converged(
            seeds,
            self.links,
            search_keys,
            allowed="tail != from_cell OR head != to_cell",
            goal="to_cell",
        )
        return labels.filter("cell = to_cell").select(*search_keys, "cost")

    def strong_components(self) -> DataFrame:
        """Find strongly connected components by propagating the minimum cell ID forward and backward.

        A cell is resolved when its forward and backward labels match. Cells that differ in either label cannot
        share a component, so links between them are dropped before the next iteration.
        """
        links = self.links.withColumn("step", F.lit(0.0))
        seeds = materialize(self.cells()).selectExpr(
            "cell", "0D AS cost", "cell AS tag"
        )
        while True:
            reversed_links = links.selectExpr("head AS tail", "tail AS head", "step")
            upstream = _relax_until_converged(seeds, links, []).selectExpr(
                "cell", "tag AS component"
            )
            labels = upstream.join(
                _relax_until_converged(seeds, reversed_links, []).selectExpr(
                    "cell", "tag AS downstream"
                ),
                "cell",
            )
            if labels.filter("component != downstream").isEmpty():
                return upstream
            links = materialize(
                links.join(labels.withColumnRenamed("cell", "tail"), "tail")
                .join(
                    labels.withColumnRenamed("cell", "head"),
                    ["head", "component", "downstream"],
                    "left_semi",
                )
                .select("tail", "head", "step")
            )


def _relax_until_converged(
    seeds: DataFrame,
    links: DataFrame,
    search_keys: Sequence[str],
    tag: str = "tag",
    allowed: str = "true",
    goal: str | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum ``cost`` per ``search_keys`` and reachable ``cell``, breaking ties by lowest ``tag``.

    ``tag`` is a SQL expression for the tag after traversing a link, and ``allowed`` is a SQL predicate for which
    links may be traversed. If ``goal`` names a target cell column, labels that exceed the target's cost are pruned.
    ``also_on`` lists additional join keys between labels and links.
    """
    checkpointer = IterationCheckpointer()
    labels = checkpointer.materialize(seeds.withColumn("changed", F.lit(True)))
    while not labels.filter("changed").isEmpty():
        if goal:
            bounds = labels.filter(F.col("cell") == F.col(goal)).selectExpr(
                *search_keys, "cost AS bound"
            )
            labels = (
                labels.join(bounds, list(search_keys), "left")
                .filter("coalesce(cost <= bound, true)")
                .drop("bound")
            )
        candidates = (
            labels.filter("changed")
            .withColumnRenamed("cell", "tail")
            .join(links, [*also_on, "tail"])
            .filter(allowed)
            .selectExpr(
                *search_keys,
                "head AS cell",
                "cost + step AS cost",
                f"{tag} AS tag",
                "changed",
            )
        )
        labels = checkpointer.materialize(
            labels.withColumn("changed", F.lit(False))
            .unionByName(candidates)
            .groupBy(*search_keys, "cell")
            .agg(F.min(F.struct("cost", "tag", "changed")).alias("best"))
            .select(*search_keys, "cell", "best.*")
        )
    return labels.drop("changed")


def _sum_over_paths(amounts: DataFrame, links: DataFrame) -> DataFrame:
    """Sum the initial amounts over all paths to each cell, per search. Each search's links must form a DAG."""
    checkpointer = IterationCheckpointer()
    totals = checkpointer.materialize(
        amounts.selectExpr("from_cell", "cell", "amount", "amount AS fresh")
    )
    while not totals.filter("fresh > 0").isEmpty():
        frontier = (
            totals.filter("fresh > 0")
            .withColumnRenamed("cell", "tail")
            .join(links, ["from_cell", "tail"])
        )
        totals = checkpointer.materialize(
            totals.withColumn("fresh", F.lit(0.0))
            .unionByName(
                frontier.selectExpr(
                    "from_cell", "head AS cell", "fresh AS amount", "fresh"
                )
            )
            .groupBy("from_cell", "cell")
            .agg(F.sum("amount").alias("amount"), F.sum("fresh").alias("fresh"))
        )
    return totals.drop("fresh")
