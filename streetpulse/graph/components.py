"""Distributed connected components for graphs of any size."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.plans.arrays import Arrays, apply_to_batches
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import IterationCheckpointer, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``links`` with its ``component``, the lowest node ID connected to it.

    Node IDs are integers; use a self-loop to include an isolated node. Components are first computed within each
    batch of sorted links. Each node is then contracted into its lowest local root, and the function recurses on the
    contracted graph. Two passes at least halve the node count, and shrink it far more if neighbours have close IDs.
    """
    links = materialize(
        links.toDF("a", "b").selectExpr(
            "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
        )
    )
    pointers = materialize(
        apply_to_batches(
            links.orderBy("a", "b"), _find_local_components, "node bigint, root bigint"
        )
        .groupBy("node")
        .agg(
            F.min("root").alias("root"),
            (F.min("root") < F.max("root")).alias("disputed"),
        )
    )
    if pointers.filter("disputed").isEmpty():
        return pointers.selectExpr("node", "root AS component")
    roots = _resolve_roots(pointers.drop("disputed"))
    contracted = (
        links.join(roots.toDF("a", "root_a"), "a")
        .join(roots.toDF("b", "root_b"), "b")
        .filter("root_a != root_b")
        .select("root_a", "root_b")
        .distinct()
    )
    components = connected_components(contracted).toDF("root", "component")
    return lookup_join(roots, components, ["root"], "left").selectExpr(
        "node", "coalesce(component, root) AS component"
    )


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``root`` by pointer jumping, doubling the distance with each self-join."""
    checkpointer = IterationCheckpointer()
    while True:
        grandparents = checkpointer.materialize(
            pointers.join(pointers.toDF("root", "beyond"), "root")
        )
        if grandparents.filter("root != beyond").isEmpty():
            return pointers
        pointers = grandparents.selectExpr("node", "beyond AS root")


def _find_local_components(links: Arrays) -> Mapping:
    nodes, endpoints = np.unique(
        np.stack([links["a"], links["b"]]), return_inverse=True
    )
    root = np.arange(len(nodes))
    a, b = endpoints.reshape(2, -1)
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return {"node": nodes, "root": nodes[root]}
