"""Abstract interface for routing queries on a weighted graph of cells."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame


class Router(ABC):
    """Shortest-path queries over ``links`` with columns ``from_cell``, ``to_cell`` and a positive ``cost``.

    If ``num_layers`` > 1, links and pairs also have a zero-based ``layer`` column, and ``cheapest`` treats each
    layer as a separate graph. Costs are doubles; integer-valued costs sum and compare exactly.
    """

    def __init__(self, links: DataFrame, num_layers: int = 1) -> None:
        self.layers = num_layers
        self.layer = ["layer"] if num_layers > 1 else []
        self.links = links.selectExpr(
            *self.layer, "from_cell AS tail", "to_cell AS head", "double(cost) AS step"
        )

    def cells(self) -> DataFrame:
        """Return each distinct ``cell`` that is an endpoint of a link."""
        return self.links.selectExpr("explode(array(tail, head)) AS cell").distinct()

    @abstractmethod
    def cheapest(self, pairs: DataFrame, with_path: bool = False) -> DataFrame:
        """Return the minimum ``cost``, and optionally a ``path``, per reachable pair. ``pairs`` must be distinct."""

    @abstractmethod
    def nearest_source(self, sources: DataFrame) -> DataFrame:
        """Return the nearest ``source_id`` and its ``cost`` per reachable ``cell``, breaking ties by lowest ID.

        ``sources`` must have at most one ``source_id`` per ``from_cell``.
        """

    @abstractmethod
    def reach(self, limits: Mapping[str, float]) -> DataFrame:
        """Count the other cells reachable from each ``cell`` within each named cost limit (inclusive)."""

    @abstractmethod
    def loads(self, demand: DataFrame) -> DataFrame:
        """Return the ``load`` per used link, splitting each distinct pair's ``units`` evenly over its shortest paths."""

    @abstractmethod
    def detours(self) -> DataFrame:
        """Return the minimum ``cost`` of bypassing each link, omitting links that have no detour."""

    @abstractmethod
    def strong_components(self) -> DataFrame:
        """Label each ``cell`` with its strongly connected ``component``, identified by its lowest cell ID."""
