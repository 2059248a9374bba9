"""Cheapest paths from a bundle of sources at once, for use inside one task."""

from collections.abc import Iterator

import numpy as np

# Limits the arrays of one bundle of searches to about this many entries.
_MAX_BATCH_ENTRIES = 2_000_000


class Adjacency:
    """Directed links with costs. Search number s keeps what it knows of a cell in *slot* s × cells + cell."""

    def __init__(
        self, tail: np.ndarray, head: np.ndarray, cost: np.ndarray, cells: int
    ) -> None:
        order = np.lexsort((head, tail))
        self.tail = tail[order]
        self.head = head[order]
        self.cost = cost[order]
        self.cells = cells
        self.first_link = np.searchsorted(self.tail, np.arange(cells + 1))
        self.bundle_size = max(1, _MAX_BATCH_ENTRIES // max(cells, len(order)))
        self._band = 2 * np.median(cost) if len(cost) else 0.0

    def bundles(
        self, search: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group rows by their ``search`` value. Yields a bundle's values, its rows, and each row's search number."""
        rows = np.argsort(search, kind="stable")
        values, number = np.unique(search[rows], return_inverse=True)
        for first in range(0, len(values), self.bundle_size):
            start, end = np.searchsorted(number, [first, first + self.bundle_size])
            yield values[first : first + self.bundle_size], rows[start:end], number[
                start:end
            ] - first

    def search(
        self,
        sources: np.ndarray,
        goals: np.ndarray | None = None,
        limit: float = np.inf,
        closed: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per slot, the least cost and the cell it is reached from, by delta-stepping (Meyer and Sanders, 2003).

        A search goes no further than ``limit``, or than its dearest goal; ``goals`` are slots ordered by search.
        ``closed`` gives each search one link that it must not use.
        """
        least = np.full(len(sources) * self.cells, np.inf)
        came_from = np.empty(len(least), np.int32)
        pending = np.arange(len(sources)) * self.cells + sources
        least[pending] = 0
        limits = np.full(len(sources), limit)
        first_goal = (
            None
            if goals is None
            else np.searchsorted(goals // self.cells, np.arange(len(sources)))
        )
        while pending.size:
            if goals is not None:
                limits = np.maximum.reduceat(least[goals], first_goal)
            so_far = least[pending]
            due = so_far <= so_far.min() + self._band
            number, cell = np.divmod(pending[due], self.cells)
            link, origin = expand_ranges(
                self.first_link[cell], self.first_link[cell + 1]
            )
            number = number[origin]
            cost = so_far[due][origin] + self.cost[link]
            slot = number * self.cells + self.head[link]
            better = (cost < least[slot]) & (cost <= limits[number])
            if closed is not None:
                better &= link != closed[number]
            slot = slot[better]
            cost = cost[better]
            link = link[better]
            np.minimum.at(least, slot, cost)
            won = cost == least[slot]
            came_from[slot[won]] = self.tail[link[won]]
            pending = np.sort(np.concatenate([pending[~due], slot[won]]))
            pending = pending[np.diff(pending, prepend=-1) > 0]
        return least, came_from

    def loads(
        self, sources: np.ndarray, goals: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        """Each link's load if every goal's ``units`` split evenly over its cheapest paths (Brandes, 2001)."""
        least = self.search(sources, goals)[0].reshape(len(sources), self.cells)
        arrival = least[:, self.head]
        number, link = np.nonzero(
            (least[:, self.tail] + self.cost == arrival) & np.isfinite(arrival)
        )
        tails = number * self.cells + self.tail[link]
        heads = number * self.cells + self.head[link]
        starts = np.arange(len(sources)) * self.cells + sources
        paths = _sum_over_paths(tails, heads, starts, np.ones(len(starts)), least.size)
        reached = paths[goals] > 0
        per_path = _sum_over_paths(
            heads,
            tails,
            goals[reached],
            units[reached] / paths[goals[reached]],
            least.size,
        )
        return np.bincount(link, paths[tails] * per_path[heads], len(self.cost))


def expand_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the given half-open ranges, and for each the index of its range."""
    sizes = end - start
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (end - np.cumsum(sizes))[owner], owner


def _sum_over_paths(
    tails: np.ndarray,
    heads: np.ndarray,
    slots: np.ndarray,
    amounts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Per slot, the sum of the starting amounts over all paths that lead to it along links without a cycle."""
    heads = heads[np.argsort(tails, kind="stable")]
    first_link = np.concatenate([[0], np.cumsum(np.bincount(tails, minlength=size))])
    totals = np.zeros(size)
    while slots.size:
        totals[slots] += amounts
        link, origin = expand_ranges(first_link[slots], first_link[slots + 1])
        slots, target = np.unique(heads[link], return_inverse=True)
        amounts = np.bincount(target, amounts[origin])
    return totals
