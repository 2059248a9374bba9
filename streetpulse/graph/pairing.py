"""Matchings of a bipartite graph, for use inside one task.

Links are given as their ``tail`` and ``head`` nodes, the preferred ones first. The array ``mate`` holds each node's
partner or ``OPEN``, and is filled in place.
"""

import numpy as np

UNMATCHED = -1


def match_greedily(tail: np.ndarray, head: np.ndarray, mate: np.ndarray) -> None:
    """Take the links that are the first choice of both their nodes, until no link joins two open nodes."""
    while (is_free := (mate[tail] == UNMATCHED) & (mate[head] == UNMATCHED)).any():
        tail, head = tail[is_free], head[is_free]
        taken = np.intersect1d(
            *(np.unique(nodes, return_index=True)[1] for nodes in (tail, head)),
            assume_unique=True,
        )
        mate[tail[taken]], mate[head[taken]] = head[taken], tail[taken]


def find_maximum_matching(tail: np.ndarray, head: np.ndarray, mate: np.ndarray) -> None:
    """Make as many pairs as there can be: greedily, and then by changing partners along augmenting paths."""
    match_greedily(tail, head, mate)
    order = np.argsort(tail, kind="stable")
    head = head[order]
    first_link = np.searchsorted(tail[order], np.arange(len(mate) + 1))
    # The marks of a failed search stay, since no later path can lead through what it reached.
    came_from = np.full(len(mate), UNMATCHED)
    for start in np.unique(tail[mate[tail] == UNMATCHED]):
        queue, reached = [start], []
        for node in queue:
            options = head[first_link[node] : first_link[node + 1]]
            options = options[came_from[options] == UNMATCHED]
            came_from[options] = node
            reached.append(options)
            if (goals := options[mate[options] == UNMATCHED]).size:
                _augment_matching(goals[0], came_from, mate)
                came_from[np.concatenate(reached)] = UNMATCHED
                break
            queue.extend(mate[options])


def _augment_matching(head: int, came_from: np.ndarray, mate: np.ndarray) -> None:
    while head != UNMATCHED:
        tail = came_from[head]
        former = mate[tail]
        mate[tail], mate[head] = head, tail
        head = former
