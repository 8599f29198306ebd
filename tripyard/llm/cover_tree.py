"""A cover tree for the largest inner products within score windows."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

LEAF_ROWS = 64
CENTRES_TRIED = 32
LEAST_GROUP = 8


class CoverTree:
    """Rows grouped around centres, level by level, with the radius that covers each group.

    ``points`` are whole numbers held as doubles.  Every point gets one more component, which
    brings all to the length of the longest.  A node's radius then bounds how far the inner
    product of a query with any of its rows lies from the product with its centre.

    Each level halves the radius.  Rows that have no company at that distance stay together in
    one node, so vectors without structure end in a few large leaves.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        square = (points**2).sum(axis=1)
        self.lifted = np.column_stack([points, np.sqrt(square.max(initial=0) - square)])
        self.centre, self.radius, self.children, self.rows = [], [], [], []
        if len(points):
            self._grow(np.arange(len(points)))

    def _add(self, rows: np.ndarray, centre: int) -> int:
        away = np.linalg.norm(self.lifted[rows] - self.lifted[centre], axis=1)
        self.centre.append(centre)
        self.radius.append(away.max())
        self.children.append(None)
        self.rows.append(rows)
        return len(self.rows) - 1

    def _grow(self, rows: np.ndarray) -> None:
        pending = [(self._add(rows, rows[0]), None)]
        while pending:
            node, step = pending.pop()
            rows = self.rows[node]
            step = self.radius[node] / 2 if step is None else step
            if len(rows) <= LEAF_ROWS or not step:
                continue
            groups, rest = self._cover(rows, step)
            if not groups:
                continue
            self.rows[node] = None
            below = [self._add(group, centre) for centre, group in groups]
            pending += [(child, None) for child in below]
            if len(rest):
                below.append(self._add(rest, rest[0]))
                pending.append((below[-1], step))  # what was left may hold more groups of this level
            self.children[node] = np.array(below)

    def _cover(self, rows: np.ndarray, step: float) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """Groups within ``step`` of centres that are further apart than it, and the other rows."""
        groups, alone = [], []
        for _ in range(CENTRES_TRIED):
            if not len(rows):
                break
            centre = rows[len(rows) // 2]
            near = np.linalg.norm(self.lifted[rows] - self.lifted[centre], axis=1) <= step
            if near.sum() >= LEAST_GROUP:
                groups.append((centre, rows[near]))
            else:
                alone.append(rows[near])
            rows = rows[~near]
        return groups, np.concatenate([*alone, rows])

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` best ``(ids, scores)`` of the wanted rows for every window ``low`` to ``high``.

        Higher scores come first, ties by smaller id.  Nodes are visited by their highest
        possible score.  A node is skipped if no window needs a score that it can hold.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
        needed, length = low.astype(np.float64), np.linalg.norm(query)
        queue = [(-np.inf, 0)] if len(self.points) else []
        while queue:
            bound, node = heappop(queue)
            if (-bound < needed).all():
                break
            if self.children[node] is not None:
                below = self.children[node]
                centre = self.points[[self.centre[i] for i in below]] @ query
                reach = length * np.array([self.radius[i] for i in below]) * (1 + 1e-9) + 1e-6
                useful = ((centre + reach)[:, None] >= needed) & ((centre - reach)[:, None] <= high)
                for i in np.flatnonzero(useful.any(axis=1)):
                    heappush(queue, (-(centre[i] + reach[i]), int(below[i])))
                continue
            rows = self.rows[node]
            rows = rows[wanted[rows]]
            scores = self.points[rows] @ query
            for window in range(len(low)):
                fits = (scores >= needed[window]) & (scores <= high[window])
                ids, score = np.append(best[window][0], self.ids[rows[fits]]), np.append(best[window][1], scores[fits])
                order = np.lexsort((ids, -score))[:k]
                best[window] = ids[order], score[order]
                if len(order) == k:
                    needed[window] = max(needed[window], score[order[-1]])
        return best
