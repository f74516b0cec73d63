"""Exact top-k inner-product search within one shard, using branch and bound on a ball tree.

The score of any point in a node is at most the centre's score plus the radius times the query norm
(Ram and Gray, "Maximum Inner-Product Search using Cone Trees", 2012). Queries traverse the tree in
batches in best-first order, and each query prunes the nodes whose upper bound is below its current
kth score.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point, so pad them by far more than the rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallNode:
    """A tree node whose rows lie within ``radius`` of ``centre``. Non-leaves have two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> BallNode:
        """Build a subtree by recursively splitting ``rows`` along an axis of large spread.

        Splitting at the median keeps the tree balanced even with duplicate points.
        """
        centre = points[rows].mean(axis=0)
        offsets = points[rows] - centre
        distances = np.linalg.norm(offsets, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return cls(rows, centre, radius, ())
        farthest = offsets[distances.argmax()]
        axis = farthest - offsets[(offsets @ farthest).argmin()]
        splits = np.array_split(rows[np.argsort(offsets @ axis, kind="stable")], 2)
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(points, s, leaf_rows) for s in splits),
        )


class TopKResults:
    """Each query's running top ``k`` (score descending, id ascending) and its score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.scores = np.full((len(thresholds), k), NO_SCORE)
        self.ids = np.zeros((len(thresholds), k), np.int64)
        self.floors = thresholds.copy()
        self.compared = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a score matrix into the top ``k``. It has a row per query and a column per id."""
        self.compared += scores.size
        k = self.scores.shape[1]
        is_candidate = scores >= self.floors[query_indices, None]
        rows_over_k = np.flatnonzero(is_candidate.sum(axis=1) > k)
        if len(rows_over_k):
            kth_scores = np.partition(scores[rows_over_k], -k, axis=1)[:, -k, None]
            is_candidate[rows_over_k] &= scores[rows_over_k] >= kth_scores
        is_candidate &= (scores > self.scores[query_indices, -1:]) | (
            ids < self.ids[query_indices, -1:]
        )
        rows, columns = np.nonzero(is_candidate)
        updated = np.unique(query_indices[rows])
        all_queries = np.concatenate([np.repeat(updated, k), query_indices[rows]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


def search(
    points: np.ndarray,
    point_ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopKResults,
    leaf_rows: int,
    query_batch_size: int = 2_048,
) -> None:
    """Update ``top_k`` with each query's best matches among integer points, excluding self-matches.

    The tree is built once and traversed ``query_batch_size`` queries at a time, which limits the
    size of the score matrix held in memory.
    """
    float_points = points.astype(float)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    # Floating-point products are much faster, and exact while they stay below 2^53.
    if query_norms.max() * np.linalg.norm(float_points, axis=1).max() < 2.0**52:
        points, queries = float_points, float_queries
    heap, tie_breaker = [], count()

    def enqueue(node: BallNode, active: np.ndarray) -> None:
        upper_bounds = (
            float_queries[active] @ node.centre + node.radius * query_norms[active]
        )
        heapq.heappush(
            heap, (-upper_bounds.max(), next(tie_breaker), node, active, upper_bounds)
        )

    def visit(node: BallNode, active: np.ndarray) -> None:
        for child in node.halves:
            enqueue(child, active)
        if not node.halves:
            ids = point_ids[node.rows]
            scores = (queries[active] @ points[node.rows].T).astype(np.int64)
            scores[query_ids[active, None] == ids] = NO_SCORE
            top_k.offer(active, ids, scores)

    root = BallNode.around(
        float_points, np.argsort(point_ids, kind="stable"), leaf_rows
    )
    for start in range(0, len(queries), query_batch_size):
        enqueue(root, np.arange(start, min(start + query_batch_size, len(queries))))
        while heap:
            _, _, node, active, upper_bounds = heapq.heappop(heap)
            active = active[upper_bounds >= top_k.floors[active]]
            if len(active):
                visit(node, active)
