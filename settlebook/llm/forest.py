"""A forest of random-projection trees over one shard of vectors (Dasgupta and Freund, 2008).

Each node splits its vectors at the median of their projections onto the line through two randomly
sampled vectors. Trees are therefore complete, even with duplicate vectors, and use a binary heap
layout: node n has children 2n + 1 and 2n + 2.

Inner product is not a distance metric, so an extra coordinate maps all vectors onto a sphere,
reducing maximum inner product search to nearest neighbor search (Bachrach et al., 2014).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np

# Vector indices within a forest and their scores, sorted by descending score.
SearchResult = tuple[np.ndarray, np.ndarray]

_ROWS_IN_CACHE = 1024


class Forest:
    """An index of vectors sorted by id, with the splits and leaf membership of each tree.

    ``orders[t]`` lists the vector indices of tree t, grouped by leaf. ``normals`` holds each
    node's projection direction, and ``medians`` its split threshold.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        orders: np.ndarray,
        normals: np.ndarray,
        medians: np.ndarray,
    ) -> None:
        self.ids = ids
        self.orders = orders
        self.normals = normals
        self.medians = medians
        self.vectors = vectors.astype(np.float64, copy=False)
        self._scaled = np.ascontiguousarray(_augment_to_unit_norm(self.vectors)[:, :-1])
        # One row per leaf, grouped by tree. Shorter leaves are padded with their last vector.
        bounds = _leaf_bounds(len(ids), medians.shape[1] + 1)
        positions = np.minimum(
            bounds[:-1, None] + np.arange(np.diff(bounds).max()), bounds[1:, None] - 1
        )
        self._members = (
            orders[:, positions].reshape(-1, positions.shape[1]).astype(np.intp)
        )

    def to_bytes(self) -> bytes:
        """Serialize the forest, storing vectors as float32 if the conversion is lossless."""
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, vectors, self.orders, self.normals, self.medians)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        return cls(*np.load(io.BytesIO(data)).values())

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf indices across all trees in best-first order.

        A single priority queue holds the unexplored branches of all trees. A branch's priority is
        the sum of squared distances from the query to the hyperplanes crossed to reach it.
        """
        num_trees, num_splits = self.medians.shape
        margins = self.normals @ _augment_to_unit_norm(query[None])[0] - self.medians
        # For each node, select the child (2n + 1 or 2n + 2) on the query's side of the split.
        near_children = list(
            map(
                memoryview,
                np.arange(1, 2 * num_splits, 2, dtype=np.int32) + (margins > 0),
            )
        )
        costs = list(map(memoryview, margins * margins))
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            path_cost, tree, node = heappop(queue)
            near_child = near_children[tree]
            split_cost = costs[tree]
            while node < num_splits:
                child = near_child[node]
                heappush(
                    queue, (path_cost + split_cost[node], tree, 4 * node + 3 - child)
                )
                node = child
            yield tree * (num_splits + 1) + node - num_splits

    def search(
        self, query: np.ndarray, exclude_id: int | None, k: int, leaf_budget: int
    ) -> SearchResult:
        """Return the indices and exact scores of the top ``k`` vectors in ``leaf_budget`` leaves.

        Additional leaves are visited if those contain too few candidates.
        """
        leaves = self.leaves(query)
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[self._members[list(islice(leaves, leaf_budget))]] = True
        while np.count_nonzero(is_candidate) < min(k + 1, len(self.ids)):
            is_candidate[self._members[next(leaves)]] = True
        return self.rerank(
            query, np.flatnonzero(is_candidate & (self.ids != exclude_id)), k
        )

    def scan(self, query: np.ndarray, exclude_id: int | None, k: int) -> SearchResult:
        """Return the exact top ``k`` by brute-force search."""
        return self.rerank(query, np.flatnonzero(self.ids != exclude_id), k)

    def rerank(self, query: np.ndarray, candidates: np.ndarray, k: int) -> SearchResult:
        """Return the top ``k`` candidate indices and their scores, breaking ties by smaller id.

        A float32 prefilter drops candidates that miss the top ``k`` by more than rounding error.
        """
        if len(candidates) > k:
            direction = _augment_to_unit_norm(query[None])[0, :-1]
            batches = (
                candidates[i : i + _ROWS_IN_CACHE]
                for i in range(0, len(candidates), _ROWS_IN_CACHE)
            )
            approx_scores = np.concatenate(
                [self._scaled.take(batch, axis=0) @ direction for batch in batches]
            )
            tolerance = 2 * (len(query) + 3) * np.finfo(np.float32).eps
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def budget_for(
        self,
        sample_queries: np.ndarray,
        exclude_ids: list[int | None],
        k: int,
        recall: float,
    ) -> int:
        """Return the smallest per-query leaf budget that achieves ``recall`` on ``sample_queries``."""
        leaves_needed = []
        for query, exclude_id in zip(sample_queries, exclude_ids):
            true_neighbors, _ = self.scan(query, exclude_id, k)
            missing = set(true_neighbors.tolist())
            for num_visited, leaf in enumerate(self.leaves(query), 1):
                if not missing:
                    break
                found = missing.intersection(self._members[leaf].tolist())
                leaves_needed += [num_visited] * len(found)
                missing -= found
        return int(np.quantile(leaves_needed or [1], recall, method="higher"))


def build_forest(
    ids: np.ndarray,
    vectors: np.ndarray,
    trees: int,
    leaf_size: int,
    random: np.random.Generator,
) -> Forest:
    """Build a forest with at most ``leaf_size`` vectors per leaf. Input must be sorted by id."""
    depth = ((len(ids) - 1) // leaf_size).bit_length()
    points = _augment_to_unit_norm(vectors)
    tree_arrays = [
        _build_tree(points, depth, random) for _ in range(trees if depth else 1)
    ]
    return Forest(ids, vectors, *map(np.stack, zip(*tree_arrays)))


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by the maximum norm and append a coordinate that gives each unit norm."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    augmented = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)


def _leaf_bounds(num_vectors: int, num_leaves: int) -> np.ndarray:
    return np.arange(num_leaves + 1) * num_vectors // num_leaves


def _build_tree(
    points: np.ndarray, depth: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.arange(len(points), dtype=np.int32)
    normals = np.zeros((2**depth - 1, points.shape[1]), np.float32)
    medians = np.zeros(len(normals), np.float32)
    for level in range(depth):
        child_bounds = _leaf_bounds(len(points), 2 ** (level + 1))
        spans = zip(child_bounds[::2], child_bounds[1::2], child_bounds[2::2])
        for node, (start, middle, end) in enumerate(spans, 2**level - 1):
            members = points.take(order[start:end], axis=0)
            first, second = members[random.choice(end - start, 2, replace=False)]
            normals[node] = (first - second) / (np.linalg.norm(first - second) or 1)
            projections = members @ normals[node]
            sorted_indices = np.argsort(projections, kind="stable")
            order[start:end] = order[start:end][sorted_indices]
            medians[node] = projections[
                sorted_indices[middle - start - 1 : middle - start + 1]
            ].mean()
    return order, normals, medians
