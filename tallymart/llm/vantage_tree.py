"""A per-shard vantage-point tree (Yianilos, 1993) with batched nearest-neighbor search.

The inner product is not a metric. Adding one coordinate gives all vectors in a shard the same norm,
which reduces maximum inner product search to Euclidean search (Bachrach et al., 2014).
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tallymart.llm.arrays import lengths_to_offsets, mix64, concat_ranges, find_runs

LEAF_SIZE = 128
# Rounding tolerances for inner products of unit vectors and for the distances derived from them.
PRODUCT_SLACK, DISTANCE_SLACK = 1e-12, 1e-5
# Relative tolerance for treating norms as equal; allows for vectors normalized in half precision.
NORM_TOLERANCE = 1e-3


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node ``i`` has near child ``2i`` and far child ``2i + 1``.

    Attributes:
        vectors: the distinct vectors, grouped by leaf at the offsets in ``leaf_bounds``.
        ids: each vector's ids in ascending order, at the offsets in ``id_bounds``.
        vantages: for each internal node, the index of its vantage point in ``vectors``.
        shells: for each node, the min and max distance from its parent's vantage point.
    """

    vectors: np.ndarray
    leaf_bounds: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE):
        """Build a tree over non-zero ``vectors``. Duplicate vectors are stored once."""
        distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
        points = _lift_to_unit_sphere(distinct)
        order = np.arange(len(distinct))
        num_leaves = 1 << ((len(distinct) - 1) // max(leaf_size, 2)).bit_length()
        leaf_bounds = np.arange(num_leaves + 1) * len(distinct) // num_leaves
        vantages = np.zeros(num_leaves, np.int64)
        shells = np.zeros((2 * num_leaves, 2))
        for node in range(1, num_leaves):
            width = num_leaves >> (node.bit_length() - 1)
            start, middle, end = leaf_bounds[node * width - num_leaves :: width // 2][
                :3
            ]
            vantages[node] = order[start + mix64(node) % int(end - start)]
            distances = _products_to_distances(
                points[order[start:end]] @ points[vantages[node]]
            )
            ranking = np.argsort(distances, kind="stable")
            order[start:end] = order[start:end][ranking]
            for child, child_distances in enumerate(
                np.split(distances[ranking], [middle - start]), 2 * node
            ):
                shells[child] = child_distances[0], child_distances[-1]

        positions = np.argsort(order)
        ids = ids[np.lexsort([ids, positions[inverse]])]
        id_bounds = lengths_to_offsets(np.bincount(positions[inverse]))
        return cls(
            distinct[order], leaf_bounds, ids, id_bounds, positions[vantages], shells
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree in NumPy's ``.npz`` format."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "VantageTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        pruning_factor: float,
    ):
        """Return query ids, neighbor ids and inner products for up to ``count`` neighbors per query.

        Self-matches are excluded. A node is pruned if its triangle-inequality lower bound, times
        ``pruning_factor``, exceeds the current search radius. A factor of 1 gives exact results.

        Vectors with unequal norms are always searched with factor 1. Lifting moves the shorter ones
        away from every query, so a larger factor would prune them however well they match.
        """
        if (
            np.linalg.norm(_lift_to_unit_sphere(self.vectors)[:, :-1], axis=1).min()
            < 1 - NORM_TOLERANCE
        ):
            pruning_factor = 1.0
        # Fetch one extra neighbor, since one of them may be the query itself.
        query_indices, vector_indices = _SearchState(
            self, queries, count + 1, pruning_factor
        ).run()
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        scores = np.zeros(len(query_indices))
        for query_coords, vector_coords in zip(queries.T, self.vectors.T):
            scores += query_coords[query_indices] * vector_coords[vector_indices]

        id_counts = np.minimum(np.diff(self.id_bounds)[vector_indices], count + 1)
        neighbor_ids = self.ids[
            concat_ranges(self.id_bounds[vector_indices], id_counts)
        ]
        pair_query_ids = np.repeat(query_ids[query_indices], id_counts)
        scores = np.repeat(scores, id_counts)
        ranking = np.lexsort([neighbor_ids, -scores, pair_query_ids])
        ranking = ranking[pair_query_ids[ranking] != neighbor_ids[ranking]]
        starts, lengths = find_runs(pair_query_ids[ranking])
        top_k = ranking[concat_ranges(starts, np.minimum(lengths, count))]
        return pair_query_ids[top_k], neighbor_ids[top_k], scores[top_k]


class _SearchState:
    """Tracks the running top-k inner products and the candidate vectors for each query."""

    def __init__(
        self, tree: VantageTree, queries: np.ndarray, count: int, pruning_factor: float
    ):
        self._tree = tree
        self._factor = pruning_factor
        self._points = _lift_to_unit_sphere(tree.vectors)
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        self._queries = np.pad(unit_queries, ((0, 0), (0, 1)))
        self._best = np.full((len(queries), count), -np.inf)
        self._found = []

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of each query's nearest neighbors, including ties."""
        all_indices = np.arange(len(self._queries))
        initial_leaves = np.zeros(len(self._queries), np.int64)
        for leaf, active_indices in self._descend(1, all_indices, self._nearer_child):
            initial_leaves[active_indices] = leaf
            self._compare(leaf, active_indices)
        for leaf, active_indices in self._descend(
            1, all_indices, self._reachable_children
        ):
            self._compare(leaf, active_indices[initial_leaves[active_indices] != leaf])
        query_indices, vector_indices, products = map(np.concatenate, zip(*self._found))
        in_top_k = products >= self._best[query_indices, 0] - PRODUCT_SLACK
        return query_indices[in_top_k], vector_indices[in_top_k]

    def _descend(
        self, node: int, query_indices: np.ndarray, select_children: Callable
    ) -> Iterator[tuple]:
        num_leaves = len(self._tree.vantages)
        if node >= num_leaves:
            yield node - num_leaves, query_indices
            return
        distances = _products_to_distances(
            self._queries[query_indices] @ self._points[self._tree.vantages[node]]
        )
        min_radius, max_radius = self._tree.shells[2 * node : 2 * node + 2].T[
            :, :, None
        ]
        lower_bounds = np.maximum(min_radius - distances, distances - max_radius)
        for child, visit_mask in enumerate(
            select_children(query_indices, lower_bounds), 2 * node
        ):
            if visit_mask.any():
                yield from self._descend(
                    child, query_indices[visit_mask], select_children
                )

    def _nearer_child(self, query_indices: np.ndarray, lower_bounds: np.ndarray):
        return lower_bounds[0] <= lower_bounds[1], lower_bounds[0] > lower_bounds[1]

    def _reachable_children(self, query_indices: np.ndarray, lower_bounds: np.ndarray):
        return (lower_bounds - DISTANCE_SLACK) * self._factor <= _products_to_distances(
            self._best[query_indices, 0]
        )

    def _compare(self, leaf: int, query_indices: np.ndarray) -> None:
        start, end = self._tree.leaf_bounds[leaf : leaf + 2]
        products = self._queries[query_indices] @ self._points[start:end].T
        merged = np.partition(
            np.hstack([self._best[query_indices], products]), end - start, axis=1
        )
        self._best[query_indices] = merged[:, end - start :]
        row, column = np.nonzero(
            products >= self._best[query_indices, :1] - PRODUCT_SLACK
        )
        self._found.append((query_indices[row], start + column, products[row, column]))


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by a common factor and append a coordinate that gives each unit norm."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))
