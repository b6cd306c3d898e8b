"""Cover trees (Beygelzimer et al. 2006) and dual-tree maximum inner product search
(Curtin and Ram 2014), for one block of queries against one block of vectors."""

from typing import NamedTuple, Self

import numpy as np

from stormcell.llm.ragged import RaggedArray

_MAX_CHILDREN = 8
_MAX_DEPTH = 24
_LEAF_SIZE = 96
_SCAN_QUERIES, _SCAN_POINTS = 256, 2048
# Distances are computed from differences of squares, giving rounding errors of up to about 1e-8 of the vector norms.
_ROUNDING_TOLERANCE = 1e-6


class Balls(NamedTuple):
    """Bounding balls for sets of vectors, each with a centre, a radius and a maximum squared norm (``longest``)."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        """Return the balls at the given indices."""
        return self._make(field[indices] for field in self)

    def upper_bounds(self, other: Self) -> np.ndarray:
        """Bound the inner product for each pair of balls, using the tighter of the radius and distance bounds."""
        radii = self.radii[:, None]
        sq_norms = squared_norms(self.centres)[:, None]
        other_sq_norms = squared_norms(other.centres)
        centre_products = self.centres @ other.centres.T
        max_sq_norm_sums = self.longest[:, None] + other.longest
        radius_bounds = (
            centre_products
            + radii * np.sqrt(other_sq_norms)
            + other.radii * np.sqrt(sq_norms)
            + radii * other.radii
        )
        min_distances = np.maximum(
            euclidean_distances(centre_products, sq_norms, other_sq_norms)
            - radii
            - other.radii,
            0,
        )
        return np.minimum(
            radius_bounds, (max_sq_norm_sums - min_distances**2) / 2
        ) + _ROUNDING_TOLERANCE * (max_sq_norm_sums + other_sq_norms)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def euclidean_distances(
    inner_products: np.ndarray, sq_norms: np.ndarray, other_sq_norms: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances from inner products and squared norms."""
    return np.sqrt(np.maximum(sq_norms + other_sq_norms - 2 * inner_products, 0))


def farthest_point_cover(
    points: np.ndarray, max_centres: int, shrink: float
) -> tuple[list[int], np.ndarray, float]:
    """Select centres by farthest-first traversal, starting from the first point.

    Each new centre is the point farthest from the existing ones, so the covering radius is also a lower bound on the
    distance between centres. Selection stops when that radius falls to ``shrink`` times its initial value, or at
    ``max_centres``.

    Returns the centre indices, each point's nearest-centre assignment and the initial radius around the first point.
    """
    sq_norms = squared_norms(points)
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    min_distances = euclidean_distances(points @ points[0], sq_norms, sq_norms[0])
    radius = min_distances.max()
    while len(centres) < max_centres and min_distances.max() > radius * shrink:
        centres.append(min_distances.argmax())
        new_distances = euclidean_distances(
            points @ points[centres[-1]], sq_norms, sq_norms[centres[-1]]
        )
        assignments[new_distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, new_distances)
    return centres, assignments, radius


class CoverTree:
    """A hierarchy of bounding balls centred on input points, stored in arrays indexed by node. Node 0 is the root.

    A node's children are a ``farthest_point_cover`` at half its radius, and the first child shares its centre. In high
    dimensions, halving the radius can require nearly every point as a centre, so a node has at most eight children.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._order = np.arange(len(points))
        nodes = [(0, len(points), 0)]
        balls = []
        child_counts = []
        for start, size, depth in nodes:
            members = self._order[start : start + size]
            node_points = points[members]
            centres, assignments, radius = farthest_point_cover(
                node_points,
                _MAX_CHILDREN if size > leaf_size and depth < _MAX_DEPTH else 1,
                0.5,
            )
            balls.append((points[members[0]], radius, squared_norms(node_points).max()))
            members[:] = members[
                np.lexsort((~np.isin(np.arange(size), centres), assignments))
            ]
            sizes = np.bincount(assignments)
            children = [
                child
                for child in zip(start + np.cumsum(sizes) - sizes, sizes)
                if 0 < child[1] < size
            ]
            nodes += [(*child, depth + 1) for child in children]
            child_counts.append(len(children))

        self._starts, self.sizes, _ = map(np.array, zip(*nodes))
        self.balls = Balls(*map(np.array, zip(*balls)))
        self._children = RaggedArray.of_lengths(
            np.arange(1, len(nodes)), np.array(child_counts)
        )
        self.is_leaf = self._children.lengths == 0

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all given nodes."""
        return self._children.take(nodes).values

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points in the given nodes' subtrees."""
        return self._order[
            RaggedArray.of_ranges(self._starts[nodes], self.sizes[nodes]).values
        ]


class DualTreeSearch:
    """Find each query's top ``k`` points by inner product, excluding its own id. Ties go to the smaller id.

    ``scores`` and ``ids`` have one row per query, sorted by descending score, and ``found`` marks the valid entries.
    Points scoring below a query's entry in ``min_scores`` are excluded. ``compared`` counts the unpruned pairs.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        point_ids: np.ndarray,
        points: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._point_ids = point_ids
        self._points = points
        self._query_tree = CoverTree(queries, _LEAF_SIZE)
        self._point_tree = CoverTree(points, _LEAF_SIZE)
        sentinel_scores = np.full(
            (k, len(queries)), np.nextafter(min_scores, -np.inf)
        ).T
        self.scores = sentinel_scores.copy()
        self.ids = np.zeros(sentinel_scores.shape, np.int64)
        self.compared = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())
        self.found = self.scores > sentinel_scores

    def _visit(
        self, query_node: int, point_nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune point nodes against a query node, expand the side with the larger radius and return the next visits."""
        query_tree = self._query_tree
        point_tree = self._point_tree
        query_indices = query_tree.members(np.array([query_node]))
        (bounds,) = query_tree.balls.take(np.array([query_node])).upper_bounds(
            point_tree.balls.take(point_nodes)
        )
        candidates = np.argsort(-bounds)[
            : np.count_nonzero(bounds >= self.scores[query_indices, -1].min())
        ]
        point_nodes = point_nodes[candidates]
        is_wider = (
            point_tree.balls.radii[point_nodes] >= query_tree.balls.radii[query_node]
        )
        should_expand = ~point_tree.is_leaf[point_nodes] & (
            query_tree.is_leaf[query_node] | is_wider
        )
        if not len(point_nodes):
            return []
        if should_expand.any():
            return [
                (
                    query_node,
                    np.concatenate(
                        [
                            point_nodes[~should_expand],
                            point_tree.children(point_nodes[should_expand]),
                        ]
                    ),
                )
            ]
        if not query_tree.is_leaf[query_node]:
            return [
                (child, point_nodes)
                for child in query_tree.children(np.array([query_node]))
            ]

        # Scan the leaves with the highest bounds first, since their scores raise the pruning threshold for the rest.
        leaf_count = 1 + np.searchsorted(
            np.cumsum(point_tree.sizes[point_nodes]), _SCAN_POINTS // 2
        )
        point_indices = point_tree.members(point_nodes[:leaf_count])
        for query_start in range(0, len(query_indices), _SCAN_QUERIES):
            for point_start in range(0, len(point_indices), _SCAN_POINTS):
                self._scan(
                    query_indices[query_start : query_start + _SCAN_QUERIES],
                    point_indices[point_start : point_start + _SCAN_POINTS],
                )
        return [(query_node, point_nodes[leaf_count:])]

    def _scan(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        k = self.scores.shape[1]
        block_scores = self._queries[query_indices] @ self._points[point_indices].T
        block_scores[
            self._query_ids[query_indices, None] == self._point_ids[point_indices]
        ] = -np.inf
        scores = np.hstack([self.scores[query_indices], block_scores])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(self._point_ids[point_indices], block_scores.shape),
            ]
        )
        rows, cols = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        scores, ids = scores[rows, cols], ids[rows, cols]
        top_k = np.lexsort((ids, -scores, rows))[
            np.searchsorted(rows, np.arange(len(query_indices)))[:, None] + np.arange(k)
        ]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]
        self.compared += block_scores.size
