"""The in-memory part of the vector index: balanced centroids and their nearest-neighbour graph.

All points must be L2-normalized, and all distances are squared Euclidean.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from carveout.llm.texts import expand_group_indices

GRAPH_DEGREE = 24
ENTRY_POINTS = 32
REFINEMENT_ITERATIONS = 4
SIZE_PENALTY = 0.03

# Replicate a point to posting lists whose centroid is within this factor of its nearest distance.
BOUNDARY_RATIO = 1.4
MAX_REPLICAS = 8

_CELLS_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids. ``radius`` is the median point-centroid distance."""

    centroids: np.ndarray
    links: np.ndarray
    radius: float

    @classmethod
    def fit(cls, points: np.ndarray, num_lists: int) -> "CentroidGraph":
        """Cluster the points into ``num_lists`` posting lists of roughly equal size."""
        labels = np.empty(len(points), int)
        for cluster, members in enumerate(
            _bisecting_kmeans(points, np.arange(len(points)), num_lists)
        ):
            labels[members] = cluster
        centroids = np.zeros((num_lists, points.shape[1]), np.float32)
        radius = 0.0
        for _ in range(REFINEMENT_ITERATIONS):
            sizes = np.bincount(labels, minlength=num_lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, labels, points)
            centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
            penalty = (SIZE_PENALTY * radius * sizes / sizes.mean()).astype(np.float32)
            scores = (
                block @ centroids.T - penalty
                for block in _split_into_blocks(points, num_lists)
            )
            labels = np.concatenate([block.argmax(axis=1) for block in scores])
            radius = max(
                1e-6, float(np.median(_squared_distances(points, centroids[labels])))
            )
        return cls(centroids, _build_neighbour_graph(centroids), radius)

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` nearest centroids by beam search, with distances."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_row = max(len(self.centroids), beam_width * GRAPH_DEGREE * 8)
        results = [
            self._walk(block, beam_width)
            for block in _split_into_blocks(points, cells_per_row)
        ]
        list_ids, distances = (
            np.concatenate(part).reshape(-1, beam_width) for part in zip(*results)
        )
        return list_ids, distances

    def ratios(self, distances: np.ndarray) -> np.ndarray:
        """Divide each point's distances by its nearest distance or ``radius``, if larger."""
        return distances / np.maximum(distances[:, :1], self.radius)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest posting lists and a mask of those it is assigned to.

        A point is always assigned to the first list. Another list is skipped if its centroid is
        closer to that of an already assigned list than to the point, since searches that read one
        tend to read the other.
        """
        list_ids, distances = (
            part[:, :MAX_REPLICAS] for part in self.nearest(points, GRAPH_DEGREE)
        )
        assigned = distances <= BOUNDARY_RATIO * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            for prev_rank in range(rank):
                centroid_dist = _squared_distances(
                    *self.centroids[list_ids[:, [prev_rank, rank]].T]
                )
                assigned[:, rank] &= ~assigned[:, prev_rank] | (
                    centroid_dist >= distances[:, rank]
                )
        return list_ids, assigned

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search per point, expanding new candidates until the beam stops changing."""
        num_nodes = len(self.centroids)
        entry_nodes = np.unique(np.linspace(0, num_nodes - 1, ENTRY_POINTS).astype(int))
        frontier = (np.arange(len(points))[:, None] * num_nodes + entry_nodes).ravel()
        visited = np.zeros(len(points) * num_nodes, bool)
        beam = frontier[:0]
        distances = np.zeros(0, np.float32)
        while len(frontier):
            visited[frontier], num_expanded = True, len(beam)
            new_distances = _squared_distances(
                points[frontier // num_nodes], self.centroids[frontier % num_nodes]
            )
            beam = np.append(beam, frontier)
            distances = np.append(distances, new_distances)
            # Distances are always below 5, so a single sort orders by point and then by distance.
            order = np.argsort(beam // num_nodes * 5.0 + distances)
            order = order[
                expand_group_indices(np.bincount(beam // num_nodes))[1] < beam_width
            ]
            beam, distances = beam[order], distances[order]
            point_idx, centroid_idx = np.divmod(beam[order >= num_expanded], num_nodes)
            frontier = (
                point_idx[:, None] * num_nodes + self.links[centroid_idx]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        return beam % num_nodes, distances


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * np.einsum("ij,ij->i", points, others), 0)


def _split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split the rows into blocks to bound working memory."""
    block_size = max(1, _CELLS_PER_BLOCK // cells_per_row)
    return [
        rows[start : start + block_size]
        for start in range(0, max(len(rows), 1), block_size)
    ]


def _bisecting_kmeans(
    points: np.ndarray, members: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Recursively bisect with 2-means, choosing split points that give ``k`` balanced clusters."""
    if k == 1:
        yield members
        return
    subset = points[members]
    split_idx = len(members) * (k // 2) // k
    direction = subset[0] - subset[(subset @ subset[0]).argmin()]
    for _ in range(REFINEMENT_ITERATIONS):
        order = np.argsort(subset @ direction)
        direction = subset[order[split_idx:]].mean(axis=0) - subset[
            order[:split_idx]
        ].mean(axis=0)
    yield from _bisecting_kmeans(points, members[order[:split_idx]], k // 2)
    yield from _bisecting_kmeans(points, members[order[split_idx:]], k - k // 2)


def _build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours and add long-range links.

    The long-range links use exponentially growing offsets in cluster order. They let a search
    escape dense clusters and keep the graph connected.
    """
    num_nodes = len(centroids)
    degree = min(GRAPH_DEGREE, num_nodes)
    knn_links = [
        np.argpartition(-block @ centroids.T, degree - 1, axis=1)[:, :degree].copy()
        for block in _split_into_blocks(centroids, num_nodes)
    ]
    long_links = (
        np.arange(num_nodes)[:, None]
        + 4 ** np.arange((num_nodes.bit_length() + 1) // 2)
    ) % num_nodes
    return np.hstack([np.concatenate(knn_links), long_links]).astype(np.int32)
