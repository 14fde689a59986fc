"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from region_risk.llm.vectors import l2_normalize

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as each node's unit-length centroid and child ids. Node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> "KMeansTree":
        """Split the sample by spherical k-means until leaves are small or cannot be split."""
        rng = np.random.default_rng(seed)
        centroids, children = [sample[0]], [[]]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            n_clusters = min(branching, math.ceil(len(vectors) / leaf_size))
            if n_clusters < 2:
                continue
            child_centroids, labels = _spherical_kmeans(vectors, n_clusters, rng)
            if len(child_centroids) < 2:
                continue
            for label, centroid in enumerate(child_centroids):
                children[node].append(len(centroids))
                stack.append((len(centroids), vectors[labels == label]))
                centroids.append(centroid)
                children.append([])
        return cls(np.array(centroids), children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not (child_ids := self.children[node]):
                leaves[rows] = node
                continue
            nearest = (vectors[rows] @ self.centres[child_ids].T).argmax(axis=1)
            stack += [
                (child_ids[child], rows[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for the query.

        Each descent follows the nearest child down to a leaf and pushes its siblings onto a
        priority queue. The next descent starts from the nearest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while child_ids := self.children[node]:
                (_, node), *siblings = sorted(
                    zip((self.centres[child_ids] @ -query).tolist(), child_ids)
                )
                for sibling in siblings:
                    heappush(queue, sibling)
            yield node


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``n_clusters`` non-empty clusters and each vector's label."""
    centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        centroids = l2_normalize(
            (labels == np.arange(len(nonempty_clusters))[:, None]) @ vectors
        )
    return centroids, labels
