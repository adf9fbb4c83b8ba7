"""Maximum inner product search within one shard of vectors, using random projections.

Implements SRS from Sun et al. (VLDB 2014). Under m Gaussian projections, a squared distance d
becomes d times a chi-square variable with m degrees of freedom. A point closer than the current
k-th nearest neighbour therefore has, with known probability, a projected squared distance below
that neighbour's squared distance times a chi-square quantile. Candidates are verified in order of
projected distance until they exceed that bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from driftline.llm.distributions import chi_square_quantile
from driftline.llm.kd_tree import KdTree

# Initial and maximum number of candidates verified between early-termination checks.
_FIRST_STEP, _LAST_STEP = 64, 2048
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """Reduces maximum inner product search to nearest neighbour search in a low-dimensional space.

    Corpus vectors are augmented with one coordinate so that their norm is `radius`, and queries are
    scaled to the same norm. On that sphere, squared distance decreases linearly with the inner product.
    """

    directions: np.ndarray
    radius: float
    quantile: float

    @classmethod
    def draw(
        cls,
        dimension: int,
        radius: float,
        n_projections: int,
        confidence: float,
        seed: int,
    ) -> Projection:
        directions = np.random.default_rng(seed).standard_normal(
            (n_projections, dimension + 1)
        )
        return cls(directions, radius, chi_square_quantile(confidence, n_projections))

    @property
    def dimension(self) -> int:
        return self.directions.shape[1] - 1

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        extra_coordinate = np.sqrt(
            np.maximum(self.radius**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        )
        return self._project(vectors, extra_coordinate)

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * (
            self.radius / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        return self._project(scaled, np.zeros(len(vectors)))

    def reach(self, score: float, query_norm: float) -> float:
        """Return the projected squared distance beyond which a point is unlikely to score at least `score`."""
        squared_distance = 2 * self.radius * (self.radius - score / query_norm)
        return self.quantile * (squared_distance + _ROUNDING_TOLERANCE * self.radius**2)

    def _project(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds identical rows the same way at any position, which preserves ties.
        return np.einsum(
            "ij,kj->ik", np.column_stack([vectors, extra_coordinate]), self.directions
        )


class ShardIndex:
    """In-memory index of a shard's vectors, backed by a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._projection = projection
        self._tree = KdTree(projection.of_stored(vectors))
        self._ids, self._vectors = ids[self._tree.order], vectors[self._tree.order]
        self._scaled = (self._vectors / projection.radius).astype(np.float32)
        self.n_verified = 0

    def search(
        self,
        query: np.ndarray,
        projected_query: np.ndarray,
        query_id: int,
        k: int,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` matches found that score at least `min_score`, excluding `query_id`."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        norm = np.sqrt(query @ query)
        unit_query = (query / norm).astype(np.float32)
        batch_size = _FIRST_STEP if min_score == -np.inf else _LAST_STEP
        for indices, distances in self._tree.neighbours(
            projected_query, self._projection.reach(min_score, norm)
        ):
            start = 0
            while start < len(indices):
                max_squared_distance = self._projection.reach(min_score, norm)
                if distances[start] > max_squared_distance:
                    return ids, scores
                end = distances.searchsorted(
                    min(max_squared_distance, distances[: start + batch_size][-1]),
                    "right",
                )
                if len(
                    candidates := self._screened(
                        indices[start:end], unit_query, min_score / norm
                    )
                ):
                    new_ids = self._ids[candidates]
                    new_scores = np.einsum("ij,j->i", self._vectors[candidates], query)
                    is_match = (new_scores >= min_score) & (new_ids != query_id)
                    ids = np.concatenate([ids, new_ids[is_match]])
                    scores = np.concatenate([scores, new_scores[is_match]])
                    top_k = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[top_k], scores[top_k]
                    min_score = scores[-1] if len(top_k) == k else min_score
                self.n_verified += end - start
                start, batch_size = end, min(
                    max(batch_size, 4 * (end - start)), _LAST_STEP
                )
        return ids, scores

    def _screened(
        self, indices: np.ndarray, unit_query: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the indices whose inner product with `unit_query` may meet `threshold`, allowing for float32 error."""
        error_bound = (len(unit_query) + 2) * np.finfo(np.float32).eps
        return indices[
            self._scaled.take(indices, axis=0) @ unit_query
            >= threshold / self._projection.radius - error_bound
        ]
