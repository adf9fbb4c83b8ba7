"""Best-fit decreasing bin packing of document chunks into sequences with three capacity constraints.

Both scoring heuristics are from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

import heapq
from dataclasses import dataclass
from typing import Literal

import numpy as np


@dataclass(frozen=True)
class VectorBestFit:
    """Capacity limits and scoring heuristic for packing chunks into training sequences.

    A chunk of n tokens uses n of `max_tokens`, 1 of `max_documents`, and n^2 of `max_attention`,
    the budget for intra-document attention. That budget defaults to the cost of one full-length
    chunk. If it is set lower, a chunk that exceeds it on its own gets a dedicated sequence.

    Among sequences with enough capacity in all three dimensions, "norm" minimizes the weighted squared
    norm of the residual capacity after placement, and "dot" maximizes the weighted dot product of the
    free capacity and the chunk's demand. Both normalize each dimension by its total capacity.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    score: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if self.score not in ("norm", "dot"):
            raise ValueError('score must be "norm" or "dot"')
        if min(self.capacities) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention_budget = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention_budget

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence index and token offset. `lengths` must be in descending order."""
        capacities = np.array(self.capacities, float)
        weights = np.array(self.weights) / capacities**2
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), lengths**2]
        ).astype(float)
        free_capacities = np.tile(capacities, (len(lengths), 1))
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        # Max-heap of sequences by free tokens. A sequence becomes a candidate once the chunks are short enough.
        pending_heap: list[tuple[float, int]] = []
        candidates = np.empty(len(lengths), np.int64)
        n_candidates = 0
        n_sequences = 0

        for chunk_index, demand in enumerate(demands):
            while pending_heap and -pending_heap[0][0] >= demand[0]:
                candidates[n_candidates] = heapq.heappop(pending_heap)[1]
                n_candidates += 1
            best_index = (
                self._best(free_capacities[candidates[:n_candidates]], demand, weights)
                if n_candidates
                else None
            )
            if best_index is None:
                sequence_id = n_sequences
                n_sequences = n_sequences + 1
            else:
                sequence_id = int(candidates[best_index])
                n_candidates = n_candidates - 1
                candidates[best_index] = candidates[n_candidates]
            free_capacity = free_capacities[sequence_id]
            sequence_ids[chunk_index], offsets[chunk_index] = (
                sequence_id,
                self.max_tokens - free_capacity[0],
            )
            free_capacity -= demand
            if free_capacity.min() >= 1:
                heapq.heappush(pending_heap, (-free_capacity[0], sequence_id))
        return sequence_ids, offsets

    def _best(
        self, free_capacities: np.ndarray, demand: np.ndarray, weights: np.ndarray
    ) -> int | None:
        residuals = free_capacities - demand
        costs = (
            residuals**2 @ weights
            if self.score == "norm"
            else -(free_capacities @ (demand * weights))
        )
        # Only attention needs checking: every candidate has capacity for the tokens and one more document.
        costs[residuals[:, 2] < 0] = np.inf
        best_index = costs.argmin()
        return None if costs[best_index] == np.inf else best_index
