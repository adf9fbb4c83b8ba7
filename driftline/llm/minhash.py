"""Word shingling, MinHash signatures, and pruning and exact verification of candidate pairs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from driftline.llm.distributions import posterior_at_least

VALUE_BYTES = 2
_VALUES_PER_CHECK = 32
_SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of `shingle_words` words. Texts are similar at or above `threshold`.

    A pair is a candidate if its signatures match in any of `n_bands` bands of `band_values` values.
    It is pruned once the posterior probability that it is similar falls below `tolerance`. With
    the defaults, the combined false negative rate of these two steps is about one in 100 million
    for pairs exactly at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 48
    band_values: int = 5
    tolerance: float = 1e-9
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie strictly between 0 and 1")

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_values

    def words(self, text: bytes) -> list[bytes]:
        """Split the text into words, padding short texts so that they produce exactly one shingle."""
        words = text.split()
        return words + [b""] * (self.shingle_words - len(words))

    def signature(self, words: Sequence[bytes]) -> bytes:
        """Return the low bits of the minimum shingle hash under each of `n_values` permutations."""
        mixers, multipliers, offsets = self._hash_parameters
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = (np.correlate(word_hashes, mixers) >> np.uint64(32)).astype(
            np.uint32
        )
        min_hashes = np.full(self.n_values, 2**32 - 1, np.uint32)
        for start in range(0, len(shingle_hashes), _SHINGLES_PER_PASS):
            permuted = multipliers * shingle_hashes[start : start + _SHINGLES_PER_PASS]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(f"<u{VALUE_BYTES}").tobytes()

    def plausible(
        self,
        left_signatures: np.ndarray,
        right_signatures: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Prune candidates by comparing their signatures incrementally, and return the remaining index pairs.

        `is_candidate` has one row per left signature and one column per right signature.
        Implements BayesLSH-Lite from Satuluri and Parthasarathy (VLDB 2012).
        """
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_plausible = is_candidate[rows][:, columns]
        n_matches = np.zeros(is_plausible.shape, np.uint16)
        for start, end, min_matches in self.looks:
            n_matches += compute_match_matrices(
                left_signatures[rows, start:end], right_signatures[columns, start:end]
            ).sum(axis=0, dtype=np.uint8)
            is_plausible &= n_matches >= min_matches
            if not is_plausible.any():
                break
        row_indices, column_indices = is_plausible.nonzero()
        return np.column_stack([rows[row_indices], columns[column_indices]])

    def verified(self, texts: Sequence[bytes], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity meets the threshold, comparing shingles rather than hashes."""
        shingle_sets = self._numbered_shingles(texts)
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_positions = np.cumsum(is_shared) - 1
        n_bits = np.count_nonzero(is_shared)

        def build_shared_bitmask(shingles: np.ndarray) -> int:
            bits = np.zeros(n_bits, bool)
            bits[bit_positions[shingles[is_shared[shingles]]]] = True
            return int.from_bytes(np.packbits(bits).tobytes())

        masks = [build_shared_bitmask(shingles) for shingles in shingle_sets]
        intersection_sizes = np.array(
            [
                (masks[left] & masks[right]).bit_count()
                for left, right in zip(*pairs.T.tolist())
            ]
        )
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        return pairs[
            intersection_sizes / (set_sizes[pairs].sum(axis=1) - intersection_sizes)
            >= self.threshold
        ]

    @cached_property
    def looks(self) -> list[tuple[int, int, int]]:
        """The pruning schedule: (start, end, minimum cumulative matches) for each signature segment."""
        schedule = []
        for start in range(0, self.n_values, _VALUES_PER_CHECK):
            end = min(start + _VALUES_PER_CHECK, self.n_values)
            passing_counts = (
                n
                for n in range(end)
                if posterior_at_least(self.threshold, n, end) >= self.tolerance
            )
            schedule.append((start, end, next(passing_counts, end)))
        return schedule

    @cached_property
    def _hash_parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        mixers = rng.integers(
            2**64, size=self.shingle_words, dtype=np.uint64
        ) | np.uint64(1)
        multipliers, offsets = rng.integers(
            2**32, size=(2, self.n_values, 1), dtype=np.uint32
        )
        return mixers, multipliers | np.uint32(1), offsets

    def _numbered_shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Dictionary-encode each text's distinct shingles as collision-free integer IDs."""
        word_arrays = [pa.array(self.words(text), pa.large_binary()) for text in texts]
        word_ids = pa.concat_arrays(word_arrays).dictionary_encode().indices.to_numpy()
        windows = np.ascontiguousarray(
            sliding_window_view(word_ids, self.shingle_words)
        )
        shingles = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        end_offsets = np.cumsum([len(words) for words in word_arrays])
        return [
            np.unique(shingle_ids[end - len(words) : end - self.shingle_words + 1])
            for words, end in zip(word_arrays, end_offsets)
        ]


def compute_match_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one boolean matrix per column, marking which rows of `left` and `right` are equal in that column."""
    return left.T.copy()[:, :, None] == right.T.copy()[:, None, :]
