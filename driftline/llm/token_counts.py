"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass then tracks only the
best score and its token count at each position, with no lattice, backpointers or token IDs.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import (
    WordCache,
    as_bytes,
    unflatten_bytes,
    flatten_to_bytes,
    split_batches_by_bytes,
)
from driftline.llm.columns import null_to_empty

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens in a text's highest-scoring segmentation, given the piece scores.

    Tie-breaking matches SentencePiece and `tokenizers`: among paths to a position with equal scores,
    the one with the longest last piece is chosen. An out-of-vocabulary character may be treated as
    unknown. With `byte_fallback` it counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._words_are_independent = " " in scores and not any(
            re.search("[^ ] ", piece) for piece in scores
        )
        self._memo = WordCache(
            lambda words: pa.array(
                [self.count(w.decode()) for w in as_bytes(words)], pa.int64()
            )
        )

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> UnigramCounter:
        """Build a counter from a model's pieces and scores. It expects normalized text with plain spaces."""
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i
            for i in piece_ids
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        )
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " "): model.get_score(i)
            for i in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))

    def count(self, text: str) -> int:
        """Return the token count of a single text."""
        # Entry i covers the prefix ending at character i. The last entry (index -1) is the empty prefix.
        best_scores = [float("-inf")] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_index = None
        for end_index, (length, score, n_tokens) in self._matches(text):
            score += best_scores[end_index - length]
            if score > best_scores[end_index]:
                if not n_tokens:
                    n_tokens = int(last_unknown_index != end_index - 1)
                    last_unknown_index = end_index
                best_scores[end_index] = score
                counts[end_index] = counts[end_index - length] + n_tokens
        return counts[len(text) - 1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Counts are cached per word if no piece spans a word boundary."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        cumulative_counts = np.append(
            0, np.cumsum(self._memo(unflatten_bytes(data, split_offsets)).to_numpy())
        )
        return np.diff(cumulative_counts[np.searchsorted(split_offsets, offsets)])

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return matches as (end index, (length, score, token count)), ordered by end index, then longest first.

        A token count of 0 marks an unknown character; each run of these counts as one token.
        """
        piece_matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return piece_matches
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for index, character in enumerate(text)
            if character not in self._characters
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Count the tokens in each row's `text` and return `doc_id` and `n_tokens`, without a shuffle.

    `model_path` points to a SentencePiece model and only needs to be readable on the driver. The
    model's normalizer is applied, and its pieces and scores are used as a unigram vocabulary in double
    precision. For other model types, counts will differ from those of the model's own algorithm.

    Null and empty texts have 0 tokens, long texts are not truncated, and control token names are
    treated as plain text. Null IDs and duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    model_bytes = Path(model_path).read_bytes()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        counter = UnigramCounter.of(model)
        for batch in split_batches_by_bytes(batches):
            texts = [
                model.normalize(text).replace(_SPACE_MARKER, " ")
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counter.count_all(pa.array(texts)),
                }
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(count_partition_tokens, "doc_id bigint, n_tokens bigint")
