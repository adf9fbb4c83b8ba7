"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules first reject documents with too few words or too much repeated text. The rest go
through outlier detection: a centre and covariance of the transformed statistics are estimated for
each language and source, using a robust estimator so that low-quality documents can't skew them.
A document is rejected when its Mahalanobis distance exceeds a threshold.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import as_bytes, split_batches_by_bytes
from driftline.llm.columns import broadcast_if_small, null_to_empty
from driftline.llm.distributions import chi_square_quantile
from driftline.llm.robust import minimum_covariance_determinant
from driftline.storage.scratch import materialize

_WINDOW_WORDS = 5
# A Python object per word and n-gram is fastest for short texts, but uses dozens of times the text's size in memory.
_LONG_TEXT_BYTES = 2**18
_SYMBOLS = b"#*$%&|<>"
_DIGITS = string.digits.encode()
_UPPERCASE = string.ascii_uppercase.encode()
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Variance-stabilizing transforms: arcsine square root for proportions and log for lengths. The
# constants in the denominators smooth out noise in short texts. Each feature is scaled by its
# smallest meaningful spread.
_FEATURES = {
    "word_length": "ln((word_chars + 250) / (n_words + 50)) / 0.08",
    "symbol_share": "asin(sqrt(n_symbols / (word_chars + 100))) / 0.03",
    "digit_share": "asin(sqrt(n_digits / (word_chars + 500))) / 0.1",
    "capital_share": "asin(sqrt(n_capitals / (word_chars + 500))) / 0.08",
    "line_break_share": "asin(sqrt(n_lines / (n_words + 50))) / 0.07",
    "dup_line_share": "asin(sqrt(n_dup_lines / (n_lines + 10))) / 0.15",
    "repeat_share": "asin(sqrt(n_repeat_words / (n_words + 50))) / 0.15",
}


class TextStatistics(NamedTuple):
    """Counts computed over a full text. Line counts exclude blank lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_digits: int
    n_capitals: int


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    `false_alarm_rate` is the false positive rate for documents with normally distributed features,
    and `support` is the fraction of a cohort assumed to be inliers. Sources with fewer than
    `min_cohort` distinct texts in a language are too small to estimate separately, so they are
    pooled into one cohort for that language.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarm_rate: float = 1e-6
    support: float = 0.75
    min_cohort: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate each row of `docs` (`doc_id`, `text`, `lang`, `source`; other columns are ignored).

        The result has `doc_id`, the `TextStatistics` fields, `base_failed` for the fixed rules, the
        robust `distance` and the pass/fail flag `kept`. A null text is treated as empty and fails the
        fixed rules. A null language or source is treated as a distinct value, and null ids pass
        through. Texts are never truncated. Duplicate rows get the same result, and texts are
        deduplicated before fitting so that heavy duplication can't skew the estimates. Empty input
        returns an empty result.
        """
        return self._verdicts(docs).select(
            "doc_id", *TextStatistics._fields, "base_failed", "distance", "kept"
        )

    def keep_sound(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass `judge`, preserving all input columns regardless of their names."""
        rejected_keys = materialize(
            self._verdicts(docs)
            .filter(~F.col("kept"))
            .select(_row_key(F.col("text_hash")))
        )
        keyed_df = docs.select(F.struct("*").alias("row"), _row_key(F.xxhash64("text")))
        return keyed_df.join(
            broadcast_if_small(rejected_keys, rejected_keys.count()), "key", "left_anti"
        ).select("row.*")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        n_words = F.col("n_words")
        base_failed = (n_words < self.min_words) | (
            F.col("n_repeat_words") * 100 > n_words * self.max_repeat_percent
        )
        features_df = materialize(_with_text_statistics(docs)).select(
            "*",
            base_failed.alias("base_failed"),
            F.to_json(F.array("lang", "source")).alias("origin"),
            *(F.expr(formula).alias(name) for name, formula in _FEATURES.items()),
        )
        base_passed_df = features_df.filter(~F.col("base_failed"))
        points = materialize(
            base_passed_df.select("lang", "origin", "text_hash", *_FEATURES).distinct()
        )
        large_origins = materialize(
            points.groupBy("origin").count().filter(F.col("count") >= self.min_cohort)
        )
        large_origins = broadcast_if_small(large_origins, large_origins.count())

        estimates = minimum_covariance_determinant(
            _assign_cohorts(points, large_origins),
            list(_FEATURES),
            support=self.support,
        )
        max_squared_distance = chi_square_quantile(
            1 - self.false_alarm_rate, len(_FEATURES)
        )
        passes_checks = ~F.col("base_failed") & (
            F.col("squared_distance") <= max_squared_distance
        )
        scored_df = estimates.with_distance(_assign_cohorts(features_df, large_origins))
        return scored_df.withColumns(
            {"distance": F.sqrt("squared_distance"), "kept": passes_checks}
        )


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 encoded text."""
    if len(text) < _LONG_TEXT_BYTES:
        words = text.split()
        repeat_starts = _find_repeats_by_counting(words)
    else:
        words = _encode_word_ids(text)
        repeat_starts = _find_repeats_by_sorting(words)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_occurrences(_UNCOUNTED_BYTES),
        n_symbols=count_occurrences(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_covered_words(repeat_starts),
        n_lines=len(lines),
        n_digits=count_occurrences(_DIGITS),
        n_capitals=count_occurrences(_UPPERCASE),
    )


def _find_repeats_by_counting(words: list[bytes]) -> list[int]:
    """Return the start indices of all repeated word n-grams, including their first occurrences."""
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return []
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def _encode_word_ids(text: bytes) -> np.ndarray:
    """Dictionary-encode the words of a text, so two ids are equal if and only if the words are."""
    words = pc.ascii_split_whitespace(pa.array([text]).view(pa.string())).flatten()
    return words.dictionary_encode().indices.filter(pc.not_equal(words, "")).to_numpy()


def _find_repeats_by_sorting(word_ids: np.ndarray) -> np.ndarray:
    """Equivalent to `_find_repeats_by_counting` for word ids, without allocating an object per n-gram."""
    n_ngrams = max(len(word_ids) - _WINDOW_WORDS + 1, 0)
    columns = [word_ids[shift : shift + n_ngrams] for shift in range(_WINDOW_WORDS)]
    order = np.lexsort(columns)
    equals_next = np.all([np.diff(column[order]) == 0 for column in columns], axis=0)
    is_repeated = np.zeros(n_ngrams, bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return np.flatnonzero(is_repeated)


def _count_covered_words(starts: Sequence[int]) -> int:
    """Count the words covered by the n-grams at `starts`, which must be in ascending order."""
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum()) + _WINDOW_WORDS


def _with_text_statistics(docs: DataFrame) -> DataFrame:
    def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts = np.array(
                [compute_text_statistics(text) for text in as_bytes(batch["text"])],
                np.int64,
            )
            metadata = batch.drop_columns("text")
            yield pa.record_batch(
                [*metadata.columns, *counts.T],
                [*metadata.column_names, *TextStatistics._fields],
            )

    texts = docs.select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64("text").alias("text_hash"),
        null_to_empty("text").alias("text"),
    )
    statistics_schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    return texts.mapInArrow(
        add_statistics,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {statistics_schema}",
    )


def _assign_cohorts(rows: DataFrame, large_origins: DataFrame) -> DataFrame:
    cohort = F.when(F.col("count").isNotNull(), F.col("origin")).otherwise(
        F.to_json(F.array("lang"))
    )
    return rows.join(large_origins, "origin", "left").withColumn("cohort", cohort)


def _row_key(text_hash: Column) -> Column:
    """Build a null-safe struct join key from every field a result depends on, so ids may be null or duplicated."""
    return F.struct("doc_id", "lang", "source", text_hash.alias("text_hash")).alias(
        "key"
    )
