"""Word segmentation for names written without spaces, based on corpus word counts.

The lexicon is never broadcast or pruned. The substrings of each name are joined against it, and a
Viterbi pass then selects the most probable segmentation from the matched words.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import map_rows
from driftline.storage.scratch import materialize


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of consecutive letters. Null input returns null."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return each `word` in the `text` column with its `count` across all rows."""
    return (
        texts_df.select(F.explode(extract_letter_runs(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(
    names_df: DataFrame, lexicon_df: DataFrame, max_word_length: int = 24
) -> DataFrame:
    """Segment each distinct `name` into `words`, using a lexicon with the `count_words` schema.

    Null and empty names are dropped. If the lexicon is empty, each name is returned as a single word.
    """
    lexicon_df = materialize(lexicon_df)
    total_count = lexicon_df.agg(F.sum("count")).first()[0] or 1

    def segment(rows: Iterable[tuple]) -> Iterator[tuple]:
        for name, counts in rows:
            yield name, most_probable_words(name, dict(counts), total_count)

    # Use a hash as the join key to avoid shuffling a long name with each of its substrings.
    keyed_df = (
        names_df.filter("name != ''")
        .selectExpr("name", "unhex(md5(name)) AS key")
        .distinct()
    )
    substrings_df = keyed_df.selectExpr(
        "key",
        f"explode(regexp_extract_all(name, '(?s)(?=(.{{1,{max_word_length:d}}})).')) AS ahead",
    ).selectExpr(
        "key",
        "explode(transform(sequence(1, length(ahead)), n -> left(ahead, n))) AS word",
    )
    word_counts = F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias(
        "known"
    )
    lattice_df = keyed_df.join(
        substrings_df.join(lexicon_df, "word").groupBy("key").agg(word_counts),
        "key",
        "left",
    )
    return map_rows(
        lattice_df.selectExpr("name", "coalesce(known, map())"),
        segment,
        "name string, words array<string>",
    )


def most_probable_words(
    name: str, word_counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation that maximizes the product of word frequencies.

    Ties favor the longer last word. Out-of-vocabulary characters get a pseudocount of 0.1, a tenth of
    the lowest possible word count. Consecutive ones are merged into a single segment.
    """
    max_word_length = max(map(len, word_counts), default=1)
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        candidates = (
            (
                best_scores[start]
                + math.log(word_counts.get(name[start:end], 0.1) / total_count),
                -start,
            )
            for start in range(max(end - max_word_length, 0), end)
            if start == end - 1 or name[start:end] in word_counts
        )
        score, negated_start = max(candidates)
        best_scores.append(score)
        backpointers.append(-negated_start)

    segments, end = [], len(name)
    while end:
        segments.append(name[backpointers[end] : end])
        end = backpointers[end]
    runs = groupby(reversed(segments), word_counts.__contains__)
    return [
        word for is_known, run in runs for word in (run if is_known else ["".join(run)])
    ]
