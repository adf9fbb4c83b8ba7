import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.llm.distributions import chi_square_cdf, chi_square_quantile
from driftline.llm.quality import QualityRules, compute_text_statistics
from driftline.llm.queries import quality_verdicts
from driftline.llm.robust import minimum_covariance_determinant
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, stored, table, split_words


def base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "b ", "\n", "\r", "\x0b", "\x1c", "\xa0", "😀", "#|"]
        ),
        max_size=60,
    )
)
def test_text_statistics_match_reference_implementation(fragments):
    text = "".join(fragments)
    assert compute_text_statistics(text.encode())[:5] == base_statistics(text)


@pytest.mark.parametrize(
    ("degrees", "probability", "value"),
    [(1, 0.95, 3.841), (7, 0.975, 16.013), (12, 0.5, 11.340)],
)
def test_chi_square_matches_published_tables(degrees, probability, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)
    assert chi_square_cdf(value, degrees) == pytest.approx(probability, abs=1e-4)


def test_mcd_is_robust_to_outliers_and_matches_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    large_cohort = np.vstack(
        [
            rng.multivariate_normal([50, -20], covariance, 4500),
            rng.normal([90, -60], 2, (500, 2)),
        ]
    )
    small_cohort = np.vstack(
        [rng.normal(0, 10, (9, 2)), [[70, 70], [-80, 60], [75, 65]]]
    )
    rows = [
        (name, *point)
        for name, points in (("many", large_cohort), ("few", small_cohort))
        for point in points.tolist()
    ]
    points_df = table(spark, "cohort string, x double, y double", rows).select(
        "cohort", "x", "y"
    )
    estimates = minimum_covariance_determinant(points_df, ["x", "y"])
    estimates_by_cohort = {row.cohort: row for row in estimates.table.collect()}

    best_subset = min(
        combinations(small_cohort, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates_by_cohort["few"].centre == pytest.approx(
        np.mean(best_subset, axis=0)
    )
    assert estimates_by_cohort["many"].centre == pytest.approx([50, -20], abs=1.5)
    whitening = np.reshape(estimates_by_cohort["many"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.3)
    # These are multivariate outliers: each coordinate is in the normal range, so only the correlation reveals them.
    outliers_df = estimates.with_distance(points_df).filter(
        "cohort = 'many' AND squared_distance > 25"
    )
    assert (
        outliers_df.count() == outliers_df.filter("x > 80 AND y < -50").count() == 500
    )


def test_query_statistics_are_exact_and_verdicts_match_labels(spark, medium_dir):
    verdicts_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    docs = stored(medium_dir, "documents")
    assert len(verdicts_by_id) == len(docs)
    for doc in docs:
        stats = base_statistics(doc["text"])
        assert verdicts_by_id[doc["doc_id"]][1:7] == (
            *stats,
            stats[0] < 10 or 100 * stats[4] > 20 * stats[0],
        )
    for label in stored(medium_dir, "labels"):
        row = verdicts_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_filter_uses_per_source_baselines_and_handles_edge_cases(spark):
    rng = random.Random(0)
    long_word_lengths = 7, 9
    valid_docs = [
        *(
            (i, generate_text(i, rng.randint(100, 400)), "en", "plain")
            for i in range(60)
        ),
        *(
            (
                100 + i,
                generate_text(i, rng.randint(100, 400), long_word_lengths),
                "en",
                "learned",
            )
            for i in range(60)
        ),
        (200, generate_text("long", 200_000), "en", "plain"),
        (201, generate_text("short", 10), "en", "plain"),
        (202, generate_text("flat", 900).replace("\n", " "), "en", "plain"),
        (None, generate_text("no id", 50), None, None),
        *[(203, generate_text("twice", 99), "en", None)] * 2,
    ]
    invalid_docs = [
        (0, generate_text("same id", 300, long_word_lengths), "en", "plain"),
        (None, generate_text("list", 300).replace(" ", "\n"), "en", "plain"),
        *(
            (300 + i, generate_text("flood", 300).replace(" ", " | "), "en", "plain")
            for i in range(400)
        ),
        (204, None, None, "plain"),
        (205, "", "xx", "alone"),
        (206, generate_text("nine", 9), "en", "plain"),
        (207, generate_text("echo", 30) * 2, "en", "plain"),
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, valid_docs + invalid_docs)
    assert_rows_equal(
        QualityRules().keep_sound(docs_df),
        collect_sorted_rows(table(spark, DOCUMENT_SCHEMA, valid_docs)),
    )
    expected_verdicts = [(doc[0], True) for doc in valid_docs] + [
        (doc[0], False) for doc in invalid_docs
    ]
    assert_rows_equal(
        QualityRules().judge(docs_df).select("doc_id", "kept"), expected_verdicts
    )


def test_empty_input(spark):
    assert QualityRules().judge(table(spark, DOCUMENT_SCHEMA, [])).collect() == []
