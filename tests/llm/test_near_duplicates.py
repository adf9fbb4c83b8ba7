import random
from itertools import combinations

import numpy as np
import pytest

from driftline.llm import near_duplicates
from driftline.llm.distributions import posterior_at_least
from driftline.llm.minhash import Similarity
from driftline.llm.near_duplicates import (
    deduplicate_by_similarity,
    find_similarity_classes,
)
from driftline.llm.queries import near_duplicate_classes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import generate_words, stored, table, split_words

SCHEMA = "doc_id bigint, text string"


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    def make_shingles(words: list[str]) -> set:
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {
        doc_id: make_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    n_links = dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(texts, 2):
        n_common = len(shingles[left_id] & shingles[right_id])
        if 5 * n_common >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_common
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), n_links[doc_id]) for doc_id in texts]


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(0)
    base = generate_words("base", 150)
    chain = generate_words("chain", 400)
    long = generate_words("long", 60_000)
    unique_words = [f"w{i}" for i in range(104)]
    word_lists = [
        # A large group with many pairs just above or below the similarity threshold.
        *(
            [f"edit{i}" if rng.random() < 0.012 else word for word in base]
            for i in range(120)
        ),
        *(chain[start : start + 100] for start in range(0, 300, 8)),
        *(base[:60] + generate_words(i, 30) for i in range(40)),
        *[generate_words("copy", 20)] * 150,
        *(unique_words, unique_words[:84], unique_words[21:]),
        *(long, long[3000:], long[:30_000]),
        *(["a", "b"], ["a\t\n", "b"], ["a", "B"], ["a"] * 9, ["a"] * 50, [], [" "]),
    ]
    doc_ids = rng.sample(range(-500, 10**6), len(word_lists) + 1)
    return dict(zip(doc_ids, [*map(" ".join, word_lists), None]))


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in stored(small_dir, "documents")}
    )
    assert any(n_links for *_, n_links in expected)
    assert_rows_equal(near_duplicate_classes(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("session", "block_size"), [("spark", 500), ("slicing_spark", 16)]
)
def test_edge_case_texts_with_and_without_bucket_tiling(request, session, block_size):
    texts = make_edge_case_texts()
    docs_df = table(
        request.getfixturevalue(session),
        SCHEMA,
        [*texts.items(), *list(texts.items())[:3], (None, "a b")],
    )
    assert_rows_equal(
        find_similarity_classes(docs_df, block_size=block_size),
        brute_force_clusters(texts),
    )


def make_near_duplicates(
    base: list[str], n_copies: int, n_edits: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    edits = (
        {pos: f"edit{seed}-{i}" for pos in rng.sample(range(len(base)), n_edits)}
        for i in range(n_copies)
    )
    return [
        " ".join(replacements.get(pos, word) for pos, word in enumerate(base))
        for replacements in edits
    ]


def test_counts_links_once_within_between_and_outside_cliques(spark):
    base = generate_words("base", 300)
    variant = base[:270] + generate_words("variant", 30)
    texts = make_near_duplicates(base, 80, 1) + make_near_duplicates(
        variant, 60, 1, seed=1
    )
    texts += [
        text
        for n_edits in range(2, 9)
        for text in make_near_duplicates(base, 10, n_edits, seed=n_edits)
    ]
    texts = dict(enumerate(texts + texts[::7]))
    assert_rows_equal(
        find_similarity_classes(table(spark, SCHEMA, texts.items()), block_size=16),
        brute_force_clusters(texts),
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    original_by_tile = near_duplicates._by_tile
    tile_row_counts = []

    def spy_by_tile(members_df):
        tile_row_counts.append(members_df.count())
        return original_by_tile(members_df)

    monkeypatch.setattr(near_duplicates, "_by_tile", spy_by_tile)
    base = generate_words("flood", 300)
    n_copies = 3000
    # The last text is too distant to join the others' clique, but is still a near duplicate of each of them.
    texts = [*make_near_duplicates(base, n_copies, 1), " ".join(base[:260])]
    clusters_df = find_similarity_classes(
        table(spark, SCHEMA, enumerate(texts)), block_size=50
    )
    assert_rows_equal(
        clusters_df, [(doc_id, 0, n_copies) for doc_id in range(len(texts))]
    )
    assert max(tile_row_counts) < 1.1 * n_copies * Similarity().n_bands


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = " ".join(generate_words(0, 200))
    expected = [(1, text), (5, "other"), (7, None), (None, text)]
    docs_df = table(
        spark,
        SCHEMA,
        [
            *expected,
            (1, text),
            (2, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (8, ""),
        ],
    )
    assert_rows_equal(
        deduplicate_by_similarity(docs_df),
        collect_sorted_rows(table(spark, SCHEMA, expected)),
    )


def test_empty_input(spark):
    assert find_similarity_classes(table(spark, SCHEMA, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 200_001)
    density = rates**22 * (1 - rates) ** 10
    assert posterior_at_least(0.8, 22, 32) == pytest.approx(
        density[rates >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(("n_common", "n_plausible"), [(40, 0), (80, 500)])
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    n_common, n_plausible
):
    similarity = Similarity()
    word_lists = [
        [f"{pair}-{i}".encode() for i in range(n + 4)]
        for pair in range(500)
        for n in (100, n_common)
    ]
    signatures = np.array(
        [np.frombuffer(similarity.signature(words), "<u2") for words in word_lists]
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(n_common / 100, abs=0.01)
    assert match_rates.var() == pytest.approx(
        n_common * (100 - n_common) / 100**2 / similarity.n_values, rel=0.2
    )
    assert (
        len(
            similarity.plausible(
                signatures[::2], signatures[1::2], np.eye(500, dtype=bool)
            )
        )
        == n_plausible
    )
