from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.llm.mixing import Mixture, named_weights
from driftline.llm.queries import source_mix, training_mixture
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import stored, table, split_words

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(allocations: list, docs: list[tuple]) -> None:
    expected = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in docs
    )
    assert (
        Counter((row.doc_id, row.source, row.size) for row in allocations) == expected
    )
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in allocations:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert {(row.source_size, round(row.target, 5)) for row in rows} == {
            (sizes[source], round(target, 5))
        }
        max_increment = max(
            row.size * expected[row.doc_id, source, row.size] for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max_increment / 2 + 0.5
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 if row.size else not row.copies
            for row in rows
        )


def test_source_mix_meets_all_targets(spark, medium_dir):
    allocations = source_mix(spark, medium_dir).collect()
    assert all(row.taken == row.size * row.copies for row in allocations)
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in stored(medium_dir, "documents")
    ]
    assert_meets_targets(allocations, docs)


def test_handles_edge_case_rows_and_is_deterministic_after_repartition(spark):
    sources = ["hot"] * 8 + ["Z", "é", "😀", "\uffff", "", None]
    docs = [(i, "w\x0b" * (1 + i % 37), sources[i % len(sources)]) for i in range(6000)]
    docs += [
        (None, "a b", "Z"),
        (1, None, "empty"),
        (2, " ", "hot"),
        (3, "long\xa0one " * 20_000, "é"),
        *docs[:3],
    ]
    docs_df = table(spark, SCHEMA, docs)
    allocations = training_mixture().allot(docs_df).collect()
    assert_meets_targets(allocations, docs)

    copies = {(row.doc_id, row.size): row.copies for row in allocations}
    expected = [
        row
        for row in collect_sorted_rows(docs_df)
        for _ in range(copies[row[0], len(split_words(row[1]))])
    ]
    assert_rows_equal(training_mixture().mix(docs_df.repartition(5)), expected)


def test_weighted_sample_has_exact_size_and_expected_inclusion_rates(spark):
    scores = [1.0, 2.0, 4.0, 64.0, None, float("nan")]
    docs_df = table(
        spark,
        f"{SCHEMA}, score double",
        [(i, "word", "a", scores[i % 6]) for i in range(18_000)],
    )
    mixture = Mixture(
        named_weights({"a": 1}),
        volume=1.4,
        preference=lambda _: F.col("score"),
        sample_unit="documents",
    )
    allocations = mixture.allot(docs_df).collect()
    assert sum(row.copies for row in allocations) == 25_200
    mean_copies = [
        sum(row.copies for row in allocations if row.doc_id % 6 == group) / 3000
        for group in range(6)
    ]
    assert mean_copies[:3] == pytest.approx([1.2, 1.4, 1.8], abs=0.025)
    assert mean_copies[3:] == [2, 1, 1]


def test_excludes_unweighted_sources_and_enforces_max_epochs_over_target_volume(spark):
    docs_df = table(
        spark, SCHEMA, [(1, "a b", "wanted"), (2, "c", None), (3, "d e f g h", "other")]
    )
    allocations_df = Mixture(
        named_weights({"wanted": 1, None: 9}), volume=5, max_epochs=3
    ).allot(docs_df)
    assert_rows_equal(
        allocations_df.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 3.0, 3), (3, 0.0, 0)],
    )


def test_empty_input(spark):
    assert training_mixture().allot(table(spark, SCHEMA, [])).collect() == []
