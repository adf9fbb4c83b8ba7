from collections import defaultdict

import numpy as np
import pytest

from driftline.llm.kd_tree import KdTree
from driftline.llm.neighbours import NeighbourSearch
from driftline.llm.projection_search import Projection, ShardIndex
from driftline.llm.queries import nearest_embeddings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import stored, table

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results: list, vectors: np.ndarray, k: int = 20) -> float:
    """Compute recall@k against brute-force search and verify every score and rank. IDs must be row indices."""
    vectors = vectors.astype(np.float32).astype(float)
    rows_by_query = defaultdict(list)
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    n_hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        n_hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return n_hits / (k * len(rows_by_query))


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(3000, 3)).round(1)
    points[:500] = 0
    tree = KdTree(points)
    batches = list(tree.neighbours(np.array([0.3, -1, 2])))
    indices, distances = map(np.concatenate, zip(*batches))
    assert len(batches[0][0]) < 300 and sorted(indices) == list(range(3000))
    assert distances == pytest.approx(
        ((points[tree.order[indices]] - [0.3, -1, 2]) ** 2).sum(axis=1)
    )
    assert (np.diff(distances) >= 0).all()


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(100, 64)), 50, axis=0)
        + rng.normal(size=(5000, 64)) / 5
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = Projection.draw(64, 1.0, n_projections=12, confidence=0.95, seed=0)
    index = ShardIndex(np.arange(5000), vectors, projection)
    for query_id in range(0, 5000, 50):
        ids, _ = index.search(
            vectors[query_id],
            projection.of_queries(vectors[[query_id]])[0],
            query_id,
            20,
        )
        assert set(ids // 50) == {query_id // 50}
    assert index.n_verified < 0.02 * 100 * 5000


def test_query_recall_is_at_least_90_percent(spark, large_dir):
    rows = sorted(stored(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            nearest_embeddings(spark, large_dir).collect(),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.9
    )


def test_sharded_search_handles_varying_norms_and_many_duplicates(any_spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.4, (1500, 1))
    vectors[::3] = np.full(16, 2.0)
    df = table(any_spark, SCHEMA, enumerate(vectors.tolist()))
    results = (
        NeighbourSearch(shard_rows=200, sample_rows=500)
        .search(df, df.filter("vec_id % 20 = 0"))
        .collect()
    )
    assert compute_recall(results, vectors) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 63, 3)
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (3, [7, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [9, 9, 9],
    ]
    df = table(
        spark,
        SCHEMA,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)],
    )
    result_df = NeighbourSearch().search(
        df, df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])

    empty_df = table(spark, SCHEMA, [])
    for vectors_df, queries_df in ((empty_df, df), (df, empty_df)):
        empty_result_df = NeighbourSearch().search(vectors_df, queries_df)
        assert (
            empty_result_df.dtypes == result_df.dtypes
            and empty_result_df.collect() == []
        )
