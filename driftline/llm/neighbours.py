"""Approximate nearest neighbour search by inner product, using a distributed kd-tree.

The top levels of the tree are fitted on a sample of projected vectors and assign each vector to a
shard. Each task then builds the subtree for its shard. A query searches its home shard first. Those
results give a probabilistic bound on the distance to any better neighbour, so only the shards within
that bound are probed next. A cell skewed by duplicate vectors is split across several shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftline.llm.kd_tree import KdCells
from driftline.llm.projection_search import Projection, ShardIndex
from driftline.storage.scratch import materialize
from driftline.storage.tables import empty_table

_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# A query's matches in one shard, the minimum score for further matches, and the shards left to probe.
_SHARD_RESULT_TYPE = pa.struct(
    {
        "vec_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "floor": pa.float64(),
        "other_shards": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class _ShardLayout:
    """Maps top-level kd-tree cells to shards. Cell c owns `range(first_shards[c], first_shards[c + 1])`."""

    projection: Projection
    cells: KdCells
    first_shards: np.ndarray

    def with_shard(self, rows: DataFrame) -> DataFrame:
        """Add a `shard` column by hashing `vec_id` across the shards of the row's `cell`."""
        offsets = F.lit(self.first_shards.astype(np.int32))
        cell = F.col("cell")
        return rows.withColumn(
            "shard",
            offsets[cell] + F.pmod(F.hash("vec_id"), offsets[cell + 1] - offsets[cell]),
        )

    def shards_within(
        self, max_squared_distance: float, projected_query: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(
            np.repeat(
                self.cells.squared_gaps(projected_query) <= max_squared_distance,
                np.diff(self.first_shards),
            )
        )


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate top-k search that finds each true neighbour with probability at least `confidence`.

    Increasing `n_projections` leaves fewer candidates to verify but makes tree pruning less effective.
    The top levels of the tree are fitted on about `sample_rows` vectors. All vectors are indexed, with
    up to about `shard_rows` per task.
    """

    k: int = 20
    confidence: float = 0.95
    n_projections: int = 12
    shard_rows: int = 8192
    sample_rows: int = 100_000
    seed: int = 0

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top `k` rows of `vectors` for each row of `queries`. Both need `vec_id` and `embedding`.

        The result has `query_id`, a 1-based `rank`, `vec_id` and the exact inner product `score` in
        double precision. Ties are broken by the smaller id, and a query never matches its own id.

        Rows are dropped if the id is null, or if the vector is null, is zero, has a null or non-finite
        component, or doesn't have the most common dimension. Rows are deduplicated by id, keeping the
        lexicographically smallest vector. Other columns are ignored. If either input is empty, so is
        the result.
        """
        corpus_df = materialize(_select_valid_vectors(vectors))
        dimension_stats = corpus_df.groupBy(F.size("vector").alias("length")).agg(
            F.count("*").alias("n"), F.max("norm")
        )
        most_common = dimension_stats.orderBy(F.desc("n"), "length").first()
        if most_common is None:
            return empty_table(vectors.sparkSession, _NEIGHBOUR_SCHEMA)
        dimension, n_rows, radius = most_common
        corpus_df, query_df = (
            df.where(F.size("vector") == dimension).drop("norm")
            for df in (corpus_df, _select_valid_vectors(queries))
        )

        projection = Projection.draw(
            dimension, radius, self.n_projections, self.confidence, self.seed
        )
        cells = self._fit_cells(corpus_df, n_rows, projection)
        corpus_df, query_df = _with_cell(
            corpus_df, cells, projection.of_stored
        ), _with_cell(query_df, cells, projection.of_queries)
        layout = _ShardLayout(projection, cells, self._first_shards(corpus_df, cells))
        corpus_df, query_df = layout.with_shard(corpus_df), materialize(
            layout.with_shard(query_df)
        )

        home_results = materialize(
            self._visit(
                corpus_df, query_df.withColumn("floor", F.lit(-math.inf)), layout
            )
        )
        remaining_probes = (
            query_df.drop("shard")
            .join(home_results, "vec_id")
            .withColumn("shard", F.explode("other_shards"))
        )
        return self._best(
            home_results.union(
                self._visit(corpus_df, remaining_probes, layout, is_last=True)
            )
        )

    def _fit_cells(
        self, corpus_df: DataFrame, n_rows: int, projection: Projection
    ) -> KdCells:
        n_cells = min(
            math.ceil(n_rows / self.shard_rows), max(self.sample_rows // 32, 1)
        )
        if n_cells == 1:
            return KdCells(np.empty((0, self.n_projections)), depth=0)

        def project_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"point": list(projection.of_stored(_to_matrix(batch["vector"])))}
                )

        sample_df = corpus_df.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)) < self.sample_rows
        )
        points = (
            sample_df.mapInArrow(project_batches, "point array<double>")
            .toArrow()["point"]
            .combine_chunks()
            .flatten()
        )
        return KdCells(
            points.to_numpy().reshape(-1, self.n_projections),
            depth=(n_cells - 1).bit_length(),
        )

    def _first_shards(self, corpus_df: DataFrame, cells: KdCells) -> np.ndarray:
        n_shards = np.ones(2**cells.depth, np.int64)
        for cell, n_rows in corpus_df.groupBy("cell").count().collect():
            n_shards[cell] = math.ceil(n_rows / self.shard_rows)
        return np.append(0, np.cumsum(n_shards))

    def _visit(
        self,
        corpus_df: DataFrame,
        probes: DataFrame,
        layout: _ShardLayout,
        is_last: bool = False,
    ) -> DataFrame:
        """Run each query against the shard it probes. Corpus vectors have a null `floor`, so they sort first."""
        columns = "shard", "vec_id", "vector", "floor"
        combined_df = (
            corpus_df.withColumn("floor", F.lit(None))
            .select(*columns)
            .union(probes.select(*columns))
        )
        partitioned_df = combined_df.repartitionById(
            int(layout.first_shards[-1]), "shard"
        ).sortWithinPartitions("floor", "vec_id")
        search = partial(_search_shard, layout=layout, k=self.k, is_last=is_last)
        return partitioned_df.mapInArrow(
            search, from_arrow_schema(pa.schema(_SHARD_RESULT_TYPE))
        )

    def _best(self, shard_results: DataFrame) -> DataFrame:
        candidates = shard_results.selectExpr(
            "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (found_id, score)"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
        )
        ranked_df = candidates.select(
            "query_id", rank.alias("rank"), F.col("found_id").alias("vec_id"), "score"
        )
        return ranked_df.where(F.col("rank") <= self.k)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one valid `vector` and its `norm` per `vec_id`. NaN is dropped because Spark orders it above infinity."""
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
    )
    with_norm_df = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), norm
    )
    valid_df = with_norm_df.where(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(F.struct("vector", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _with_cell(
    rows: DataFrame, cells: KdCells, project: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    cells.cell_of(project(_to_matrix(batch["vector"]))), pa.int32()
                ),
            )

    return rows.mapInArrow(
        assign_cells, f"{rows.schema.toNullable().toDDL()}, cell int"
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout, k: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Index the corpus vectors of a partition (one shard), then run the queries that follow them."""
    ids = [np.empty(0, np.int64)]
    vectors = [np.empty((0, layout.projection.dimension))]
    index = None
    for batch in batches:
        corpus_rows = batch[: batch["floor"].null_count]
        probes = batch[batch["floor"].null_count :]
        if corpus_rows.num_rows:
            ids.append(corpus_rows["vec_id"].to_numpy())
            vectors.append(_to_matrix(corpus_rows["vector"]))
        if probes.num_rows:
            index = index or ShardIndex(
                np.concatenate(ids), np.concatenate(vectors), layout.projection
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    _answers(probes, index, layout, k, is_last), _SHARD_RESULT_TYPE
                )
            )


def _answers(
    probes: pa.RecordBatch,
    index: ShardIndex,
    layout: _ShardLayout,
    k: int,
    is_last: bool,
) -> Iterator[tuple]:
    queries = _to_matrix(probes["vector"])
    shard = probes["shard"][0].as_py()
    columns = (
        probes["vec_id"].to_pylist(),
        queries,
        layout.projection.of_queries(queries),
        probes["floor"].to_pylist(),
    )
    for query_id, query, projected_query, min_score in zip(*columns):
        ids, scores = index.search(query, projected_query, query_id, k, min_score)
        min_score = scores[-1] if len(scores) == k else min_score
        other_shards = None
        if not is_last:
            nearby_shards = layout.shards_within(
                layout.projection.reach(min_score, np.linalg.norm(query)),
                projected_query,
            )
            other_shards = nearby_shards[nearby_shards != shard].astype(np.int32)
        yield query_id, ids, scores, min_score, other_shards
