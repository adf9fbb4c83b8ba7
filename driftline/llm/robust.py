"""Estimate robust centres and covariances for many cohorts at once by minimum covariance determinant (MCD).

MCD uses the `support` fraction of a cohort's points whose covariance has the smallest determinant.
That subset is found by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999) starting
from the coordinate-wise median: select the closest points under the current estimate, then refit on
them. As in Boudt et al. (Statistics and Computing 2020), each covariance is regularized by adding
the identity matrix, so a near-constant feature can't make it singular.

Every step uses all points without collecting a cohort into one task. Points are pre-aggregated
map-side into narrow distance bins (`shell`), and the bin at the support boundary is weighted
proportionally.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.columns import broadcast_if_small
from driftline.llm.distributions import chi_square_cdf, chi_square_quantile
from driftline.storage.scratch import materialize

_ESTIMATE_SCHEMA = "cohort string, centre array<double>, whitening array<double>, log_det double, gain double"
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class RobustEstimates:
    """One row per `cohort` with its `centre` and `whitening`, the inverse Cholesky factor in row-major order."""

    table: DataFrame
    features: Sequence[str]
    n_cohorts: int

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance as `squared_distance`, which is null for unknown cohorts."""
        n = len(self.features)
        centred = [f"(`{name}` - centre[{j}])" for j, name in enumerate(self.features)]
        whitened = (
            " + ".join(f"whitening[{i * n + j}] * {centred[j]}" for j in range(i + 1))
            for i in range(n)
        )
        squared_distance = F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        estimates = broadcast_if_small(self.table, self.n_cohorts * n)
        return points.join(estimates, "cohort", "left").withColumn(
            "squared_distance", squared_distance
        )


def minimum_covariance_determinant(
    points: DataFrame,
    features: Sequence[str],
    *,
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> RobustEstimates:
    """Fit an MCD estimate for each `cohort`. `points` must be materialized and have no null features.

    Features must be scaled so that 1 is the smallest meaningful spread. Iteration stops when no
    cohort's log-determinant decreases by more than `tolerance`, or after `max_steps`.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    n = len(features)
    # Consistency correction: trimming shrinks the covariance of normal data by a known factor.
    inflation = support / chi_square_cdf(chi_square_quantile(support, n), n + 2)
    initial_df = materialize(_initial_estimates(points, features))
    estimates = RobustEstimates(initial_df, features, initial_df.count())
    for _ in range(max_steps):
        moments = _compute_support_moments(
            estimates.with_distance(points), features, support
        )
        updated_df = materialize(
            moments.mapInArrow(
                partial(_estimates_from_moments, n=n, inflation=inflation),
                _ESTIMATE_SCHEMA,
            )
        )
        estimates = replace(estimates, table=updated_df)
        if updated_df.filter(F.col("gain") > tolerance).isEmpty():
            break
    return estimates


def _initial_estimates(points: DataFrame, features: Sequence[str]) -> DataFrame:
    # Spark's exact median keeps a count per distinct value, so rounding keeps its aggregation buffers small.
    centre = F.array(*(F.median(F.rint(F.col(name) * 16) / 16) for name in features))
    return points.groupBy("cohort").agg(
        centre.alias("centre"),
        F.lit(np.eye(len(features)).ravel().tolist()).alias("whitening"),
        F.lit(float("inf")).alias("log_det"),
    )


def _compute_support_moments(
    points: DataFrame, features: Sequence[str], support: float
) -> DataFrame:
    """Sum the outer products (1, x)(1, x)' over each cohort's closest points and return the lower triangle."""
    factors = ["1D", *(f"`{name}`" for name in features)]
    products = [
        f"{factors[i]} * {factors[j]}" for i, j in zip(*np.tril_indices(len(factors)))
    ]
    distance_bin = F.floor(
        F.log2(F.col("squared_distance") + 1 / 16) * _BINS_PER_DOUBLING
    ).alias("shell")
    sums = (
        F.expr(f"sum({product}) AS m{index}") for index, product in enumerate(products)
    )
    binned_df = points.groupBy("cohort", "log_det", distance_bin).agg(*sums)

    cohort_window = Window.partitionBy("cohort")
    n_in_bin = F.col("m0")
    n_points = F.sum(n_in_bin).over(cohort_window)
    support_size = F.greatest(
        F.ceil(n_points * support), F.floor((n_points + len(features) + 1) / 2)
    )
    n_preceding = F.sum(n_in_bin).over(cohort_window.orderBy("shell")) - n_in_bin
    bin_weight = F.least(F.lit(1.0), (support_size - n_preceding) / n_in_bin)
    moments = F.expr(
        f"array({', '.join(f'sum(share * m{index})' for index in range(len(products)))}) AS moments"
    )
    return (
        binned_df.withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy("cohort", "log_det")
        .agg(moments)
    )


def _estimates_from_moments(
    batches: Iterator[pa.RecordBatch], n: int, inflation: float
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.tril_indices(n + 1)
    for batch in batches:
        sums = batch["moments"].flatten().to_numpy().reshape(-1, len(rows))
        means = np.empty((batch.num_rows, n + 1, n + 1))
        means[:, rows, columns] = means[:, columns, rows] = sums / sums[:, :1]
        centres = means[:, 0, 1:]
        covariances = inflation * (
            means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        ) + np.eye(n)
        log_dets = np.linalg.slogdet(covariances).logabsdet
        yield pa.record_batch(
            {
                "cohort": batch["cohort"],
                "centre": centres.tolist(),
                "whitening": np.linalg.inv(np.linalg.cholesky(covariances))
                .reshape(-1, n * n)
                .tolist(),
                "log_det": log_dets,
                "gain": batch["log_det"].to_numpy() - log_dets,
            }
        )
