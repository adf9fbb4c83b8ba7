"""Linear autoregressive forecast of a sensor's next reading, as a baseline for anomaly detection."""

import logging
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import wide_sum
from driftline.functions.times import epoch_micros, timestamp_literal
from driftline.operators.count_windows import trailing_values
from driftline.plans.sensors.windows import WINDOW_SIZE, drop_incomplete_observations
from driftline.sources.feeds import ARRIVAL_ORDER
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize

log = logging.getLogger(__name__)

# Readings outside these limits are sensor faults.
VALID_READING_RANGE = (0, 1000)


def build_forecast_examples(
    observations: DataFrame, n_lags: int = WINDOW_SIZE
) -> DataFrame:
    """Return each valid reading with its sensor's previous `n_lags` valid readings as `inputs`."""
    valid_readings = drop_incomplete_observations(observations).filter(
        F.col("reading").between(*VALID_READING_RANGE)
    )
    windows = trailing_values(
        valid_readings,
        keys=["sensor_id"],
        order=ARRIVAL_ORDER,
        value=F.col("reading"),
        size=n_lags + 1,
    )
    full_windows = windows.filter(F.size("window") > n_lags)
    return full_windows.select(
        *observations.columns, F.slice("window", 1, n_lags).alias("inputs")
    )


def fit_least_squares(examples: DataFrame, n_lags: int = WINDOW_SIZE) -> dict:
    """Return the least-squares `intercept` and `weights`; both are None if there are no examples.

    A single aggregation computes exact integer sums of all pairwise products. The resulting normal
    equations are small and have a solution even if the inputs are collinear.
    """
    terms = [
        F.lit(1),
        *(F.col("inputs")[index] for index in range(n_lags)),
        F.col("reading"),
    ]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = {f"_{i}_{j}": terms[i] * terms[j] for i, j in pairs}
    # Per-partition sums fit in 64 bits; only the global totals need the slower wide type.
    subtotals = examples.groupBy(F.spark_partition_id()).agg(
        *(F.sum(p).alias(name) for name, p in products.items())
    )
    sums = subtotals.agg(*(wide_sum(F.col(name)) for name in products)).first()
    if sums[0] is None:
        return {"intercept": None, "weights": None}
    moments = np.zeros((len(terms), len(terms)), dtype=object)
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = int(total)
    count, totals = moments[0, 0], moments[0, 1:]
    covariance = (count * moments[1:, 1:] - np.outer(totals, totals)).astype(float)
    weights = np.linalg.lstsq(covariance[:-1, :-1], covariance[:-1, -1])[0]
    means = totals.astype(float) / count
    return {
        "intercept": float(means[-1] - weights @ means[:-1]),
        "weights": weights.tolist(),
    }


def prediction_column(model: dict) -> Column:
    """Return an expression that applies the model to the `inputs` column."""
    weighted_inputs = (
        F.col("inputs")[index] * weight
        for index, weight in enumerate(model["weights"] or ())
    )
    return sum(weighted_inputs, F.lit(model["intercept"]).cast("double"))


def train_and_forecast(
    observations: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the readings before `cutoff` and predict the rest.

    Writes the model (`weights.json`) and its error metrics (`quality.json`) to `model_path`.
    Existing weights are reused without retraining.
    """
    folder = Folder(observations.sparkSession, model_path)
    examples = materialize(build_forecast_examples(observations))
    is_training = F.col("arrived_at") < timestamp_literal(epoch_micros(cutoff))
    if not (folder / "weights.json").exists():
        folder.publish_json(
            "weights.json", fit_least_squares(examples.filter(is_training))
        )

    predicted = prediction_column(folder.read_json("weights.json"))
    scored = examples.filter(~is_training).select(
        "msg_id", "sensor_id", "reading", predicted.alias("predicted")
    )
    error = F.col("predicted") - F.col("reading")
    metrics = scored.agg(
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
    ).first()
    log.info("quality of the forecast at %s: %s", model_path, metrics.asDict())
    folder.publish_json("quality.json", metrics.asDict())
    return scored
