"""A persisted model that predicts the probability of a binary label."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.storage.folders import Folder

log = logging.getLogger(__name__)

# Tree splits depend only on ordering, so clipping is harmless and missing values can be imputed below the range.
_FEATURE_LIMIT = 1e15
_MISSING_SENTINEL = -2 * _FEATURE_LIMIT
_DEFAULT_PROBABILITY = 0.5


@dataclass(frozen=True)
class ProbabilityModel:
    """A random forest stored at `path`, which must be a new location when the model is fitted.

    It regresses on the label encoded as 0 or 1. Each leaf then holds a positive rate, so the
    prediction is a calibrated probability, even if the training data has only one class.
    """

    spark: SparkSession
    path: str
    features: Sequence[str]
    label: str
    n_trees: int = 12
    depth: int = 7
    min_leaf_examples: int = 40

    @property
    def is_fitted(self) -> bool:
        return (self._folder / "training.json").exists()

    def fit(self, examples: DataFrame) -> None:
        """Train on the examples and save the model."""
        n_examples = examples.count()
        if n_examples:
            forest = RandomForestRegressor(
                featuresCol="_features",
                labelCol="_label",
                numTrees=self.n_trees,
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf_examples,
                featureSubsetStrategy="0.7",
                # On a small training set, a bootstrap sample may be empty and its tree would predict zero.
                bootstrap=False,
                seed=0,
            )
            labelled = self._vectors(examples).withColumn(
                "_label", F.col(self.label).cast("double")
            )
            forest.fit(labelled).save((self._folder / "forest").path)
        self._folder.publish_json(
            "training.json", {"features": self.features, "n_examples": n_examples}
        )

    def score(self, rows: DataFrame, into: str) -> DataFrame:
        """Add the saved model's predicted probability as column `into`; it is never null or NaN."""
        metadata = self._folder.read_json("training.json")
        if metadata["features"] != list(self.features):
            raise ValueError(
                f"the model at {self.path} was fitted on {metadata['features']}"
            )
        if not metadata["n_examples"]:
            return rows.withColumn(into, F.lit(_DEFAULT_PROBABILITY))
        forest = RandomForestRegressionModel.load((self._folder / "forest").path)
        return (
            forest.setPredictionCol(into)
            .transform(self._vectors(rows))
            .drop("_features")
        )

    def report(self, scored: DataFrame, probability_col: str) -> dict:
        """Measure scored rows against their labels; log the figures and save them as `quality.json`."""
        predictions = scored.select(
            F.col(self.label).cast("double").alias("label"),
            F.col(probability_col).alias("chance"),
        )
        metrics = (
            predictions.agg(
                F.count("*").alias("n_scored"),
                F.avg("label").alias("share_true"),
                F.avg("chance").alias("mean_chance"),
                F.avg((F.col("chance") - F.col("label")) ** 2).alias("brier_score"),
            )
            .first()
            .asDict()
        )
        has_both_classes = 0 < (metrics["share_true"] or 0) < 1
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
        metrics["roc_auc"] = (
            evaluator.evaluate(predictions) if has_both_classes else None
        )
        log.info("quality of the model at %s: %s", self.path, metrics)
        self._folder.publish_json("quality.json", metrics)
        return metrics

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _vectors(self, rows: DataFrame) -> DataFrame:
        def clip_and_impute(name: str) -> Column:
            value = F.col(name).cast("double")
            clipped = F.greatest(
                F.lit(-_FEATURE_LIMIT), F.least(value, F.lit(_FEATURE_LIMIT))
            )
            return F.when(value.isNull() | F.isnan(value), _MISSING_SENTINEL).otherwise(
                clipped
            )

        return rows.withColumn(
            "_features", array_to_vector(F.array(*map(clip_and_impute, self.features)))
        )
