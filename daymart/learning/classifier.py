"""Train, save, apply and evaluate a probabilistic binary classifier."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    tanh,
    when,
)

from daymart.session import checkpoint
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.003
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on named features, which must be finite and non-null.

    Attributes:
        name: The model's directory in the warehouse, and the prefix of its published outputs.
        inputs: Column expressions keyed by feature name.
        label: The boolean target column.
        probability: The output column added by ``score``.
    """

    name: str
    inputs: Mapping[str, Column]
    label: str
    probability: str

    def train(
        self, warehouse: Warehouse, examples: DataFrame
    ) -> LogisticRegressionModel:
        """Fit the model on the labelled examples and save it."""
        labelled = examples.filter(col(self.label).isNotNull()).select(
            array_to_vector(array(*self._values())).alias("features"),
            col(self.label).cast("double").alias("label"),
        )
        # One all-zero example per class keeps the fit defined for single-class or empty input.
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(self.inputs)))
        dummy_examples = warehouse.spark.range(2, numPartitions=1).select(
            zero_vector.alias("features"), col("id").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(labelled.unionByName(dummy_examples))
        model.write().overwrite().save(self._folder(warehouse))
        return model

    def load(self, warehouse: Warehouse) -> LogisticRegressionModel:
        """Load the most recently trained model from the warehouse."""
        return LogisticRegressionModel.load(self._folder(warehouse))

    def score(self, model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
        """Add the predicted probability as a native column expression that Spark can compile."""
        terms = zip(self._values(), model.coefficients, strict=True)
        log_odds = sum(
            (feature * float(weight) for feature, weight in terms), lit(model.intercept)
        )
        return df.withColumn(self.probability, 1 / (1 + exp(-log_odds)))

    def report(self, warehouse: Warehouse, scored: DataFrame) -> DataFrame:
        """Publish evaluation metrics for the scored holdout set."""
        label = col(self.label).cast("double")
        labelled = scored.filter(label.isNotNull()).select(
            label.alias("label"), self.probability
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=self.probability).evaluate(
            labelled
        )
        log.info(
            "%s: area under the ROC curve on held-out rows is %.3f", self.name, auc
        )
        metrics = labelled.agg(
            count("*").alias("labelled_rows"),
            avg("label").alias("observed_share"),
            avg(self.probability).alias("mean_probability"),
            when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        )
        return warehouse.publish(f"{self.name}_quality", metrics)

    def backtest(
        self, warehouse: Warehouse, df: DataFrame, is_holdout: Column
    ) -> DataFrame:
        """Split on ``is_holdout``, fit on the training set, then score and evaluate the holdout."""
        df = checkpoint(df)
        scored = self.score(
            self.train(warehouse, df.filter(~is_holdout)), df.filter(is_holdout)
        )
        predictions = warehouse.publish(f"{self.name}_predictions", scored)
        self.report(warehouse, predictions)
        return predictions

    def _values(self) -> list[Column]:
        return [feature.cast("double") for feature in self.inputs.values()]

    def _folder(self, warehouse: Warehouse) -> str:
        return f"{warehouse.root}/models/{self.name}"


def soft_clip(value: Column, scale: float) -> Column:
    """Scale a feature to [-1, 1] with ``tanh(value / scale)``, mapping null to 0."""
    return coalesce(tanh(value / scale), lit(0.0))
