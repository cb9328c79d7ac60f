"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

Executors compute the features in ``toxicity_features``. The lexicon is a Spark aggregation, and the
trees and calibration use Spark ML, so no text is collected and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from daymart.llm import arrays, toxicity_features
from daymart.llm.frames import hash_partition_id, select_id_and_text, partition_count
from daymart.llm.labelled import training_sample
from daymart.llm.toxicity_features import FEATURES, WEAK, Lexicon, term_weight
from daymart.session import materialize, register_package_pickle_by_value

_ROWS_PER_TASK = 5_000
# Minimum examples per class in each split to hold out a quarter of the sample for calibration.
_CALIBRATION_EXAMPLES = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a GBT model, and a calibrator that maps the GBT margin to a probability."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score`` for each input row.

        Each text is scored as a whole, and null is treated as empty. A model trained on a single
        class returns the smoothed toxic label rate for every text.
        """
        docs = select_id_and_text(docs)
        if self.trees is None:
            return docs.select("doc_id", lit(self.lexicon.toxic_share).alias("score"))
        features_df = docs.select(
            "doc_id", _features(self.lexicon, col("text")).alias("features")
        )
        return self.calibration.transform(_with_margin(self.trees, features_df)).select(
            "doc_id", "score"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
    max_terms: int = 50_000,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit on a ``training_sample`` of at most ``max_rows`` documents and ``max_bytes`` of text.

    The lexicon is limited to the sample's ``max_terms`` most toxic terms, which bounds model size.
    """
    sample_df = training_sample(docs, labels, label_col, max_rows, max_bytes)
    sample_df = sample_df.withColumn(
        "spare", hash_partition_id(4, lit("calibration"), "doc_id") == 0
    )
    counts = np.zeros((2, 2), int)
    for is_toxic, is_holdout, count in (
        sample_df.groupBy("label", "spare").count().collect()
    ):
        counts[is_toxic, int(is_holdout)] = count
    toxic_prior = float(counts[1].sum() + 0.1) / float(counts.sum() + 1)
    lexicon = _learn_lexicon(sample_df, toxic_prior, max_terms)
    if not counts.sum(axis=1).all():
        return ToxicityModel(lexicon)

    leave_one_out_features = _features(lexicon, col("text"), col("label")).alias(
        "features"
    )
    features_df = materialize(
        sample_df.select("doc_id", "label", "spare", leave_one_out_features)
    )
    train_df = calibration_df = features_df.coalesce(
        partition_count(int(counts.sum()), _ROWS_PER_TASK)
    )
    if counts.min() >= _CALIBRATION_EXAMPLES:
        train_df = train_df.filter("not spare")
        calibration_df = calibration_df.filter("spare")
    gbt_model = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    ).fit(train_df)
    calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        lexicon, gbt_model, calibrator.fit(_with_margin(gbt_model, calibration_df))
    )


def _learn_lexicon(sample_df: DataFrame, toxic_prior: float, max_terms: int) -> Lexicon:
    register_package_pickle_by_value()
    # Use the leave-one-out weight seen by a clean training document, which is higher.
    weight = term_weight(col("toxic"), greatest(col("clean") - 1, lit(0)), toxic_prior)
    top_terms = (
        sample_df.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(weight >= WEAK)
        .orderBy(weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(*(column.to_numpy() for column in top_terms.columns), toxic_prior)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = toxicity_features.normalise_words(batch["text"])
        for hashes in toxicity_features.hash_terms(words).values():
            distinct_terms, offsets = arrays.distinct_per_row(hashes, words.offsets)
            toxic = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            doc_terms = pa.table(
                {
                    "term": distinct_terms.view(np.int64),
                    "toxic": toxic,
                    "clean": 1 - toxic,
                }
            )
            doc_frequencies = doc_terms.group_by("term", use_threads=False).aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            )
            yield from doc_frequencies.rename_columns(
                ["term", "toxic", "clean"]
            ).to_batches()


def _features(lexicon: Lexicon, text: Column, *label: Column) -> Column:
    def compute_features(texts: pa.Array, *labels: pa.Array) -> pa.Array:
        feature_matrix = np.empty((len(texts), len(FEATURES)))
        for row_slice in arrays.text_slices(texts):
            slice_labels = (column[row_slice].to_numpy() for column in labels)
            feature_matrix[row_slice] = toxicity_features.features(
                texts[row_slice], lexicon, *slice_labels
            )
        return arrays.matrix_to_lists(feature_matrix)

    register_package_pickle_by_value()
    return array_to_vector(arrow_udf(compute_features, "array<double>")(text, *label))


def _with_margin(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "margin", vector_to_array(col("rawPrediction"))[1]
    )
