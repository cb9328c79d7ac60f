"""Quality classification with NBSVM, an SVM on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of n-grams, scaled by their log-count ratios between good and bad
texts. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., ICML 2008), and
Platt scaling converts its margin into a probability (Platt, 1999).

Features include both word n-grams and word shape n-grams. The latter capture navigation menus,
all-caps text, symbol spam and repeated words in any language, even for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from daymart.llm import arrays
from daymart.llm.labelled import training_sample
from daymart.llm.words import Words, window_hashes, window_starts
from daymart.session import register_package_pickle_by_value

_FEATURE_BITS = 20
_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3, 4, 6)
_CALIBRATION_FOLDS = 3


def _byte_class(byte: int) -> int:
    character = bytes([byte])
    if character.islower() or byte >= 0x80:
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights indexed by n-gram hash. Takes 8 MB regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        margins = np.empty(len(texts))
        for rows in arrays.text_slices(texts):
            margins[rows] = self.margins(*ngram_sets(texts[rows]))
        return _sigmoid(self.slope * margins + self.intercept)

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute decision values for n-gram sets after ratio scaling and L2 normalisation."""
        rows = arrays.row_indices(offsets)
        n_rows = len(offsets) - 1
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(rows, values * values, n_rows))
        dot_products = np.bincount(rows, values * self.weights[features], n_rows)
        return dot_products / np.maximum(norms, 1e-12) + self.bias


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on a ``training_sample`` of at most ``max_rows`` documents and ``max_bytes`` of text.

    N-gram sets are extracted on the executors and collected to the driver, because coordinate
    descent is sequential. The sigmoid is calibrated on out-of-fold margins.

    If the sample lacks either class, every text scores the smoothed fraction of positive labels,
    which is 0.5 when there are no labels.
    """
    register_package_pickle_by_value()
    sample = (
        training_sample(docs, labels, label, max_rows, max_bytes)
        .mapInArrow(_with_ngrams, "doc_id long, label int, ngrams array<int>")
        .toArrow()
    )
    order = np.argsort(sample["doc_id"].to_numpy())
    unsorted_sets = [row.values.to_numpy() for row in sample["ngrams"]]
    feature_sets = [unsorted_sets[row] for row in order]
    is_positive = sample["label"].to_numpy()[order] == 1

    margins = np.zeros(len(feature_sets))
    folds = np.arange(len(feature_sets)) % _CALIBRATION_FOLDS
    for fold in range(
        _CALIBRATION_FOLDS if 0 < is_positive.sum() < len(is_positive) else 0
    ):
        train_rows = np.flatnonzero(folds != fold)
        model = _fit_svm(
            [feature_sets[row] for row in train_rows], is_positive[train_rows], cost
        )
        for row in np.flatnonzero(folds == fold):
            [margins[row]] = model.margins(
                feature_sets[row], np.array([0, len(feature_sets[row])])
            )
    model = _fit_svm(feature_sets, is_positive, cost)
    return QualityModel(
        model.ratios, model.weights, model.bias, *_fit_sigmoid(margins, is_positive)
    )


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Return the probability that the full text is of good quality. Null is scored as empty."""
    register_package_pickle_by_value()
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return arrow_udf(
        lambda texts: pa.array(
            QualityModel(**broadcast_model.value).probabilities(texts)
        ),
        "double",
    )(text)


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed word and word shape n-grams, with row offsets."""
    words = Words.split(texts)
    word_hashes = words.lower().hashes()
    row_prefixes = arrays.row_indices(words.offsets).astype(np.uint64) << _FEATURE_BITS
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    keys = []
    for hashes, widths in (
        (word_hashes, _WORD_GRAMS),
        (_word_shapes(words, word_hashes), _SHAPE_GRAMS),
    ):
        for width in widths:
            starts, _ = window_starts(words.offsets, width)
            features = window_hashes(hashes, starts, width) >> 64 - _FEATURE_BITS
            keys.append((row_prefixes[starts] | features).astype(key_dtype))
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.run_starts(keys)]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    )
    return (keys & (1 << _FEATURE_BITS) - 1).astype(np.int32), offsets


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    dimensions: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 12,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on sparse (features, values) vectors and return its weights and bias.

    Each step solves the dual problem for one example's coefficient, clipped to ``[0, cost]``.
    Training stops early once no projected gradient exceeds ``tolerance``. The bias is learned as
    the weight of a constant feature with value 1.
    """
    weights = np.zeros(dimensions, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            (features, values), sign = vectors[row], float(signs[row])
            active_weights = weights.take(features)
            gradient = sign * (float(active_weights @ values) + bias) - 1
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_alpha - alphas[row]) * sign:
                weights.put(features, active_weights + step * values)
                bias += step
                alphas[row] = new_alpha
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, bias


def _word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first, middle and last byte classes and whether it equals the prior word."""
    classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    is_repeat = ~arrays.run_starts(word_hashes, arrays.row_indices(words.offsets))
    shapes = is_repeat.astype(np.uint64)
    for byte_offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | classes[words.starts + byte_offset]
    return arrays.splitmix64(shapes)


def _with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        ngrams = arrays.to_lists(*ngram_sets(batch["text"]))
        yield batch.select(["doc_id", "label"]).append_column("ngrams", ngrams)


def _fit_svm(
    feature_sets: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(feature_sets, is_positive, strict=True):
        counts[int(label)][features] += 1
    # Smooth in proportion to the class totals so that unseen n-grams get zero weight.
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 / totals.sum()
    ratios = np.log(frequencies[1] / frequencies[0])

    vectors = []
    for features in feature_sets:
        values = ratios.take(features)
        vectors.append((features, values / max(float(np.sqrt(values @ values)), 1e-12)))
    signs = np.where(is_positive, 1, -1)
    return QualityModel(
        ratios, *dual_coordinate_descent(vectors, signs, len(ratios), cost)
    )


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels using Newton's method."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ params)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        params += step / max(np.abs(step).max(), 1)
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
