"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class is modelled as a Gaussian over transformed document-level features. Fitting needs only per-class counts,
sums and cross-product sums, computed in one Spark aggregation over all labelled documents. Scoring needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend

from tillhouse.llm.arrays import (
    TextBatch,
    to_list_array,
    mix64,
    lengths_to_parent_indices,
)
from tillhouse.llm.tasks import map_texts, with_struct_fields

DEFAULT_SCORE_THRESHOLD = 0.7

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>{}[]\\^~",
    "bars": "|\t",
    "line_breaks": "\n",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_pairs",
    "words",
)

# Smoothing terms for the denominators, so one unusual character does not turn a very short text into an outlier.
_PRIOR_BYTES, _PRIOR_WORDS = 100, 15
_MIN_VARIANCE = 1e-6


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text, with arcsine-square-root ratios and a log-scaled word count."""
    byte_lengths = np.diff(texts.bounds)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bins = lengths_to_parent_indices(byte_lengths) * num_classes + np.frombuffer(
        texts.data.translate(_BYTE_TO_CLASS), np.uint8
    )
    char_counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]

    words = texts.words()
    hashes = words.hashes()
    lengths = words.stops - words.starts
    doc_idx = words.owners
    bigram_ends = np.flatnonzero(doc_idx[1:] == doc_idx[:-1]) + 1
    bigram_hashes = (
        mix64(hashes[bigram_ends - 1] + doc_idx[bigram_ends].astype(np.uint64))
        + hashes[bigram_ends]
    )
    order = np.argsort(bigram_hashes)
    repeated = bigram_ends[order[1:][np.diff(bigram_hashes[order]) == 0]]
    selectors = (
        lengths <= 3,
        lengths >= 12,
        bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]],
        repeated,
    )
    match_counts = np.stack(
        [
            np.bincount(doc_idx[selector], minlength=len(texts))
            for selector in selectors
        ],
        axis=1,
    )

    ratios = np.hstack(
        [
            char_counts / (byte_lengths + _PRIOR_BYTES)[:, None],
            match_counts / (words.counts + _PRIOR_WORDS)[:, None],
        ]
    )
    return np.column_stack(
        [np.arcsin(np.sqrt(ratios)), np.log(words.counts + _PRIOR_WORDS)]
    )


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. Stores the inverse Cholesky factor, so a Mahalanobis distance takes one matrix product."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), omitting the constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Fitted Gaussians for label 0 (``poor``) and label 1 (``good``). A class with no training examples is None."""

    poor: Gaussian | None
    good: Gaussian | None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1: always 1 if fitted with no poor examples, and 0 if with only poor ones."""
        if self.poor is None or self.good is None:
            return np.full(len(features), float(self.poor is None))
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on all documents labelled 0 or 1 in ``labels`` (doc_id, quality); other and null labels are ignored.

    Each class covariance is blended with the pooled covariance by the fraction ``pooling``, then shrunk towards the
    pooled variances by ``shrinkage``. This keeps it invertible when a feature is constant or there are few examples.
    Duplicates are not removed: each matching pair of document row and label row is one training example.
    """
    num_features = len(FEATURE_NAMES)

    def extract_feature_lists(texts: TextBatch) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * num_features,
        )

    features = docs.select(
        "doc_id",
        map_texts(docs.sparkSession, extract_feature_lists, "array<double>").alias(
            "point"
        ),
    )
    examples = features.join(
        labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"
    )
    # Prepend a constant 1 so the summed outer products also contain the count and the feature sums.
    products = examples.withColumn("point", array_prepend("point", 1.0)).selectExpr(
        "int(quality)",
        "posexplode(flatten(transform(point, a -> transform(point, b -> a * b)))) AS (cell, product)",
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for label, flat_index, total in (
        products.groupBy("quality", "cell").sum("product").collect()
    ):
        moments[label].flat[flat_index] = total
    return _fit_from_moments(moments, pooling, shrinkage)


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    averages = moments / np.maximum(counts, 1)[:, None, None]
    means = averages[:, 0, 1:]
    priors = counts / max(counts.sum(), 1)
    covariances = averages[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(priors, covariances, axes=1)
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + np.diag(
        shrinkage * np.diag(pooled) + _MIN_VARIANCE
    )
    return QualityModel(
        *(
            Gaussian.of(means[k], shrunk[k], priors[k]) if counts[k] else None
            for k in (0, 1)
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Scores depend only on the text, so identical texts score the same. Every row is scored; empty and null texts are
    treated as having no words.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        scores = model.scores(extract_text_features(texts))
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    return with_struct_fields(
        docs, map_texts(docs.sparkSession, score_batch, "score double, predicted int")
    )
