"""Text quality scoring with regularised quadratic discriminant analysis.

Each text is reduced to a few statistics, transformed to be closer to normally distributed. The good and bad classes
are each modelled by one Gaussian, whose covariance is shrunk towards the pooled covariance and towards the diagonal
(Friedman, "Regularized discriminant analysis", 1989). The score is the posterior probability of the good class.
Per-class covariances suit the task: good texts cluster tightly, while bad texts vary along many dimensions.

The moments are computed over all labelled rows, and the fitted model is only a few kilobytes.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, col

from cursus.llm.batches import as_matrix, iter_texts
from cursus.llm.moments import compute_gram_matrices
from cursus.operators.groups import splittable_join

POOLED_SHRINKAGE = 0.02
DIAGONAL_SHRINKAGE = 0.02
MIN_VARIANCE = 1e-4

PUNCTUATION = ".,;:?'\"()-"
# ASCII character classes whose fraction of the text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(PUNCTUATION))),
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    *CHARACTER_CLASSES,
)

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in CHARACTER_CLASSES.values()
    ]
)


@dataclass(frozen=True)
class Gaussian:
    """The Gaussian for one class. `whitening` is the precomputed inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            math.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by both classes."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def score(self, statistics: Column | str) -> Column:
        """Return the probability (0 to 1) that a text is good, given its `text_statistics`."""

        def compute_posteriors(vectors: pa.Array) -> pa.Array:
            features = as_matrix(vectors, len(STATISTICS))
            return pa.array(
                (
                    1
                    + np.tanh(
                        (
                            self.good.log_density(features)
                            - self.bad.log_density(features)
                        )
                        / 2
                    )
                )
                / 2
            )

        return arrow_udf(compute_posteriors, "double")(statistics)


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` over the full text: logs of sizes and square roots of ratios. All 0 if null or empty."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(value) for value in iter_texts(texts)],
            pa.list_(pa.float64()),
        )

    return arrow_udf(compute_batch_statistics, "array<double>")(text)


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    towards_pooled: float = POOLED_SHRINKAGE,
    towards_diagonal: float = DIAGONAL_SHRINKAGE,
) -> QualityModel:
    """Fit the model on features (`doc_id`, `statistics`) and labels (`doc_id`, `quality`: 1 is good, 0 is bad).

    Null and other labels are ignored. Labels are deduplicated, and a document with both labels counts in each class.
    If either class has no examples, every text scores (good + 1) / (examples + 2).
    """
    num_features = len(STATISTICS)
    valid_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    train_df = splittable_join(
        features_df.select("doc_id", "statistics"), valid_labels_df, ["doc_id"]
    )
    grams = compute_gram_matrices(
        train_df, col("quality"), array_prepend("statistics", 1.0), num_features + 1
    )
    grams = np.array(
        [
            grams.get(label, np.zeros((num_features + 1, num_features + 1)))
            for label in (0, 1)
        ]
    )
    counts = grams[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(num_features), np.eye(num_features), prior)
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, grams))
    pooled = np.average(covariances, axis=0, weights=counts)
    diagonal = np.diag(
        _mean_and_covariance(grams.sum(axis=0))[1].diagonal() + MIN_VARIANCE
    )
    blended = (
        (1 - towards_pooled) * covariance + towards_pooled * pooled
        for covariance in covariances
    )
    shrunk = (
        (1 - towards_diagonal) * covariance + towards_diagonal * diagonal
        for covariance in blended
    )
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def _compute_statistics(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    word_counts = Counter(words)
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    sizes = (len(words), sum(map(len, words)) / len(words), len(words) / len(lines))
    ratios = (
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(zip(words, words[1:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        *(_CLASS_OF_BYTE @ np.bincount(text_bytes, minlength=256) / len(text)),
    )
    return [*map(math.log1p, sizes), *map(math.sqrt, ratios)]
