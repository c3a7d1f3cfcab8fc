"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality text has tightly clustered features, while low-quality text deviates in many
directions. One Gaussian per class, each with its own covariance, captures this; a linear model
cannot.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stumpline.llm.batches import Words, apply_text_udf
from stumpline.llm.examples import sample_labelled_examples

# Uppercase letters, digits, sentence punctuation and all other symbols.
_CHARACTER_CLASSES = (r"\p{Lu}", r"\pN", r"[.,;:?]", r"[^\pL\pM\pN.,;:?]")
_SHORT_WORD_CHARS = 3

_POOLING_GRID = (0.05, 0.2, 0.5)
_SHRINKAGE_GRID = (0.1, 0.02, 0.005)
_FOLDS = 4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each feature vector, up to an additive constant."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        squared_mahalanobis = np.square(whitened).sum(axis=0)
        return (
            self.log_prior
            - np.log(np.diag(self.factor)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class densities for good and bad documents. A class with no training examples is None."""

    good: Gaussian | None
    bad: Gaussian | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature vector."""
        if self.good is None or self.bad is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return (1 + np.tanh(log_odds / 2)) / 2

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 if it has no words."""
        features = compute_document_statistics(texts)
        return pa.array(np.where(features[:, 0] > 0, self.probabilities(features), 0.0))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with a ``quality`` label of 0 or 1.

    Covariance regularisation is tuned by cross-validation on those examples. Texts without words
    are excluded. The model accepts every text if there are no bad examples, and rejects every text
    if there are only bad examples.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(compute_document_statistics(texts)), pa.list_(pa.float64())
        )

    features_col = apply_text_udf(lambda: extract_features, "array<double>")
    examples = sample_labelled_examples(
        documents, labels, ["quality"], features_col, max_examples
    )
    sample = examples.filter(col("features")[0] > 0).toArrow().sort_by("doc_id")
    features = np.array(sample["features"].to_pylist())
    is_good = sample["quality"].to_numpy()
    param_grid = product(_POOLING_GRID, _SHRINKAGE_GRID)
    best_params = min(
        param_grid,
        key=lambda params: _cross_validation_error(features, is_good, *params),
    )
    return fit_discriminant(features, is_good, *best_params)


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold`` and 0 otherwise. Null, empty and blank
    texts score 0. No shuffle is required.
    """
    scored = documents.withColumn(
        "score", apply_text_udf(lambda: model.scores, "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that :func:`with_quality` accepts, with the input schema unchanged."""
    return documents.filter(apply_text_udf(lambda: model.scores, "double") >= threshold)


def fit_discriminant(
    features: np.ndarray, is_good: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit a Gaussian per class, scaling each feature by its overall standard deviation.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    a scaled identity matrix by ``shrinkage``.
    """
    if len(features) == 0:
        return QualityModel(None, None)
    std = np.maximum(features.std(axis=0), 1e-2)
    class_features = [features[is_good], features[~is_good]]
    standardised = [
        (rows - rows.mean(axis=0)) / std if len(rows) else rows
        for rows in class_features
    ]
    pooled_cov = sum(rows.T @ rows for rows in standardised) / len(features)

    def fit_gaussian(rows: np.ndarray, deviations: np.ndarray) -> Gaussian | None:
        if len(rows) == 0:
            return None
        blended_cov = (1 - pooling) * deviations.T @ deviations / len(
            rows
        ) + pooling * pooled_cov
        # Adding the identity with the weight of one example avoids zero variance in tiny classes.
        ridge = (shrinkage * np.diag(blended_cov).mean() + 1 / len(rows)) * np.eye(
            len(blended_cov)
        )
        factor = std[:, None] * np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + ridge
        )
        return Gaussian(rows.mean(axis=0), factor, np.log(len(rows) / len(features)))

    return QualityModel(*map(fit_gaussian, class_features, standardised))


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: its word count, then word, character and repetition features.

    Lengths are log-transformed and proportions use the arcsine square root transform, which brings
    both closer to a Gaussian distribution.
    """
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary)
    n_words = np.diff(words.offsets)
    n_chars = words.totals(lengths)
    class_counts = [
        pc.count_substring_regex(words.vocabulary, pattern)
        for pattern in _CHARACTER_CLASSES
    ]

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    word_masks = [
        pc.less_equal(lengths, _SHORT_WORD_CHARS),
        pc.utf8_is_lower(words.vocabulary),
        pc.utf8_is_alpha(words.vocabulary),
        pc.greater(class_counts[-1], 0),
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_chars + 1) / (n_words + 1)),
            *(arcsine_ratio(words.totals(counts), n_chars) for counts in class_counts),
            *(arcsine_ratio(words.totals(mask), n_words) for mask in word_masks),
            *(arcsine_ratio(_count_repeated_ngrams(words, n), n_words) for n in (1, 3)),
        ]
    )


def _cross_validation_error(
    features: np.ndarray, is_good: np.ndarray, pooling: float, shrinkage: float
) -> float:
    """Return the sum of squared errors of the out-of-fold predicted probabilities."""
    error = 0.0
    folds = np.arange(len(features)) % _FOLDS
    for held_out in (folds == fold for fold in range(_FOLDS)):
        model = fit_discriminant(
            features[~held_out], is_good[~held_out], pooling, shrinkage
        )
        error += np.square(
            model.probabilities(features[held_out]) - is_good[held_out]
        ).sum()
    return error


def _count_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one."""
    codes = np.zeros(len(words.ids), np.int64)
    for shift in range(n):
        codes = codes * len(words.vocabulary) + np.roll(words.ids, -shift)
    repeat_counts = []
    for start, stop in zip(words.offsets[:-1], words.offsets[1:] - n + 1, strict=True):
        ngrams = np.sort(codes[start : max(start, stop)])
        repeat_counts.append(np.count_nonzero(ngrams[1:] == ngrams[:-1]))
    return np.array(repeat_counts)
