"""Classify document quality using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the features. Its covariance is shrunk towards the pooled
covariance and the diagonal (Friedman, "Regularized Discriminant Analysis", 1989), which keeps it stable
with few labels or low-variance features. Fitting needs only sum aggregations over all labelled rows.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    unpack_binary,
)
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import apply_batch_udf, apply_text_udf
from tillhouse.llm.words import hash_ngrams, split_words

# Punctuation found in ordinary prose. All other ASCII punctuation counts as symbols.
SENTENCE_MARKS = ".,;:?'\"()-"

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "words_ending_in_symbol",
    "stuttered_words",
    "repeated_words",
    "repeated_word_triples",
)

_SYMBOLS = "".join(char for char in punctuation if char not in SENTENCE_MARKS)
_CHAR_CLASSES = (ascii_uppercase, digits, SENTENCE_MARKS, _SYMBOLS, "\n")
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_MIN_VARIANCE = 1e-4


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` features of the full text; all are 0 for null or empty text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to approximate normality.
    """
    return apply_text_udf(_compute_statistics, "array<double>", text)


@dataclass(frozen=True)
class Gaussian:
    """The prior (``share``) and feature distribution of one class."""

    share: float
    mean: np.ndarray
    covariance: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), omitting the constant shared by all classes."""
        inverse_factor, log_determinant = self._cholesky
        squared_mahalanobis = (((features - self.mean) @ inverse_factor.T) ** 2).sum(
            axis=1
        )
        return np.log(self.share) - (squared_mahalanobis + log_determinant) / 2

    @cached_property
    def _cholesky(self) -> tuple[np.ndarray, float]:
        factor = np.linalg.cholesky(self.covariance)
        return np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: ``poor`` (0) and ``good`` (1)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.2, ridge: float = 0.1
    ) -> "QualityModel":
        """Fit on the ``statistics`` and ``quality`` columns, ignoring labels other than 0 and 1.

        ``pooling`` is the shrinkage weight towards the mean class covariance, and ``ridge`` is the
        weight towards the overall feature variances. If either class is missing, every text gets the
        same score: the add-one-smoothed fraction of good labels, which is 0.5 with no labels.
        """
        n_features = len(STATISTICS)
        index_pairs = list(combinations_with_replacement(range(n_features + 1), 2))
        terms = ["1D", *(f"statistics[{index}]" for index in range(n_features))]
        sums = F.expr(
            f"array({', '.join(f'sum({terms[a]} * {terms[b]})' for a, b in index_pairs)})"
        )
        moments, (rows, columns) = np.zeros((2, n_features + 1, n_features + 1)), zip(
            *index_pairs
        )
        for label, values in (
            examples.where("quality IN (0, 1)").groupBy("quality").agg(sums).collect()
        ):
            moments[int(label), rows, columns] = moments[int(label), columns, rows] = (
                values
            )
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian(prior, np.zeros(n_features), np.eye(n_features))
                    for prior in priors
                )
            )
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.mean(covariances, axis=0)
        variances = np.diag(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
        )
        shrunk_covs = (
            (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
            + ridge * variances
            for cov in covariances
        )
        return cls(*map(Gaussian, priors, means, shrunk_covs))

    def score(self, features: Column) -> Column:
        """Return the predicted probability of the ``good`` class."""
        return apply_batch_udf(self._score, "double", features)

    def _score(self, features: pa.Array) -> pa.Array:
        feature_matrix = features.flatten().to_numpy().reshape(-1, len(STATISTICS))
        log_odds = self.good.log_density(feature_matrix) - self.poor.log_density(
            feature_matrix
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``labels`` (``doc_id``, ``quality``) and return ``doc_id`` and ``score`` for every row.

    Null and empty texts get the same score. Rows with a null id or no label are scored but excluded
    from training. Duplicate rows are each scored and each count in training. Labels are deduplicated,
    and a document with both labels counts in both classes. Texts are never truncated. Only ``doc_id``
    and ``text`` are read from ``docs``, and empty input produces an empty result.
    """
    features = store(_extract_features(docs), "text-statistics")
    return features.select(
        "doc_id", _fit_model(features, labels).score(F.col("statistics")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score`` (see ``quality_scores``), preserving all columns.

    The texts are scanned twice to avoid shuffling them.
    """
    return docs.where(
        _fit_model(_extract_features(docs), labels).score(text_statistics())
        >= min_score
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_statistics().alias("statistics"))


def _fit_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    return QualityModel.fit(
        features.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(texts)
    char_classes = _CHAR_CLASS_BY_BYTE.take(data)
    n_bytes = np.diff(offsets)
    *char_counts, n_newlines = (
        row_sums(char_classes == class_id, offsets)
        for class_id in range(len(_CHAR_CLASSES))
    )
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    doc_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes.astype(np.uint64)
    vocab_bytes, vocab_offsets = unpack_binary(words.vocabulary)
    ends_in_symbol = _CHAR_CLASS_BY_BYTE[
        vocab_bytes[vocab_offsets[1:] - 1]
    ] == _CHAR_CLASSES.index(_SYMBOLS)

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        """Count duplicate word n-grams in each text, excluding first occurrences."""
        hashes = hash_ngrams(codes, n)
        ngram_docs = doc_indices[: len(hashes)]
        doc_bits = len(texts).bit_length()
        keys = ngram_docs.astype(np.uint64) << np.uint64(
            64 - doc_bits
        ) | hashes >> np.uint64(doc_bits)
        is_within_doc = ngram_docs == doc_indices[n - 1 :]
        return np.bincount(
            ngram_docs[is_within_doc][~run_start_mask(np.sort(keys[is_within_doc]))],
            minlength=len(texts),
        )

    def compute_arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    is_consecutive_duplicate = ~(run_start_mask(codes) | run_start_mask(doc_indices))
    word_counts = row_sums(ends_in_symbol[words.codes], words.offsets), row_sums(
        is_consecutive_duplicate, words.offsets
    )
    features = [
        *np.log1p([n_words, n_bytes / (n_words + 1), n_words / (n_newlines + 1)]),
        *(compute_arcsine_ratio(count, n_bytes) for count in char_counts),
        *(
            compute_arcsine_ratio(count, n_words)
            for count in (
                *word_counts,
                count_duplicate_ngrams(1),
                count_duplicate_ngrams(3),
            )
        ),
    ]
    return to_list_array(
        np.column_stack(features).ravel(), np.arange(len(texts) + 1) * len(features)
    )
